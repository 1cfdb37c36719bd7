"""Text corpus preprocessing for language model training. No other part of the library depends on this package."""
