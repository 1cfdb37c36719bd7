"""Spread, hedging and similarity analysis across all settlement points."""
