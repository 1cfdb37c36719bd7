"""Tokenize and dictionary-encode texts of any length, for operators that do not need byte offsets."""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hubspread.llm.batches import SLICE_BYTES, split_words

# All ASCII characters except letters and digits.
ASCII_NON_ALPHANUMERIC = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)


class EncodedWords(NamedTuple):
    """Words encoded as indices into `vocabulary`. The words of text `i` are `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def places_in(self, word_list: pa.Array) -> np.ndarray:
        """Return the index in `word_list` of every word in the texts, or -1 if it is absent."""
        return (
            pc.index_in(self.vocabulary, word_list).fill_null(-1).to_numpy()[self.codes]
        )


def coded_words(
    texts: Sequence[bytes],
    separators: bytes = ASCII_NON_ALPHANUMERIC,
    step: int = SLICE_BYTES,
) -> EncodedWords:
    """Split a chunk of texts on `separators` and dictionary-encode the words, lower-casing ASCII letters.

    A single-text chunk may be very large, so it is split `step` bytes at a time and stored as four bytes per word.
    """
    if len(texts) != 1 or len(texts[0]) <= step:
        return EncodedWords(*split_words(texts, separators)[:3])
    chunks = (
        split_words([chunk], separators)
        for chunk in chunk_at_word_boundaries(texts[0], separators, step)
    )
    encoded = pa.chunked_array(
        [
            pa.DictionaryArray.from_arrays(chunk.codes, chunk.vocabulary)
            for chunk in chunks
        ]
    )
    encoded = encoded.unify_dictionaries().combine_chunks()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.array([0, len(encoded)])
    )


def chunk_at_word_boundaries(
    text: bytes, separators: bytes, step: int
) -> Iterator[bytes]:
    """Yield the whole text in chunks that end at the first separator after `step` bytes."""
    separator_pattern = re.compile(b"[%s]" % re.escape(separators))
    start = 0
    while start < len(text):
        end = (
            match.end()
            if (match := separator_pattern.search(text, start + step))
            else len(text)
        )
        yield text[start:end]
        start = end
