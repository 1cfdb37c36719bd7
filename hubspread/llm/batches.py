"""Utilities for processing text in size-bounded chunks, storing words in arrays instead of Python objects."""

import string
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

SLICE_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\v\f\r"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most `max_size`. An oversized row gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + max_size, "right")),
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield texts in order, in chunks of about `max_bytes`. Individual texts are never split."""
    for texts in batches:
        for row_slice in split_by_size(
            pc.binary_length(texts).to_numpy() + 1, max_bytes
        ):
            yield texts[row_slice].to_numpy(zero_copy_only=False).tolist()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate adjacent batches up to `max_bytes`, since Spark's row limit produces tiny batches for short texts."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        is_large = 2 * batch.nbytes > max_bytes
        if buffer and (is_large or buffered_bytes + batch.nbytes > max_bytes):
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        if is_large:
            yield batch
        else:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets of contiguous segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of integer keys, interpreted as unsigned.

    NumPy's `sort` is much faster than `argsort`, so each key is packed with its index in the low bits. Keys too wide
    to fit have their own low bits dropped first, and a second sort then corrects the nearly sorted result.
    """
    keys = keys.astype(np.uint64, copy=False)
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys >> dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if dropped_bits else order


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with its indices in ascending order."""
    order = np.argsort(labels, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        if len(indices):
            yield int(labels[indices[0]]), indices


def extend_hash(hashes: np.ndarray | np.uint64, values: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each sequence after appending one more value."""
    mixed = (hashes ^ values ^ _GOLDEN_RATIO) * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed *= _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. The words of text `i` are `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    # Byte offsets into the concatenated texts: the start and end of each word, and the start of each text.
    extents: np.ndarray
    text_starts: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE, lower_case: bool = True
) -> TokenizedTexts:
    """Tokenize texts on spaces and any other `separators`, optionally lowercasing ASCII letters."""
    old, new = separators, b" " * len(separators)
    if lower_case:
        old = old + string.ascii_uppercase.encode()
        new = new + string.ascii_lowercase.encode()
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(bytes.maketrans(old, new)), np.uint8
    )
    word_mask = data != ord(" ")
    extents = np.flatnonzero(word_mask[1:] != word_mask[:-1]).reshape(-1, 2)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(extents[:, 1] - extents[:, 0])),
        pa.py_buffer(data[word_mask]),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(extents), buffers
    ).dictionary_encode()
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(extents[:, 0], text_starts)
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), bounds, extents, text_starts
    )


class BatchCache:
    """Cache up to roughly `capacity` results of a function that is cheaper to call on batches of keys."""

    def __init__(
        self, compute: Callable[[list], Iterable], capacity: int = 600_000
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def look_up(self, key_lists: Sequence[Sequence[Hashable]]) -> list[Iterator]:
        """Return the results for each list of keys, computing all cache misses in one call."""
        if len(self._known) > self._capacity:
            self._known = {}
        missing_keys = list(set(chain.from_iterable(key_lists)).difference(self._known))
        if missing_keys:
            self._known.update(
                zip(missing_keys, self._compute(missing_keys), strict=True)
            )
        return [map(self._known.__getitem__, keys) for keys in key_lists]
