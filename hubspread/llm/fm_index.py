"""A word-level FM-index for one shard, with batched phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet tree is laid out
level by level without pointers, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

from hubspread.llm.batches import lengths_to_offsets

SAMPLE_RATE = 16

_ONE = np.uint64(1)


class _BitVector:
    """A bit vector with a cumulative popcount per 64-bit word, for constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & _ONE
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet matrix level, where this level's zeros come first."""
        ranks = self.rank(positions)
        return np.where(bits, self._zeros + ranks, positions - ranks)


class FMIndex:
    """A phrase search index over a sequence of positive integers. Rows are the suffixes in sorted order."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._rows = len(text)
        self._greatest = int(text.max())
        is_sampled = suffixes % sample_rate == 0
        self._is_sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

        # Partitioning on the least significant bit first leaves the symbols sorted after the last level. A traversal
        # therefore ends at the symbol's rank plus the number of smaller symbols: the LF mapping of backward search.
        self._levels = []
        bwt = text[suffixes - 1]
        for level in range(self._greatest.bit_length()):
            bits = bwt & (1 << level) != 0
            self._levels.append(_BitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the occurrence count of each phrase `symbols[start:start + length]`."""
        row_ranges = np.tile([[0], [self._rows]], len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = np.flatnonzero(
                (lengths > n_matched) & (row_ranges[0] < row_ranges[1])
            )
            query_symbols = symbols[starts[active] + lengths[active] - 1 - n_matched]
            active_ranges = row_ranges[:, active]
            for level, bit_vector in enumerate(self._levels):
                active_ranges = bit_vector.descend(
                    active_ranges, query_symbols >> level & 1
                )
            row_ranges[:, active] = np.where(
                (query_symbols > 0) & (query_symbols <= self._greatest),
                active_ranges,
                0,
            )
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for bit_vector in self._levels:
                rows = bit_vector.descend(rows, bit_vector.at(rows))
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. `text` must end with a unique 0 sentinel."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - shift] |= text[shift:]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    while len(tied_rows):
        order = np.argsort(keys)
        suffixes[tied_rows] = sorted_suffixes = suffixes[tied_rows[order]]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        ranks[sorted_suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
        tied_rows = tied_rows[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            ranks[suffixes[tied_rows]] * size
            + ranks[suffixes[tied_rows] + prefix_length]
        )
        prefix_length *= 2
    return suffixes
