"""An exact containment join of token sets, vectorised over all sets in a batch.

Candidate filtering follows Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Token IDs follow a global ordering by ascending frequency. Any ordering produces the same pairs, but this one keeps
the number of candidates small.
"""

from typing import NamedTuple

import numpy as np

from hubspread.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_by_size,
)

# Number of tokens to probe or verify per chunk.
_STEP = 1 << 20


class TokenSets(NamedTuple):
    """Sets of token IDs below `universe`, in CSR layout. Set `i` is `tokens[bounds[i]:bounds[i + 1]]`, ascending."""

    tokens: np.ndarray
    bounds: np.ndarray
    universe: int

    @classmethod
    def of(
        cls, set_ids: np.ndarray, tokens: np.ndarray, num_sets: int, vocab_size: int
    ) -> "TokenSets":
        """Build token sets from parallel arrays of set IDs and tokens, removing duplicate pairs."""
        set_ids, tokens = np.divmod(
            np.unique(set_ids.astype(np.int64) * vocab_size + tokens), vocab_size
        )
        return cls(
            tokens,
            lengths_to_offsets(np.bincount(set_ids, minlength=num_sets)),
            vocab_size,
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, set_ids: np.ndarray) -> "TokenSets":
        """Return the selected sets, reindexed from 0."""
        sizes = self.sizes[set_ids]
        return TokenSets(
            self.tokens[concat_ranges(self.bounds[set_ids], sizes)],
            lengths_to_offsets(sizes),
            self.universe,
        )

    def part(self, run: slice) -> "TokenSets":
        """Return a contiguous slice of the sets, reindexed from 0."""
        offsets = self.bounds[run.start : run.stop + 1]
        return TokenSets(
            self.tokens[offsets[0] : offsets[-1]], offsets - offsets[0], self.universe
        )


class PrefixIndex:
    """An inverted index for finding the `patterns` that share at least `min_overlap` tokens with a set.

    A matching set must contain one of a pattern's first `size - min_overlap + 1` tokens, so only those are indexed.
    """

    def __init__(self, patterns: TokenSets, min_overlap: np.ndarray) -> None:
        self.patterns = patterns
        self._needed = min_overlap
        prefix_lengths = patterns.sizes - min_overlap + 1
        entries = concat_ranges(patterns.bounds[:-1], prefix_lengths)
        order = np.argsort(patterns.tokens[entries], kind="stable")
        self._entries = entries[order]
        self._owners = offsets_to_segment_ids(lengths_to_offsets(prefix_lengths))[order]
        self._listings = np.bincount(
            patterns.tokens[entries], minlength=patterns.universe
        )
        self._first_listing = lengths_to_offsets(self._listings)

    def join(self, sets: TokenSets) -> np.ndarray:
        """Return a `(3, n)` array of set IDs, pattern IDs and overlap sizes for pairs that meet the minimum overlap."""
        probe_counts = np.diff(
            lengths_to_offsets(self._listings[sets.tokens])[sets.bounds]
        )
        pairs = [np.empty((3, 0), np.int64)]
        for chunk in split_by_size(probe_counts, _STEP):
            chunk_sets = sets.part(chunk)
            set_ids, pattern_ids = self.candidates(chunk_sets)
            overlap = self._shared(chunk_sets, set_ids, pattern_ids)
            pairs.append(
                np.stack([set_ids + chunk.start, pattern_ids, overlap])[
                    :, overlap >= self._needed[pattern_ids]
                ]
            )
        return np.hstack(pairs)

    def candidates(self, sets: TokenSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the set IDs and pattern IDs of pairs that pass the prefix, length and positional filters."""
        counts = self._listings[sets.tokens]
        positions = offsets_to_segment_ids(lengths_to_offsets(counts))
        postings = concat_ranges(self._first_listing[sets.tokens], counts)
        hits = np.stack(
            [
                offsets_to_segment_ids(sets.bounds)[positions],
                self._owners[postings],
                positions,
                self._entries[postings],
            ]
        )
        hits = hits[:, sets.sizes[hits[0]] >= self._needed[hits[1]]]

        # A pair's first hit is its rarest shared token, so the shorter suffix from that token bounds the overlap.
        _, first_hits = np.unique(
            hits[0] * len(self._needed) + hits[1], return_index=True
        )
        set_ids, pattern_ids, positions, entries = hits[:, first_hits]
        max_overlap = np.minimum(
            sets.bounds[set_ids + 1] - positions,
            self.patterns.bounds[pattern_ids + 1] - entries,
        )
        is_candidate = max_overlap >= self._needed[pattern_ids]
        return set_ids[is_candidate], pattern_ids[is_candidate]

    def _shared(
        self, sets: TokenSets, set_ids: np.ndarray, pattern_ids: np.ndarray
    ) -> np.ndarray:
        set_keys = offsets_to_segment_ids(sets.bounds) * sets.universe + sets.tokens
        sizes = self.patterns.sizes[pattern_ids]
        overlap = np.zeros(len(pattern_ids), np.int64)
        for chunk in split_by_size(sizes, _STEP):
            tokens = self.patterns.tokens[
                concat_ranges(self.patterns.bounds[pattern_ids[chunk]], sizes[chunk])
            ]
            probe_keys = (
                np.repeat(set_ids[chunk], sizes[chunk]) * sets.universe + tokens
            )
            is_match = (
                set_keys.take(np.searchsorted(set_keys, probe_keys), mode="clip")
                == probe_keys
            )
            overlap[chunk] = np.add.reduceat(
                is_match, lengths_to_offsets(sizes[chunk])[:-1], dtype=np.int64
            )
        return overlap
