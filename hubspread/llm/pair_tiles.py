"""Count frequent phrases of rank-encoded words using tiled, direct-address counting.

Word ranks are range-partitioned into bands with equal shares of the corpus, and each pair of bands defines a tile of
word pairs. Each text position produces a window (a word pair and the words after it), which is assigned to that
pair's tile. Tiles of frequent words span few ranks and are counted in a dense array; tiles of rare words span many
and are counted by sorting coordinates instead. Frequent pairs are then ranked and paired with the next word to build
longer phrases iteratively, all within the tile's task.

Window arrays have one column per window and one row per word position, zero-padded after the end of the phrase,
plus a final row of counts.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, floor, isnotnull, isnull, log2

from hubspread.llm.batches import groups, stable_argsort
from hubspread.llm.block_sums import (
    hash_keys,
    pack_block,
    coalesce_arrays,
    unpack_block,
)
from hubspread.operators.joins import broadcast_if_few_rows
from hubspread.sources.workspace import staged

WINDOWS_PER_TASK = 1_000_000
FAN_OUT = 512
BLOCK_SCHEMA = "tile long, part long, rows long, block binary"

# Use dense counting when a tile has at most this many cells per window.
_CELLS_PER_WINDOW = 4
# Sentinel `part` value for a tile that is not split.
_UNSPLIT_PART = -1
# Number of log-scale histogram bins per doubling of the rank, used to choose band edges.
_STEPS_PER_OCTAVE = 1024


def rank_frequent_pairs(
    left_ids: np.ndarray, right_ids: np.ndarray, weights: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign zero-based ranks, by descending count, to pairs with a total weight of at least `min_count`.

    Return the rank of each input pair (-1 if infrequent) and the count for each rank.
    """
    left_ids = left_ids - left_ids.min()
    right_ids = right_ids - right_ids.min()
    height = int(left_ids.max()) + 1
    width = int(right_ids.max()) + 1
    cells = left_ids * width + right_ids
    if height * width > _CELLS_PER_WINDOW * len(cells):
        order = stable_argsort(cells)
        cells[order] = np.cumsum(np.diff(cells[order], prepend=cells[order[0]]) != 0)
    # Integer sums in float64 are exact up to 2 ** 53, far above the word count of any corpus.
    counts = np.bincount(cells, weights)
    frequent = np.flatnonzero(counts >= min_count)
    frequent = frequent[np.argsort(-counts[frequent], kind="stable")]
    ranks = np.full(len(counts), -1, np.int32)
    ranks[frequent] = np.arange(len(frequent))
    return ranks[cells].astype(np.int64), counts[frequent].astype(np.int64)


def find_frequent_phrases(
    windows: np.ndarray, min_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the frequent window prefixes (one per row) and their counts for each phrase length, starting at 2."""
    indices = np.arange(windows.shape[1])
    prefix_ids = windows[0]
    for length in range(2, len(windows)):
        can_extend = (prefix_ids >= 0) & (windows[length - 1, indices] > 0)
        indices = indices[can_extend]
        prefix_ids = prefix_ids[can_extend]
        if not len(indices):
            return
        prefix_ids, counts = rank_frequent_pairs(
            prefix_ids, windows[length - 1, indices], windows[-1, indices], min_count
        )
        representatives = np.empty(len(counts) + 1, np.int64)
        representatives[prefix_ids] = indices
        yield windows[:length, representatives[:-1]].T, counts


@dataclass(frozen=True)
class Tiling:
    """Partitioning scheme for counting phrases of up to `max_words` words that occur at least `min_count` times.

    `edges` holds the first rank of each band. Each shuffle splits windows at most `fan_out` ways; otherwise blocks
    would shrink to single rows as the tile count grows. With more tiles than that, windows are first shuffled by
    tile range, then coalesced and partitioned again.
    """

    edges: np.ndarray
    max_words: int
    min_count: int
    windows_per_task: int
    fan_out: int

    @classmethod
    def of(
        cls,
        words: DataFrame,
        max_words: int,
        min_count: int,
        windows_per_task: int,
        fan_out: int,
    ) -> "Tiling":
        """Compute band edges from the `rank` and `uses` columns so that each tile fills about half a task."""
        histogram = words.groupBy(floor(log2("rank") * _STEPS_PER_OCTAVE)).agg(
            F.min("rank"), F.sum("uses")
        )
        _, min_ranks, counts = np.array(sorted(histogram.collect())).T
        num_bands = math.ceil(math.sqrt(2 * counts.sum() / windows_per_task))
        _, starts = np.unique(
            (np.cumsum(counts) - counts) // math.ceil(counts.sum() / num_bands),
            return_index=True,
        )
        return cls(min_ranks[starts], max_words, min_count, windows_per_task, fan_out)

    def to_blocks(self, texts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Convert rank arrays to blocks of windows. Duplicates are merged, so a common phrase takes only one row."""
        step = self.windows_per_task // 8 + 1
        windows = (
            self._windows(ranks, start, step)
            for ranks in texts
            for start in range(0, len(ranks), step)
        )
        for chunk in coalesce_arrays(windows, self.windows_per_task // 2):
            yield self._by_tile(chunk, self._spans()[0])

    def count(self, blocks: DataFrame, exit_stack: ExitStack) -> DataFrame:
        """Return the word ranks (`ranks`) and count (`uses`) of every frequent phrase of two or more words.

        Tiles too large for one task are hash-partitioned on the first three words of each window, which handles
        skew even when it comes from a single pair.
        """
        for span in self._spans()[1:]:
            rebalanced_df = blocks.hint("rebalance", "tile").sortWithinPartitions(
                "tile"
            )
            blocks = rebalanced_df.mapInArrow(
                partial(self._relayed, span), BLOCK_SCHEMA
            )
        blocks = exit_stack.enter_context(staged(blocks, "windows"))
        part_counts = blocks.groupBy("tile").agg(
            ceil(F.sum("rows") / self.windows_per_task).alias("parts")
        )
        joined_df = blocks.join(
            broadcast_if_few_rows(part_counts.filter("parts > 1")), "tile", "left"
        )
        split_df = joined_df.filter(isnotnull("parts")).mapInArrow(
            self._split, BLOCK_SCHEMA
        )
        num_tasks = math.ceil(
            (blocks.agg(F.sum("rows")).first()[0] or 1) / self.windows_per_task
        )
        parts = (
            joined_df.filter(isnull("parts"))
            .drop("parts")
            .union(split_df)
            .repartition(num_tasks, "tile", "part")
        )
        return parts.sortWithinPartitions("tile", "part").mapInArrow(
            self._counted, "ranks array<long>, uses long"
        )

    def _windows(self, ranks: np.ndarray, start: int, count: int) -> np.ndarray:
        ranks = np.append(
            ranks[start : start + count + self.max_words],
            np.zeros(self.max_words, np.int64),
        )
        positions = np.flatnonzero(((ranks[:-1] > 0) & (ranks[1:] > 0))[:count])
        windows = np.ones((self.max_words + 1, len(positions)), np.int64)
        for offset in range(self.max_words):
            windows[offset] = ranks[positions + offset] * (
                windows[max(offset - 1, 0)] > 0
            )
        return windows

    def _spans(self) -> list[int]:
        """Return the number of tiles per block at each shuffle stage, ending with 1."""
        spans = [1]
        while spans[0] * self.fan_out < len(self.edges) ** 2:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _by_tile(self, windows: np.ndarray, span: int) -> pa.RecordBatch:
        windows = _merge_duplicate_windows(windows)
        rows, columns = np.searchsorted(self.edges, windows[:2], "right") - 1
        return _blocks(
            windows,
            (rows * len(self.edges) + columns) // span,
            lambda tile: (tile, _UNSPLIT_PART),
        )

    def _relayed(
        self, span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, blocks in groupby(self._opened(batches, "tile"), itemgetter(0)):
            for chunk in coalesce_arrays(
                map(itemgetter(1), blocks), self.windows_per_task // 2
            ):
                yield self._by_tile(chunk, span)

    def _split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash-partition longer windows by their first three words, and pair totals separately by pair."""
        for (tile, num_parts), windows in self._opened(batches, "tile", "parts"):
            pairs = windows.copy()
            pairs[2:-1] = 0
            windows = np.hstack(
                [_merge_duplicate_windows(pairs), windows[:, ~_is_pair(windows)]]
            )
            yield _blocks(
                windows,
                hash_keys(windows[:-1][:3]) % np.uint64(num_parts),
                lambda part: (tile, part),
            )

    def _counted(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, part), blocks in groupby(
            self._opened(batches, "tile", "part"), itemgetter(0)
        ):
            windows = self._gathered(map(itemgetter(1), blocks))
            if part == _UNSPLIT_PART:
                results = list(find_frequent_phrases(windows, self.min_count))
            else:
                # A part has complete counts for its longer phrases, but only partial counts for their leading pairs.
                longer_phrases = list(
                    find_frequent_phrases(
                        windows[:, ~_is_pair(windows)], self.min_count
                    )
                )[1:]
                results = [
                    *find_frequent_phrases(
                        windows[:, _is_pair(windows)], self.min_count
                    ),
                    *longer_phrases,
                ]
            for phrases, counts in results:
                ranks = pa.ListArray.from_arrays(
                    np.arange(len(counts) + 1) * phrases.shape[1], phrases.ravel()
                )
                yield pa.record_batch({"ranks": ranks, "uses": counts})

    def _gathered(self, blocks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate blocks, merging duplicates in oversized input so a hot phrase keeps only distinct suffixes."""
        chunks = coalesce_arrays(blocks, self.windows_per_task)
        windows = next(chunks)
        for chunk in chunks:
            windows = _merge_duplicate_windows(np.hstack([windows, chunk]))
        return windows

    def _opened(
        self, batches: Iterable[pa.RecordBatch], *keys: str
    ) -> Iterator[tuple[tuple, np.ndarray]]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            key_values = zip(*(batch[name].to_pylist() for name in keys))
            for key, num_rows, block in zip(
                key_values, batch["rows"].to_pylist(), batch["block"]
            ):
                yield key, unpack_block(
                    decompressor.decompress(block.as_py()), self.max_words + 1, num_rows
                )


def _is_pair(windows: np.ndarray) -> np.ndarray:
    return ~windows[2:-1].any(axis=0)


def _merge_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Sum the counts of duplicate windows.

    Hashes are only used for sorting, so a collision may leave duplicates unmerged but never corrupts a count.
    """
    windows = windows.take(
        stable_argsort(hash_keys(windows[:-1]) >> np.uint64(24)), axis=1
    )
    is_first = np.ones(windows.shape[1], bool)
    is_first[1:] = (windows[:-1, 1:] != windows[:-1, :-1]).any(axis=0)
    merged = windows.compress(is_first, axis=1)
    merged[-1] = np.add.reduceat(windows[-1], np.flatnonzero(is_first))
    return merged


def _blocks(
    windows: np.ndarray, group_ids: np.ndarray, key_fn: Callable[[int], tuple[int, int]]
) -> pa.RecordBatch:
    """Compress each group of windows into one block, keyed by the `(tile, part)` that `key_fn` returns."""
    order = stable_argsort(windows[0])
    compressor = zstandard.ZstdCompressor(level=1)
    group_ids = group_ids.astype(np.min_scalar_type(group_ids.max(initial=0)))
    blocks = [
        (
            *key_fn(group_id),
            len(indices),
            pack_block(windows.take(order[indices], axis=1), compressor),
        )
        for group_id, indices in groups(group_ids[order])
    ]
    fields = {
        "tile": pa.int64(),
        "part": pa.int64(),
        "rows": pa.int64(),
        "block": pa.binary(),
    }
    return pa.RecordBatch.from_struct_array(pa.array(blocks, pa.struct(fields)))
