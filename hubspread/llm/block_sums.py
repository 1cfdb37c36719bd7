"""Sum large numbers of narrow integer rows by key, shuffling them as compressed blocks.

Most n-grams in a corpus occur once, so map-side aggregation saves little, and one Spark row per n-gram would take
several times the size of the text. In a sorted, compressed block, each takes only a few bytes. Row arrays use a
columnar layout with shape (columns, rows): key columns first, then value columns.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hubspread.llm.batches import extend_hash, groups, stable_argsort

ShardFinalizer = Callable[[int, np.ndarray, np.ndarray], Iterable[pa.RecordBatch]]

BLOCK_SCHEMA = "shard long, rows long, block binary"
FAN_OUT = 512

_COMBINE_BUFFER_ROWS = 2_000_000
_ROWS_PER_INTERMEDIATE_SHARD = 1_000_000


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row's key columns. Rows with equal hashes are treated as having the same key."""
    return reduce(extend_hash, keys.view(np.uint64), np.uint64(0))


def sum_by_key(rows: np.ndarray, key_width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum the value columns by key. Return the key hashes in ascending order and the aggregated rows."""
    hashes = hash_keys(rows[:key_width])
    order = stable_argsort(hashes)
    hashes = hashes[order]
    is_first = np.diff(hashes, prepend=~hashes[:1]) != 0
    first_indices = np.flatnonzero(is_first)
    duplicate_indices = np.flatnonzero(~is_first)
    result = rows.take(order[first_indices], axis=1)
    # Most keys occur once, so start from each key's first row and add only the duplicates to it.
    targets = duplicate_indices - np.arange(1, len(duplicate_indices) + 1)
    sources = order[duplicate_indices]
    for column in range(key_width, len(rows)):
        np.add.at(result[column], targets, rows[column][sources])
    return hashes[first_indices], result


def coalesce_arrays(
    arrays: Iterable[np.ndarray], target_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays until they reach `target_rows`, so shared keys are summed before a shuffle."""
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(chunk.shape[1] for chunk in buffer) >= target_rows:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)


@dataclass(frozen=True)
class ShardedSum:
    """Sharded sum over rows of `width` columns, grouped by the first `key_width` columns.

    `shard_of` maps key hashes to shards. Each shuffle partitions rows at most `fan_out` ways; otherwise blocks would
    shrink to single rows as the shard count grows. With more shards than that, rows are first shuffled by shard
    range, then combined and repartitioned within each range.
    """

    key_width: int
    width: int
    shards: int
    shard_of: Callable[[np.ndarray], np.ndarray]
    fan_out: int = FAN_OUT

    def to_blocks(self, rows: np.ndarray) -> pa.RecordBatch:
        """Pre-aggregate rows by key and pack them for the first shuffle, so a hot key emits only one row per call."""
        return self._divided(rows, self._spans()[0])

    def by_shard(
        self, blocks: DataFrame, finalize: ShardFinalizer, shards_per_task: int = 1
    ) -> DataFrame:
        """Shuffle and aggregate rows by shard, and return the blocks yielded by `finalize(shard, hashes, rows)`.

        `finalize` is called for every shard, including empty ones. Each task processes `shards_per_task`
        consecutive shards in order.
        """

        def sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, group in groupby(self._opened(batches), itemgetter(0)):
                yield from finalize(
                    shard,
                    *sum_by_key(
                        self._gathered(map(itemgetter(1), group)), self.key_width
                    ),
                )

        for span in self._spans()[1:]:
            rebalanced = blocks.hint("rebalance", "shard").sortWithinPartitions("shard")
            blocks = rebalanced.mapInArrow(partial(self._relayed, span), BLOCK_SCHEMA)
        empty_blocks = blocks.sparkSession.range(0, self.shards, 1, 1).select(
            "id", lit(0), lit(b"")
        )
        partition_id = expr(f"int(shard div {shards_per_task})")
        partitioned = blocks.union(empty_blocks).repartitionById(
            math.ceil(self.shards / shards_per_task), partition_id
        )
        return partitioned.sortWithinPartitions("shard").mapInArrow(
            sum_shards, BLOCK_SCHEMA
        )

    def _spans(self) -> list[int]:
        """Return the number of shards a block covers at each shuffle stage, ending with 1."""
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _divided(self, rows: np.ndarray, span: int) -> pa.RecordBatch:
        hashes, rows = sum_by_key(rows, self.key_width)
        order = stable_argsort(rows[0])
        compressor = zstandard.ZstdCompressor(level=1)
        shards, row_counts, blocks = [], [], []
        for shard, indices in groups(self.shard_of(hashes[order]) // span):
            shards.append(shard)
            row_counts.append(len(indices))
            blocks.append(pack_block(rows.take(order[indices], axis=1), compressor))
        columns = [
            pa.array(shards, pa.int64()),
            pa.array(row_counts, pa.int64()),
            pa.array(blocks, pa.binary()),
        ]
        return pa.record_batch(columns, names=["shard", "rows", "block"])

    def _relayed(
        self, span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Repartition shard ranges into subranges of `span` shards.

        Any task can process any part of a range, so Spark is free to split a range across tasks.
        """
        for _, blocks in groupby(self._opened(batches), itemgetter(0)):
            for rows in coalesce_arrays(
                map(itemgetter(1), blocks), _ROWS_PER_INTERMEDIATE_SHARD
            ):
                yield self._divided(rows, span)

    def _gathered(self, blocks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate blocks, aggregating periodically so memory use scales with the number of distinct keys."""
        buffer = [np.empty((self.width, 0), np.int64)]
        pending_rows = 0
        for rows in blocks:
            buffer.append(rows)
            pending_rows += rows.shape[1]
            if pending_rows > _COMBINE_BUFFER_ROWS:
                buffer = [sum_by_key(np.hstack(buffer), self.key_width)[1]]
                pending_rows = 0
        return np.hstack(buffer)

    def _opened(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        decompressor = zstandard.ZstdDecompressor()
        empty = np.empty((self.width, 0), np.int64)
        for batch in batches:
            for shard, size, block in zip(
                batch["shard"].to_pylist(), batch["rows"].to_pylist(), batch["block"]
            ):
                yield shard, (
                    unpack_block(
                        decompressor.decompress(block.as_py()), self.width, size
                    )
                    if size
                    else empty
                )


def pack_block(rows: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode the sorted first column and compress each byte plane of each column separately."""
    rows[0] = np.diff(rows[0], prepend=0)
    planes = rows.view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1)
    nonzero_mask = np.bitwise_or.reduce(rows, axis=1).view(np.uint8).reshape(-1, 8) != 0
    parts = [nonzero_mask.ravel(), *planes[nonzero_mask]]
    stream = compressor.compressobj(sum(map(len, parts)))
    compressed = [
        stream.compress(part.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*compressed, stream.flush()])


def unpack_block(payload: bytes, width: int, num_rows: int) -> np.ndarray:
    """Decode `num_rows` rows from the already decompressed output of `pack_block`."""
    nonzero_mask = np.frombuffer(payload, bool, 8 * width).reshape(-1, 8)
    rows = np.zeros((width, num_rows), np.int64)
    planes = rows.view(np.uint8).reshape(width, num_rows, 8).transpose(0, 2, 1)
    planes[nonzero_mask] = np.frombuffer(payload, np.uint8, offset=8 * width).reshape(
        -1, num_rows
    )
    np.cumsum(rows[0], out=rows[0])
    return rows
