"""A lookup table from 64-bit hashes to integer rows, stored as sorted arrays that workers memory-map.

The high 32 bits of a hash select a shard and a bucket, so only the low 32 bits need to be stored. Lookups then have
a false positive rate of about four in a billion. Setting `whole_hashes` eliminates false positives.

A shard is sized so that one task can sort it in memory. Consecutive shards are concatenated into one file and searched
together, because each file access has a fixed overhead regardless of how many hashes are looked up.
"""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hubspread.llm.batches import lengths_to_offsets, groups, stable_argsort
from hubspread.llm.shared_files import open_memory_mapped, write_arrow_atomically

ShardWriter = Callable[[int, np.ndarray, np.ndarray], None]

_HASHES_PER_BUCKET = 16
_MAX_MAPPED_FILES = 8192
_MAX_READ_BYTES = 512 << 20


class _Shard(NamedTuple):
    """Hashes sorted by bucket, with their rows dictionary-encoded so that duplicates are stored once."""

    bucket_sizes: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray
    rows: np.ndarray


class _ShardFile(NamedTuple):
    """Concatenated shards, with the bucket and row offsets of each."""

    first_buckets: np.ndarray
    first_rows: np.ndarray
    bucket_bounds: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class HashArrays:
    """A table of `width` columns stored in a shared folder. Input and output rows have shape `(width, n_rows)`.

    Never overwrite a folder, because executors cache its files by path.
    """

    folder: str
    shards: int
    width: int
    whole_hashes: bool = False
    shards_per_file: int = 1

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each hash."""
        return (_high_32_bits(hashes) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )

    def writer(self) -> ShardWriter:
        """Return a function that writes a shard, given its id, all its distinct hashes and their rows.

        A file's shards must be passed in order. They are buffered, and flushed when the last one is received.
        """
        buffered_shards = []

        def write_shard(shard: int, hashes: np.ndarray, rows: np.ndarray) -> None:
            file_index, local_shard_id = divmod(shard, self.shards_per_file)
            if local_shard_id != len(buffered_shards):
                raise ValueError(f"Shard {shard} came out of turn")
            buffered_shards.append(self._sorted(hashes, rows))
            if len(buffered_shards) == self.shards_per_file or shard == self.shards - 1:
                write_arrow_atomically(
                    self._path(file_index), _concat_shards(buffered_shards)
                )
                buffered_shards.clear()

        return write_shard

    def tally(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct rows of a shard and the number of hashes that map to each."""
        file_index, local_shard_id = divmod(shard, self.shards_per_file)
        file = self._mapped(file_index)
        offset_indices = [local_shard_id, local_shard_id + 1]
        row_slice = slice(*file.first_rows[offset_indices])
        entry_slice = slice(*file.bucket_bounds[file.first_buckets[offset_indices]])
        return file.rows[row_slice].T, np.bincount(file.codes[entry_slice])

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that looks up rows by hash. Missing hashes get a row of zeros."""
        load_cached = functools.lru_cache(_MAX_MAPPED_FILES)(self._mapped)

        def get_file(file_index: int) -> _ShardFile:
            # Memory-mapped files need no allocation, but files that had to be read into memory do.
            if pa.total_allocated_bytes() > _MAX_READ_BYTES:
                load_cached.cache_clear()
            return load_cached(file_index)

        def look_up(hashes: np.ndarray) -> np.ndarray:
            result = np.zeros((len(hashes), self.width), np.int64)
            shard_ids = self.shard_of(hashes)
            for file_index, query_indices in groups(shard_ids // self.shards_per_file):
                if len((file := get_file(file_index)).hashes):
                    local_shard_ids = (
                        shard_ids[query_indices].astype(np.intp)
                        - file_index * self.shards_per_file
                    )
                    found_mask, rows = self._find(
                        file, local_shard_ids, hashes[query_indices]
                    )
                    result[query_indices[found_mask]] = rows
            return result.T

        return look_up

    def _sorted(self, hashes: np.ndarray, rows: np.ndarray) -> _Shard:
        bucket_count = len(hashes) // _HASHES_PER_BUCKET + 1
        buckets = self._buckets(hashes, bucket_count)
        stored_hashes = self._stored_part(hashes)
        order = stable_argsort(stored_hashes)
        order = order[
            np.argsort(
                buckets[order].astype(np.min_scalar_type(bucket_count)), kind="stable"
            )
        ]
        values = np.ascontiguousarray(rows.T, np.min_scalar_type(rows.max(initial=0)))
        row_type = pa.binary(self.width * values.itemsize)
        encoded_rows = pa.Array.from_buffers(
            row_type, len(hashes), [None, pa.py_buffer(values.ravel())]
        ).dictionary_encode()
        codes = encoded_rows.indices.to_numpy()
        distinct_rows = np.zeros(
            (len(encoded_rows.dictionary), self.width), values.dtype
        )
        distinct_rows[codes] = values
        codes = codes[order].astype(np.min_scalar_type(len(distinct_rows)))
        return _Shard(
            np.bincount(buckets, minlength=bucket_count),
            stored_hashes[order],
            codes,
            distinct_rows,
        )

    def _find(
        self, file: _ShardFile, local_shard_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the hashes found in a file, and their rows. `local_shard_ids` are relative to the file."""
        buckets = file.first_buckets[local_shard_ids] + self._buckets(
            hashes, np.diff(file.first_buckets)[local_shard_ids]
        )
        starts = file.bucket_bounds[buckets]
        stops = file.bucket_bounds[buckets + 1]
        found_mask, entry_indices = _binary_search_ranges(
            file.hashes, self._stored_part(hashes), starts, stops
        )
        return found_mask, file.rows.take(
            file.first_rows[local_shard_ids[found_mask]] + file.codes[entry_indices],
            axis=0,
        )

    def _buckets(
        self, hashes: np.ndarray, bucket_count: int | np.ndarray
    ) -> np.ndarray:
        return (_high_32_bits(hashes) // self.shards % bucket_count).astype(np.int64)

    def _stored_part(self, hashes: np.ndarray) -> np.ndarray:
        return hashes if self.whole_hashes else hashes.astype(np.uint32)

    def _path(self, file_index: int) -> str:
        return f"{self.folder}/{file_index:06d}.arrow"

    def _mapped(self, file_index: int) -> _ShardFile:
        with open_memory_mapped(self._path(file_index)) as source:
            *arrays, rows = (
                column.values.to_numpy()
                for column in pa.ipc.open_file(source).get_batch(0).columns
            )
        return _ShardFile(*arrays, rows.reshape(-1, self.width))


def _concat_shards(shards: Sequence[_Shard]) -> pa.RecordBatch:
    """Concatenate shards into a single-row batch with one list column per `_ShardFile` field."""
    bucket_sizes, *data_arrays = map(np.concatenate, zip(*shards))
    first_buckets = lengths_to_offsets(
        [len(shard.bucket_sizes) for shard in shards]
    ).astype(np.uint32)
    first_rows = lengths_to_offsets([len(shard.rows) for shard in shards])
    bucket_bounds = lengths_to_offsets(bucket_sizes)
    file = _ShardFile(
        first_buckets,
        first_rows,
        bucket_bounds.astype(np.min_scalar_type(-1 - bucket_bounds[-1])),
        *data_arrays,
    )
    return pa.record_batch(
        [
            pa.LargeListArray.from_arrays([0, array.size], array.ravel())
            for array in file
        ],
        file._fields,
    )


def _high_32_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _binary_search_ranges(
    values: np.ndarray, targets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Binary search for each target in its own sorted range. Return a mask of those found, and their positions."""
    positions = starts.astype(np.int64)
    last_positions = stops.astype(np.int64) - 1
    for bit in reversed(range(int((last_positions - positions).max()).bit_length())):
        probes = np.minimum(positions + (1 << bit), last_positions)
        positions += (probes - positions) * (values[probes] <= targets)
    found_mask = (starts < stops) & (values.take(positions, mode="clip") == targets)
    return found_mask, positions[found_mask]
