"""Side data that tasks read directly from shared storage, avoiding both a single-process bottleneck and a broadcast.

The storage can be a directory mounted on every node, or any file system PyArrow supports: HDFS, S3, GCS or Azure.
"""

import hashlib
import shutil
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from hubspread.sources import files
from hubspread.sources.files import resolve
from hubspread.sources.workspace import new_scratch_path

# Fraction of an executor's disk that the file cache leaves free for shuffle data.
_DISK_KEPT_FREE = 0.25


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with the session's default file system, so Python workers resolve it to the same location."""
    file_system, location = files.locate(spark, path)
    return file_system.makeQualified(location).toString()


def is_mounted(path: str) -> bool:
    """Return whether a qualified path is on a locally mounted file system."""
    return path.startswith("file:")


def open_memory_mapped(path: str) -> pa.NativeFile:
    """Open an immutable file for zero-copy reads within a task.

    Mounted files are memory-mapped in place. Remote files are downloaded to the executor's `SparkFiles` directory on
    first use and mapped from there. Caching is best effort: if disk space is low, the file is read into memory.
    """
    file_system, location = resolve(path)
    if is_mounted(path):
        return pa.memory_map(location)
    cache_path = (
        Path(SparkFiles.getRootDirectory()) / hashlib.sha256(path.encode()).hexdigest()
    )
    if not cache_path.exists():
        with file_system.open_input_file(location) as file:
            content = file.read_buffer()
        disk_usage = shutil.disk_usage(cache_path.parent)
        if disk_usage.free - content.size < _DISK_KEPT_FREE * disk_usage.total:
            return pa.BufferReader(content)
        temp_path = cache_path.with_suffix(f".{uuid4().hex}")
        temp_path.write_bytes(content)
        temp_path.replace(cache_path)
    return pa.memory_map(str(cache_path))


def write_arrow_atomically(path: str, batch: pa.RecordBatch) -> None:
    """Write an Arrow file atomically from a task, so retries and speculative execution are safe."""
    file_system, location = resolve(path)
    file_system.create_dir(location.rpartition("/")[0])
    temp_path = f"{location}.{uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    file_system.move(temp_path, location)


@dataclass(frozen=True)
class SideTable:
    """A table of arbitrary size that every task streams in batches."""

    paths: tuple[str, ...]

    @classmethod
    def store(cls, rows: DataFrame, label: str) -> "SideTable":
        """Write `rows` to shared storage as Parquet, rebalancing to avoid small files."""
        spark = rows.sparkSession
        table_dir = qualify_path(spark, new_scratch_path(spark, label))
        rows.hint("rebalance").write.parquet(table_dir)
        return cls(
            tuple(
                f"{table_dir}/{name}"
                for name in files.list_names(spark, table_dir)
                if name.endswith(".parquet")
            )
        )

    def blocks(self, rows: int) -> Iterator[pa.RecordBatch]:
        """Yield the table as record batches of at most `rows` rows."""
        for path in self.paths:
            file_system, location = resolve(path)
            with pq.ParquetFile(
                location, filesystem=file_system, buffer_size=1 << 20
            ) as parquet_file:
                yield from parquet_file.iter_batches(rows, use_threads=False)
