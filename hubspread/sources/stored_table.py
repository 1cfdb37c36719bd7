"""A Parquet table that incremental jobs can update atomically.

Overwriting a partition in place loses its rows if the job fails midway. Instead, an update writes the changed
partitions to a new directory and then commits a small manifest, which lists the current directories of every
partition and records the job's progress. Data and progress are therefore committed atomically.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from hubspread.operators.resample import Grain
from hubspread.sources import files
from hubspread.sources.sinks import rebalance_for_write

# Once appends have spread a partition over this many directories, the next append compacts it.
MAX_FOLDERS_PER_PARTITION = 32


class PartitionSpec(NamedTuple):
    """A table's partitioning: `partition` maps a row to its partition, the unit that an update rewrites."""

    name: str
    partition: Column


def partition_by_period(time: str, grain: Grain) -> PartitionSpec:
    """Partition a table by the calendar period of a time column."""
    return PartitionSpec(f"{grain} of {time}", grain.end_of(time))


def partition_by_bucket(key: str, buckets: int) -> PartitionSpec:
    """Partition a table that has no time dimension by a hash of its key."""
    return PartitionSpec(
        f"{buckets} buckets of {key}", pmod(xxhash64(key), lit(buckets))
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table at `path`. Its partitioning cannot change after the first update.

    `combine` reduces rows to one per key and must be associative. A writer can then append partial aggregates
    without rewriting existing data: they are merged on read, and permanently when their partition is compacted.
    """

    spark: SparkSession
    path: str
    schema: str
    layout: PartitionSpec
    combine: Callable[[DataFrame], DataFrame] = _identity

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the current rows of the given partitions (all by default)."""
        folders = self._folders(partitions)
        compacted_df = self._rows_in(
            {name: dirs for name, dirs in folders.items() if len(dirs) == 1}
        )
        fragmented = {name: dirs for name, dirs in folders.items() if len(dirs) > 1}
        return (
            compacted_df.unionByName(self.combine(self._rows_in(fragmented)))
            if fragmented
            else compacted_df
        )

    def read_parts(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the rows of the given partitions (all by default) as written, without applying `combine`."""
        return self._rows_in(self._folders(partitions))

    def progress(self) -> dict:
        """Return the input progress recorded by all updates so far."""
        return self._manifest()["progress"]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that `rows` belong to. The list is bounded by the number of periods or buckets."""
        partitions_df = rows.select(self.layout.partition.alias("part")).distinct()
        return [
            row.part
            for row in partitions_df.select(col("part").cast("string")).collect()
        ]

    def merge(
        self, changes: DataFrame, partitions: list[str], progress: Mapping
    ) -> None:
        """Merge `changes` into `partitions` and compact them. All changes must belong to those partitions."""
        self.replace(
            self.combine(self.read_parts(partitions).unionByName(changes)),
            partitions,
            progress,
        )

    def append(
        self, rows: DataFrame, progress: Mapping, *, gathered: bool = False
    ) -> None:
        """Atomically append `rows`, which must already be combined, and record `progress`. See `replace`."""
        to_compact = [
            name
            for name, dirs in self._folders().items()
            if len(dirs) >= MAX_FOLDERS_PER_PARTITION
        ]
        if to_compact:
            rows = self.combine(rows.unionByName(self.read_parts(to_compact)))
        self.replace(rows, to_compact, progress, gathered=gathered and not to_compact)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] | None,
        progress: Mapping,
        *,
        gathered: bool = False,
    ) -> None:
        """Atomically overwrite `partitions` (all if None) with `rows` and record `progress`.

        Set `gathered` to skip the shuffle before the write when each task already holds rows of only a few partitions.
        """
        manifest = self._manifest()
        if manifest["layout"] != self.layout.name:
            raise ValueError(
                f"{self.path} is divided by {manifest['layout']}, not by {self.layout.name}"
            )
        folder = f"{manifest['version'] + 1:010d}-{uuid4().hex}"
        output_df = rows.select(
            *StructType.fromDDL(self.schema).names, self.layout.partition.alias("part")
        )
        output_df = output_df if gathered else rebalance_for_write(output_df, ["part"])
        output_df.write.partitionBy("part").parquet(f"{self.path}/data/{folder}")

        for name in list(manifest["folders"]) if partitions is None else partitions:
            manifest["folders"].pop(name, None)
        for name in self._partitions_in(folder):
            manifest["folders"].setdefault(name, []).append(folder)
        self._publish_after(manifest, progress)

    def record(self, progress: Mapping) -> None:
        """Record `progress` without changing any data."""
        self._publish_after(self._manifest(), progress)

    def superseded_folders(self) -> list[str]:
        """List directories replaced by later updates, for a retention job to delete once they have no readers."""
        manifest = self._manifest()
        return [
            f"{self.path}/data/{folder}/part={name}"
            for folder in files.list_names(self.spark, f"{self.path}/data")
            if int(folder.split("-")[0]) <= manifest["version"]
            for name in self._partitions_in(folder)
            if folder not in manifest["folders"].get(name, [])
        ]

    def _folders(self, partitions: Iterable[str] | None = None) -> dict[str, list[str]]:
        folders = self._manifest()["folders"]
        return (
            folders
            if partitions is None
            else {name: folders[name] for name in folders.keys() & set(partitions)}
        )

    def _rows_in(self, folders: Mapping[str, list[str]]) -> DataFrame:
        paths = [
            f"{self.path}/data/{folder}/part={name}"
            for name in folders
            for folder in folders[name]
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _publish_after(self, manifest: dict, progress: Mapping) -> None:
        updated = manifest | {
            "version": manifest["version"] + 1,
            "progress": {**manifest["progress"], **progress},
        }
        files.publish_text(
            self.spark, self._manifest_path(updated["version"]), json.dumps(updated)
        )

    def _partitions_in(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/data/{folder}")
        return [
            name.removeprefix("part=") for name in names if name.startswith("part=")
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _manifest(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so a binary search avoids a directory listing."""

        def is_unused(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_unused)
        if version == 0:
            return {
                "version": 0,
                "layout": self.layout.name,
                "folders": {},
                "progress": {},
            }
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))
