"""Market tables in the session catalog, bucketed and sorted so that per-curve operations need no shuffle.

Publishing shuffles the fact tables once. Spark then knows that all rows of a curve and month are in one bucket,
so aggregations, windows and joins on those keys need no shuffle. The month is part of the key to spread a hot curve
over many buckets. Within a file, rows are sorted by curve and time, so a filter on either skips row groups.

A refresh shuffles only the new files. They become an additional table partition with the same bucketing,
and Spark reads a bucket's files across all partitions in one task.
"""

import hashlib
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hubspread.functions.market_time import month_start
from hubspread.sources import files
from hubspread.sources.deliveries import Deliveries
from hubspread.sources.schemas import SCHEMAS
from hubspread.sources.sinks import (
    current_version_dir,
    has_committed_version,
    new_version,
    superseded_folders,
)
from hubspread.sources.tables import Source, read_table

# A single task sorts a whole bucket on write and aggregates it in each query, so a bucket must fit in task memory.
ROWS_PER_BUCKET = 2_000_000
# Each append adds a file to every bucket, so a table is fully rewritten after this many appends.
MAX_ADDITIONS = 64

_ROWS_PER_FILE = 50_000_000
_LAYOUT_FILE = "_LAYOUT"


class _FactColumns(NamedTuple):
    curve: str
    time: str


_FACT_TABLES = {
    "prices": _FactColumns("curve_id", "start_time"),
    "series": _FactColumns("series_id", "start_time"),
    "forward_prices": _FactColumns("curve_id", "trade_date"),
}


class _Layout(NamedTuple):
    """Metadata for a table version: its catalog name, bucketing and sort order.

    A refreshed table also includes the files of the versions in `builds_on`. `rows` is the total row count across
    these versions, and `deliveries` is the digest of the input files they were loaded from.
    """

    name: str
    buckets: int
    bucket_by: list[str]
    sort_by: list[str]
    builds_on: Sequence[str] = ()
    deliveries: str | None = None
    rows: int = 0


class _PendingUpdate(NamedTuple):
    """A planned update that adds `fresh` to the `base` version, if one is still valid. `rows` is the new row count."""

    deliveries: Deliveries
    base: _Layout | None
    fresh: DataFrame
    rows: int


class Warehouse(Mapping[str, DataFrame]):
    """The market tables in one catalog database. Pass it to any query as its source."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        if not database.isidentifier():
            raise ValueError(f"{database!r} is not a plain name for a database")
        self.spark, self.database = spark, database

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(f"The database {self.database} has no table {table}")
        return self.spark.table(f"{self.database}.{table}")

    def __contains__(self, table: object) -> bool:
        return table in SCHEMAS and self.spark.catalog.tableExists(
            f"{self.database}.{table}"
        )

    def __iter__(self) -> Iterator[str]:
        return (table for table in SCHEMAS if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def publish_warehouse(
    spark: SparkSession,
    source: Source,
    folder: str,
    tables: Iterable[str] = tuple(SCHEMAS),
    *,
    database: str | None = None,
    whole_curves: bool = False,
) -> Warehouse:
    """Write `tables` under `folder` and register them in a database, whose default name is derived from `folder`.

    With `whole_curves`, a bucket holds all months of its curves, and futures curves are co-bucketed with their
    settlements. This avoids the shuffle in every per-curve query, but only suits feeds that are not skewed by curve.

    Each table is written as a new version behind a view, so readers switch to it atomically and no file is deleted.
    """
    input_dfs = {table: read_table(spark, source, table) for table in tables}
    warehouse = _create_database(spark, folder, database)
    max_rows = max(
        (df.count() for table, df in input_dfs.items() if table in _FACT_TABLES),
        default=0,
    )
    buckets = _compute_bucket_count(spark, max_rows)
    for table, df in input_dfs.items():
        _write_version(
            df,
            warehouse.database,
            folder,
            table,
            _build_layout(table, buckets, whole_curves),
        )
    return open_warehouse(spark, folder, warehouse.database)


def refresh_warehouse(
    spark: SparkSession,
    source: str | os.PathLike,
    folder: str,
    tables: Iterable[str] = tuple(SCHEMAS),
    *,
    database: str | None = None,
    whole_curves: bool = False,
) -> Warehouse:
    """Like `publish_warehouse`, but read only the files added to the `source` directory since the last refresh.

    A table is fully rewritten if an ingested file was modified or deleted, if a fact table exceeds twice its bucket
    capacity, or after `MAX_ADDITIONS` appends. An invalid file raises a `SchemaError` before any table changes, and an
    interrupted run is safe to retry. Earlier versions may still be in use: delete only those returned by
    `list_unreferenced_versions`.
    """
    if isinstance(source, Mapping):
        raise TypeError(
            "A refresh tells deliveries by their files, so its source must be a folder"
        )
    updates = {table: _plan_update(spark, source, folder, table) for table in tables}
    warehouse = _create_database(spark, folder, database)
    max_rows = max(
        (update.rows for table, update in updates.items() if table in _FACT_TABLES),
        default=0,
    )
    buckets = max(
        (update.base.buckets for update in updates.values() if update.base), default=0
    )
    if not buckets or max_rows > 2 * buckets * ROWS_PER_BUCKET:
        # Start buckets at half capacity so that a growing table rarely needs a full rewrite.
        buckets = _compute_bucket_count(spark, 2 * max_rows)

    for table, (deliveries, base, pending_df, row_count) in updates.items():
        layout = _build_layout(table, buckets, whole_curves)._replace(
            deliveries=deliveries.digest, rows=row_count
        )
        same_bucketing = base is not None and _bucketing_clause(
            base
        ) == _bucketing_clause(layout)
        if same_bucketing and base.deliveries == deliveries.digest:
            continue
        if same_bucketing and len(base.builds_on) < MAX_ADDITIONS:
            current_version = current_version_dir(spark, folder, table).rpartition("/")[
                2
            ]
            layout = layout._replace(builds_on=[*base.builds_on, current_version])
        elif base:
            pending_df = deliveries.read()
        deliveries.record()
        _write_version(pending_df, warehouse.database, folder, table, layout)
    return open_warehouse(spark, folder, warehouse.database)


def open_warehouse(
    spark: SparkSession, folder: str, database: str | None = None
) -> Warehouse:
    """Register the current tables of a published `folder` in the catalog. Entries persist only with a metastore."""
    warehouse = _create_database(spark, folder, database)
    for table in (
        table for table in SCHEMAS if has_committed_version(spark, folder, table)
    ):
        layout, versions = _read_current_layout(spark, folder, table)
        name = f"{warehouse.database}.{layout.name}"
        projection = "*"
        columns = SCHEMAS[table].toDDL() + (
            ", month DATE" if table in _FACT_TABLES else ""
        )
        storage = f"USING parquet {_bucketing_clause(layout)} {_location_clause(versions[-1])}"
        if layout.builds_on:
            name = f"{name}_all"
            projection = "* EXCEPT (part)"
            parts = " ".join(
                f"PARTITION (part = {part}) {_location_clause(path)}"
                for part, path in enumerate(versions)
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}, part INT) {storage} PARTITIONED BY (part)"
            )
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {parts}")
        else:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) {storage}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.database}.{table} AS SELECT {projection} FROM {name}"
        )
    return warehouse


def list_unreferenced_versions(
    spark: SparkSession, folder: str, table: str
) -> list[str]:
    """List the version directories that a warehouse table no longer references, for a retention job to delete."""
    _, active_versions = _read_current_layout(spark, folder, table)
    return [
        version
        for version in superseded_folders(spark, folder, table)
        if version not in active_versions
    ]


def read_with_month(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a fact table with each row's month start as `month`. Group by curve and `month` to use warehouse buckets."""
    return (
        source[table]
        if isinstance(source, Warehouse)
        else _with_month(read_table(spark, source, table), table)
    )


def _with_month(rows: DataFrame, table: str) -> DataFrame:
    return rows.withColumn("month", month_start(_FACT_TABLES[table].time))


def _create_database(
    spark: SparkSession, folder: str, database: str | None
) -> Warehouse:
    warehouse = Warehouse(
        spark, database or f"market_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {warehouse.database}")
    return warehouse


def _read_current_layout(
    spark: SparkSession, folder: str, table: str
) -> tuple[_Layout, list[str]]:
    """Return a table's current layout and the version directories it references, newest last."""
    version_dir = current_version_dir(spark, folder, table)
    layout = _Layout(
        **json.loads(files.read_text(spark, f"{version_dir}/{_LAYOUT_FILE}"))
    )
    return layout, [
        *(f"{folder}/{table}/{base_version}" for base_version in layout.builds_on),
        version_dir,
    ]


def _plan_update(
    spark: SparkSession, source: str | os.PathLike, folder: str, table: str
) -> _PendingUpdate:
    deliveries = Deliveries(spark, source, table, f"{folder}/ledgers")
    layout = (
        _read_current_layout(spark, folder, table)[0]
        if has_committed_version(spark, folder, table)
        else None
    )
    base = (
        layout
        if layout and layout.deliveries and deliveries.include(layout.deliveries)
        else None
    )
    pending_df = deliveries.read_since(base.deliveries if base else None)
    return _PendingUpdate(
        deliveries, base, pending_df, pending_df.count() + (base.rows if base else 0)
    )


def _compute_bucket_count(spark: SparkSession, rows: int) -> int:
    target_buckets = max(
        math.ceil(rows / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def _build_layout(table: str, buckets: int, whole_curves: bool) -> _Layout:
    name = f"{table}_{uuid4().hex}"
    if columns := _FACT_TABLES.get(table):
        return _Layout(
            name,
            buckets,
            [columns.curve] if whole_curves else [columns.curve, "month"],
            list(columns),
        )
    bucket_keys = ["curve_id"] if whole_curves and table == "forward_curves" else []
    return _Layout(name, buckets, bucket_keys, bucket_keys)


def _write_version(
    rows: DataFrame, database: str, folder: str, table: str, layout: _Layout
) -> None:
    rows = _with_month(rows, table) if table in _FACT_TABLES else rows
    writer = rows.write
    if layout.bucket_by:
        # Use one task per bucket; otherwise every task would write a file into every bucket.
        writer = rows.repartition(layout.buckets, *layout.bucket_by).write
        writer = writer.bucketBy(layout.buckets, *layout.bucket_by).sortBy(
            *layout.sort_by
        )
    with new_version(rows.sparkSession, folder, table) as version_dir:
        writer.saveAsTable(
            f"{database}.{layout.name}",
            "parquet",
            path=version_dir,
            maxRecordsPerFile=_ROWS_PER_FILE,
        )
        files.publish_text(
            rows.sparkSession,
            f"{version_dir}/{_LAYOUT_FILE}",
            json.dumps(layout._asdict()),
        )


def _location_clause(folder: str) -> str:
    return "LOCATION '" + folder.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _bucketing_clause(layout: _Layout) -> str:
    bucket_keys = ", ".join(layout.bucket_by)
    sort_keys = ", ".join(layout.sort_by)
    return (
        f"CLUSTERED BY ({bucket_keys}) SORTED BY ({sort_keys}) INTO {layout.buckets} BUCKETS"
        if bucket_keys
        else ""
    )
