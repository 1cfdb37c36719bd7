"""Write results as named, versioned tables in an output directory.

Each write goes to a new version directory, such as `<output_dir>/<name>/v000002`, and is committed with a
`_FINISHED` marker. Readers see the latest committed version, so a rerun replaces the table atomically and a failed
run leaves it unchanged. Files are never deleted. Each write returns a DataFrame that reads back the written data.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hubspread.sources import files

# Spreadsheet-compatible CSV options that preserve microseconds, quotes and leading or trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Cap each extract file just below the spreadsheet row limit.
_MAX_SHEET_ROWS = 1_000_000
_VERSION_PATTERN = re.compile(r"v\d{6}")
_COMMIT_MARKER = "_FINISHED"


def write_table(
    frame: DataFrame,
    output_dir: str,
    name: str,
    partition_by: Sequence[str] = (),
    *,
    gathered: bool = False,
) -> DataFrame:
    """Write `frame` as a Parquet table, optionally partitioned by the `partition_by` columns.

    Set `gathered` to skip the shuffle when rows are already clustered so that each task writes to few partitions.
    """
    with new_version(frame.sparkSession, output_dir, name) as path:
        (
            frame if gathered else rebalance_for_write(frame, partition_by)
        ).write.partitionBy(*partition_by).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def write_extract(
    frame: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `frame` as CSV files with a header, for use in spreadsheets."""
    with new_version(frame.sparkSession, output_dir, name) as path:
        writer = rebalance_for_write(frame, partition_by).write.partitionBy(
            *partition_by
        )
        writer.options(maxRecordsPerFile=_MAX_SHEET_ROWS, **CSV_OPTIONS).csv(path)
    # Unquoted empty fields are always read as null; a custom `nullValue` preserves quoted empty strings.
    reader = frame.sparkSession.read.options(
        multiLine="true", nullValue="\0", **CSV_OPTIONS
    )
    return reader.csv(path, frame.schema).select(*frame.columns)


def has_committed_version(spark: SparkSession, output_dir: str, name: str) -> bool:
    """Return whether the table has a committed version."""
    return _latest_committed_version(spark, output_dir, name) is not None


def current_version_dir(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the directory of the latest committed version, which contains plain Parquet or CSV files."""
    if path := _latest_committed_version(spark, output_dir, name):
        return path
    raise FileNotFoundError(f"{output_dir} has no finished table {name}")


def superseded_folders(spark: SparkSession, output_dir: str, name: str) -> list[str]:
    """List versions older than the current one, which a retention job can delete once they have no readers.

    Warehouse tables can reference earlier versions; use `warehouse.list_unreferenced_versions` for those.
    """
    current_dir = current_version_dir(spark, output_dir, name)
    return [
        path for path in _list_versions(spark, output_dir, name) if path < current_dir
    ]


def rebalance_for_write(frame: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Large partitions are split across tasks."""
    return frame.hint("rebalance", *partition_by) if partition_by else frame


@contextmanager
def new_version(spark: SparkSession, output_dir: str, name: str) -> Iterator[str]:
    """Yield the directory for the table's next version, and commit it if the `with` block succeeds."""
    table_dir = f"{output_dir}/{name}"
    entries = [
        entry
        for entry in files.list_names(spark, table_dir)
        if not entry.startswith(".")
    ]
    if not all(map(_VERSION_PATTERN.fullmatch, entries)):
        raise FileExistsError(
            f"{table_dir} exists and is not a table that this library wrote"
        )
    path = (
        f"{table_dir}/v{max((int(entry[1:]) for entry in entries), default=0) + 1:06d}"
    )
    yield path
    files.publish_text(spark, f"{path}/{_COMMIT_MARKER}", "")


def _list_versions(spark: SparkSession, output_dir: str, name: str) -> list[str]:
    table_dir = f"{output_dir}/{name}"
    return [
        f"{table_dir}/{entry}"
        for entry in files.list_names(spark, table_dir)
        if _VERSION_PATTERN.fullmatch(entry)
    ]


def _latest_committed_version(
    spark: SparkSession, output_dir: str, name: str
) -> str | None:
    newest_first = reversed(_list_versions(spark, output_dir, name))
    return next(
        (
            path
            for path in newest_first
            if files.exists(spark, f"{path}/{_COMMIT_MARKER}")
        ),
        None,
    )
