"""Validate every Parquet file of a table against its declared schema.

Spark reads a column missing from a file as nulls, and reports either one file's schema or the merged schema. Only the
footers reveal which file is mismatched, so the executors read every footer and return only the errors. For a
handful of files, the driver reads the footers directly to avoid launching a job.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    count_if,
    input_file_name,
    isnull,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
)

from hubspread.sources import files
from hubspread.sources.files import escaped
from hubspread.sources.schemas import SCHEMAS, SchemaError
from hubspread.sources.workspace import materialize

MAX_DRIVER_FILES = 16
# If the Python workers fail to open more files than this, assume they have no access to the storage.
MAX_RETRIED_FILES = 1000

# A Parquet file ends with a 4-byte footer length followed by a 4-byte magic number.
_TRAILER_BYTES = 8
_MAX_CONCURRENT_READS = 16
_ERRORS_SCHEMA = pa.schema({"path": pa.string(), "problem": pa.string()})

# Stored types that the Parquet reader converts losslessly to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": ("int",),
    "double": ("float",),
    "timestamp_ntz": ("timestamp",),
}
# Spark type names for Parquet physical types, and for signed integers by bit width.
_PHYSICAL_TYPES = {
    "BOOLEAN": "boolean",
    "INT32": "int",
    "INT64": "bigint",
    "INT96": "timestamp",
    "FLOAT": "float",
    "DOUBLE": "double",
    "BYTE_ARRAY": "binary",
    "FIXED_LEN_BYTE_ARRAY": "binary",
}
_INTEGER_TYPES = {
    8: "tinyint",
    16: "smallint",
    32: "int",
    64: "bigint",
    128: "decimal(20,0)",
}


def list_file_metadata(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List `path`, `length` and `modificationTime` of files or a directory tree. `content` is read only if selected."""
    patterns = paths if isinstance(paths, str) else list(map(escaped, paths))
    return spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)


def get_partition_columns(path: str, table: str) -> list[str]:
    """Return the declared columns that appear as partition directories in `path`, ignoring any above the table root."""
    return re.findall(
        _partition_dir_pattern(table), re.sub(_table_prefix_pattern(table), "", path)
    )


def check_files(spark: SparkSession, paths: Sequence[str], table: str) -> None:
    """Validate files, raising a `SchemaError` that lists the missing and mistyped columns of the first invalid one."""
    if len(paths) > MAX_DRIVER_FILES:
        check_listing(list_file_metadata(spark, paths), table)
        return
    if layouts := sorted((get_partition_columns(path, table), path) for path in paths):
        _require_consistent_partitioning(layouts[0], layouts[-1], table)
    errors = {
        path: _describe_schema_mismatch(
            path, _read_footer(partial(files.read_tail, spark, path)), table
        )
        for path in paths
    }
    if invalid_paths := sorted(path for path in errors if errors[path]):
        raise _build_schema_error(
            invalid_paths[0], errors[invalid_paths[0]], len(invalid_paths)
        )


def check_listing(listed: DataFrame, table: str) -> None:
    """Like `check_files`, for any subset of `list_file_metadata` rows. Errors reach the driver as one summary row."""
    relative_path = regexp_replace("path", _table_prefix_pattern(table), "")
    layout = struct(
        regexp_extract_all(relative_path, lit(_partition_dir_pattern(table))), "path"
    )
    if all(min_max_layouts := listed.agg(F.min(layout), F.max(layout)).first()):
        _require_consistent_partitioning(*min_max_layouts, table)
    error_count, unreadable_count, first_error = _summarise_errors(
        _validate_footers_on_workers(listed, table)
    )
    if unreadable_count:
        error_count, _, first_error = _summarise_errors(file_faults(listed, table))
    if error_count:
        raise _build_schema_error(first_error.path, first_error.problem, error_count)


def check_folder(listed: DataFrame, table: str) -> None:
    """Like `check_listing`, for a full listing. Also rejects empty files (e.g. failed uploads), which have no row."""
    file_count = files.input_file_count(listed)
    nonempty_count = listed.count()
    if file_count > nonempty_count:
        empty_files_df = files.input_file_names(listed).exceptAll(
            listed.select(input_file_name())
        )
        path = unquote(empty_files_df.agg(F.min("name")).first()[0])
        raise _build_schema_error(
            path,
            _describe_schema_mismatch(path, b"", table),
            file_count - nonempty_count,
        )
    check_listing(listed, table)


def file_faults(listed: DataFrame, table: str) -> DataFrame:
    """Return the `path` and `problem` of each file from `list_file_metadata` that fails validation for `table`.

    Files that the Python workers could not open are retried through Spark. If there are few, only those are reread,
    so a timed-out request costs one file read rather than a full table scan.
    """
    # Materialize the result, because recomputing it might fail on different files.
    errors_df = materialize(_validate_footers_on_workers(listed, table), "file-faults")
    retry_paths = [
        path
        for (path,) in errors_df.filter(isnull("problem"))
        .select("path")
        .take(MAX_RETRIED_FILES + 1)
    ]
    if not retry_paths:
        return errors_df
    if len(retry_paths) > MAX_RETRIED_FILES or len(retry_paths) == listed.count():
        return _relayed_faults(listed, table)
    return errors_df.dropna().union(
        _relayed_faults(list_file_metadata(listed.sparkSession, retry_paths), table)
    )


def _table_prefix_pattern(table: str) -> str:
    return rf"^.*?/{table}\.parquet(?=/|$)"


def _partition_dir_pattern(table: str) -> str:
    return f"/({'|'.join(SCHEMAS[table].names)})=[^/]*(?=/)"


def _require_consistent_partitioning(
    first: tuple[list[str], str], last: tuple[list[str], str], table: str
) -> None:
    """Reject mixed layouts: once Spark discovers partition directories, it silently skips files outside them."""
    if first[0] != last[0]:
        raise SchemaError(
            f"{table} has files under different partition folders, such as {first[1]} and {last[1]}"
        )


def _summarise_errors(errors_df: DataFrame) -> tuple:
    return errors_df.agg(
        F.count("*"), count_if(isnull("problem")), F.min(struct("path", "problem"))
    ).first()


def _build_schema_error(path: str, problem: str, count: int) -> SchemaError:
    return SchemaError(
        f"{problem} (in {path}{f', the first of {count} faulty files' if count > 1 else ''})"
    )


def _validate_footers_on_workers(listed: DataFrame, table: str) -> DataFrame:
    """Validate files in the Python workers, reading only the footers. Unreadable files get a null `problem`."""

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_dir = cache(files.resolve)

        def validate_file(path: str) -> str | None:
            parent_dir, _, name = path.rpartition("/")
            try:
                fs, dir_path = resolve_dir(parent_dir)
                with fs.open_input_file(f"{dir_path}/{name}") as file:
                    size = file.size()
                    footer = _read_footer(
                        lambda count: file.read_at(
                            min(count, size), max(size - count, 0)
                        )
                    )
            except (OSError, pa.ArrowException):
                return None
            return _describe_schema_mismatch(path, footer, table)

        with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
            for paths in (batch["path"].to_pylist() for batch in batches):
                yield _build_error_batch(paths, pool.map(validate_file, paths))

    # The listing is partitioned by file size, so coalesce to avoid running one task per footer.
    paths_df = listed.select("path").coalesce(
        listed.sparkSession.sparkContext.defaultParallelism
    )
    return paths_df.mapInArrow(validate_batches, "path string, problem string")


def _relayed_faults(listed: DataFrame, table: str) -> DataFrame:
    """Validate footers extracted by Spark. This reads whole files, but the Python workers need no storage access."""

    def validate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, footers = (column.to_pylist() for column in batch.columns)
            yield _build_error_batch(
                paths,
                map(partial(_describe_schema_mismatch, table=table), paths, footers),
            )

    def trailer_byte(offset: int) -> Column:
        return conv(
            F.hex(substring("content", offset - _TRAILER_BYTES, 1)), 16, 10
        ).cast("long")

    size = least(
        sum(trailer_byte(offset) * 256**offset for offset in range(4)) + _TRAILER_BYTES,
        "length",
    ).cast("int")
    return listed.select("path", substring("content", -size, size)).mapInArrow(
        validate_batches, "path string, problem string"
    )


def _build_error_batch(
    paths: list[str], problems: Iterator[str | None]
) -> pa.RecordBatch:
    errors = [
        {"path": path, "problem": problem}
        for path, problem in zip(paths, problems)
        if problem != ""
    ]
    return pa.RecordBatch.from_pylist(errors, _ERRORS_SCHEMA)


def _read_footer(read_tail: Callable[[int], bytes]) -> bytes:
    trailer = read_tail(_TRAILER_BYTES)
    return (
        read_tail(int.from_bytes(trailer[:4], "little") + _TRAILER_BYTES)
        if trailer[4:] == b"PAR1"
        else trailer
    )


def _describe_schema_mismatch(path: str, footer: bytes, table: str) -> str:
    """Describe a file's schema mismatches, or return an empty string if it has none. Partition columns are skipped."""
    try:
        columns = pq.read_metadata(pa.BufferReader(footer)).schema
    except (OSError, pa.ArrowException):
        return f"{table} has a file that is not Parquet"
    actual_types = {
        column.path.partition(".")[0].lower(): "nested"
        for column in columns
        if column.path != column.name
    }
    actual_types |= {
        column.name.lower(): _to_spark_type(column)
        for column in columns
        if column.path == column.name
    }
    errors = []
    partition_columns = get_partition_columns(path, table)
    for field in SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name in partition_columns:
            continue
        if field.name not in actual_types:
            errors.append(f"{table} lacks the column {field.name}")
        elif actual_types[field.name] not in (
            expected_type,
            *_COMPATIBLE_TYPES.get(expected_type, ()),
        ):
            errors.append(
                f"{table}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return "; ".join(errors)


def _to_spark_type(column: pq.ColumnSchema) -> str:
    """Return the Spark type name for a Parquet column."""
    if column.max_repetition_level:
        return "nested"
    match json.loads(column.logical_type.to_json()):
        case {"Type": "None" | "Null"}:
            return _PHYSICAL_TYPES[column.physical_type]
        case {"Type": "String" | "Enum" | "JSON"}:
            return "string"
        case {"Type": "Timestamp", "timeUnit": "nanoseconds"}:
            return "timestamp in nanoseconds"
        case {"Type": "Timestamp", "isAdjustedToUTC": is_utc_adjusted}:
            return "timestamp" if is_utc_adjusted else "timestamp_ntz"
        case {"Type": "Decimal", "precision": precision, "scale": scale}:
            return f"decimal({precision},{scale})"
        case {"Type": "Int", "bitWidth": bits, "isSigned": is_signed}:
            return _INTEGER_TYPES[bits if is_signed else 2 * bits]
        case other:
            return other["Type"].lower()
