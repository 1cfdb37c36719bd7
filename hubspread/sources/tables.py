"""Readers for the market input tables."""

import os
from collections.abc import Hashable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from hubspread.functions.columns import lookup_label
from hubspread.sources import files, footers
from hubspread.sources.schemas import (
    SCHEMAS,
    conform_to_schema,
    decimals_to_double,
    nans_to_null,
)

# A directory containing `<table>.parquet` for each table, or a mapping from table name to DataFrame.
Source = str | os.PathLike | Mapping[str, DataFrame]

# Maps each table path to the fingerprint of its files when they last passed validation.
_VALIDATION_CACHE: dict[str, Hashable] = {}


def read_table(
    spark: SparkSession, source: Source, table: str, where: Column | None = None
) -> DataFrame:
    """Read an input table with its declared schema, converting NaN to null.

    Files under the table's directory are read recursively, and a `SchemaError` is raised if any does not match the
    schema. Their footers are read once, and again only after a file has been added, removed or changed.

    NaN cleanup blocks predicate pushdown on double columns. Pass such a filter as `where` to push it down to the scan.
    """
    if isinstance(source, Mapping):
        df = conform_to_schema(source[table], table)
    else:
        raw_df = _read_validated(spark, table_path(source, table), table)
        raw_df = raw_df if where is None else raw_df.filter(where)
        # Spark appends discovered partition columns even if the schema does not declare them.
        df = nans_to_null(raw_df.selectExpr(*SCHEMAS[table].names))
    # Reapply the filter, because the scan treats NaN as greater than every number.
    return df if where is None else df.filter(where)


def read_feed(
    spark: SparkSession,
    source: Source,
    feed: str,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one lake feed, casting decimals to doubles. `labels` selects and renames curve keys."""
    df = (
        read_table(spark, source, "lake_curves")
        .filter(col("feed") == feed)
        .drop("feed")
    )
    if labels is not None:
        df = df.filter(col("curve_key").isin(list(labels)))
        df = df.withColumn("curve_key", lookup_label("curve_key", labels))
    return decimals_to_double(df)


def table_path(folder: str | os.PathLike, table: str) -> str:
    """Return the path of `table` under `folder`."""
    return f"{os.fspath(folder)}/{table}.parquet"


def validate_table_schemas(
    spark: SparkSession, source: Source, tables: Iterable[str]
) -> None:
    """Raise a `SchemaError` if any file of `tables` is missing a declared column or has a type mismatch."""
    for table in tables:
        read_table(spark, source, table)


def _read_validated(spark: SparkSession, path: str, table: str) -> DataFrame:
    df = spark.read.schema(SCHEMAS[table]).parquet(path, recursiveFileLookup=True)
    sample_files = files.input_files(df, footers.MAX_DRIVER_FILES + 1)
    if len(sample_files) <= footers.MAX_DRIVER_FILES:
        fingerprint = tuple(
            files.get_file_signature(spark, file) for file in sample_files
        )
        validate = partial(footers.check_files, spark, sample_files)
    else:
        metadata_df = footers.list_file_metadata(spark, path)
        digest = metadata_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        fingerprint = digest, files.input_file_count(metadata_df)
        validate = partial(footers.check_folder, metadata_df)
    if _VALIDATION_CACHE.get(path) != fingerprint:
        validate(table)
        _VALIDATION_CACHE[path] = fingerprint
    if sample_files and footers.get_partition_columns(sample_files[0], table):
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    return df
