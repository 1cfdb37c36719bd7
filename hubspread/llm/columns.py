"""Column helpers shared by the corpus operators."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_PASSTHROUGH_PREFIX = "input:"


def stash_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add an operator's `working_cols` and prefix all input columns to avoid name collisions."""
    stashed_names = [
        f"{_PASSTHROUGH_PREFIX}{index}:{name}" for index, name in enumerate(df.columns)
    ]
    return df.select("*", *working_cols.values()).toDF(*stashed_names, *working_cols)


def restore_input_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the stashed input columns and append `result_cols`, which replace input columns of the same name."""
    names = {
        col.replace("`", "``"): col.split(":", 2)[2]
        for col in df.columns
        if col.startswith(_PASSTHROUGH_PREFIX)
    }
    input_cols = [
        F.col(f"`{col}`").alias(name)
        for col, name in names.items()
        if name.lower() not in result_cols
    ]
    return df.select(*input_cols, *result_cols)


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add or replace a column for each of the given `fields`, using the first column to hold `struct` temporarily."""
    return df.withColumn(fields[0], struct).withColumns(
        {field: F.col(fields[0])[field] for field in fields}
    )


def lower_ascii(text: str | Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: str | Column) -> Column:
    """Extract the lowercased host: the text after the first `://`, up to `/`, `?` or `#`.

    Return an empty string if the URL is null or has no `://`.
    """
    return lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: str | Column) -> Column:
    """Extract the path: the text after the host, up to `?` or `#`.

    Return an empty string if the URL is null or has no `://`.
    """
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)
