"""Pairwise correlation between DataFrame columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    get,
    inline,
    lit,
    sequence,
    struct,
)

from hubspread.functions.statistics import pearson


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `col_a`, `col_b` and Pearson's `correlation` for every ordered pair of `columns`.

    Each correlation uses the rows where both columns are non-null, and is null if either is constant on those rows.
    Only the upper triangle is computed, and each task shuffles one partial aggregate per pair.
    """
    values = df.select(
        array(*[col(name).cast("double") for name in columns]).alias("values")
    )
    # A null placeholder row ensures every pair appears even when the input is empty.
    null_row = df.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("array<double>")
    )
    last_index = lit(len(columns) - 1)
    upper_triangle = (
        values.union(null_row)
        .withColumn("a", explode(sequence(lit(0), last_index)))
        .withColumn("b", explode(sequence("a", last_index)))
        .groupBy("a", "b")
        .agg(pearson(get("values", "a"), get("values", "b")).alias("correlation"))
    )
    names = lit(list(columns))
    a, b = get(names, "a"), get(names, "b")
    ordered_pairs = [
        struct(x.alias("col_a"), y.alias("col_b")) for x, y in ((a, b), (b, a))
    ]
    return upper_triangle.select(
        inline(array_distinct(array(*ordered_pairs))), "correlation"
    )
