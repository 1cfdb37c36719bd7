"""Resample raw interval readings to hourly values.

An hourly value is a mean of means: readings are averaged per timestamp first, so that duplicates from a reloaded
interval do not give it extra weight.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from hubspread.functions.columns import any_not_null, sum_columns
from hubspread.functions.market_time import hour_start, interval_start, month_start

_QUARTERS = range(4)

# Output schema of `quarter_sums`, excluding the leading key columns.
QUARTER_SUMS_SCHEMA = (
    "hour_start timestamp_ntz, off_grid_time timestamp_ntz, "
    + ", ".join(
        f"sum_{quarter} double, count_{quarter} bigint" for quarter in _QUARTERS
    )
)


def hourly_mean(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return `keys`, `hour_start`, the hourly mean of `value_col` and the distinct timestamp count as `time_count`."""
    grouped = _with_time_means(quarter_sums(df, keys, time_col, value_col)).groupBy(
        *keys, "hour_start"
    )
    return grouped.agg(
        _mean_of_means(lit(True)).alias(value_col), F.sum("_times").alias("time_count")
    )


def hourly_pivot(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    pivot_col: str,
    columns: Mapping,
) -> DataFrame:
    """Return `keys`, `hour_start` and pivoted hourly means. `columns` maps `pivot_col` values to output names."""
    filtered = df.filter(col(pivot_col).isin(list(columns)))
    return pivot_quarter_sums(
        quarter_sums(filtered, [*keys, pivot_col], time_col, value_col),
        keys,
        pivot_col,
        columns,
    )


def quarter_sums(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Aggregate readings to a sum and count per timestamp, pivoted into one row per key and hour.

    The four quarter hours are columns, so this shuffles a quarter of the rows that grouping by timestamp
    would. Only timestamps off the 15-minute grid get their own row, identified by `off_grid_time`.
    """
    second_half = (col("_half_start") != col("hour_start")).cast("int")
    second_quarter = (col("_quarter_start") != col("_half_start")).cast("int")
    binned = (
        df.filter(col(value_col).isNotNull())
        .select(
            *keys,
            col(time_col).alias("_time"),
            value_col,
            hour_start(time_col).alias("hour_start"),
        )
        .withColumn("_half_start", interval_start("_time", 30))
        .withColumn("_quarter_start", interval_start("_time", 15))
        .withColumn("_quarter", 2 * second_half + second_quarter)
    )
    agg_exprs = []
    for quarter in _QUARTERS:
        quarter_value = when(col("_quarter") == quarter, col(value_col))
        agg_exprs += [
            F.sum(quarter_value).alias(f"sum_{quarter}"),
            count(quarter_value).alias(f"count_{quarter}"),
        ]
    off_grid_time = when(col("_time") != col("_quarter_start"), col("_time"))
    return binned.groupBy(
        *keys, "hour_start", off_grid_time.alias("off_grid_time")
    ).agg(*agg_exprs)


def merge_quarter_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the `quarter_sums` partial aggregates from several batches of readings."""
    measures = [
        f"{measure}_{quarter}" for quarter in _QUARTERS for measure in ("sum", "count")
    ]
    grouped = sums.groupBy(*keys, "hour_start", "off_grid_time")
    return grouped.agg(*[F.sum(name).alias(name) for name in measures])


def pivot_quarter_sums(
    sums: DataFrame, keys: Sequence[str], pivot_col: str, columns: Mapping
) -> DataFrame:
    """Compute the `hourly_pivot` result from `quarter_sums` output keyed by `keys` and `pivot_col`."""
    means = [
        _mean_of_means(col(pivot_col) == pivot_value).alias(name)
        for pivot_value, name in columns.items()
    ]
    return _with_time_means(sums).groupBy(*keys, "hour_start").agg(*means)


def _with_time_means(sums: DataFrame) -> DataFrame:
    """Add each row's distinct timestamp count and the sum of its per-timestamp means."""
    means = [
        coalesce(try_divide(f"sum_{n}", f"count_{n}"), lit(0.0)) for n in _QUARTERS
    ]
    time_counts = [least(f"count_{n}", lit(1)) for n in _QUARTERS]
    return sums.withColumns(
        {"_total": sum_columns(means), "_times": sum_columns(time_counts)}
    )


def _mean_of_means(condition: Column) -> Column:
    return try_divide(
        F.sum(when(condition, col("_total"))), F.sum(when(condition, col("_times")))
    )


def fill_missing_hours(hourly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a row of nulls for each missing `hour_start` between a series' first and last non-null hour.

    The fill is partitioned by month, so no single task processes a long history or a long gap.
    """
    value_cols = [name for name in hourly.columns if name not in (*keys, "hour_start")]
    one_hour = expr("INTERVAL 1 HOUR")
    non_null_hour = when(any_not_null(value_cols), col("hour_start"))
    spans = hourly.groupBy(*keys).agg(
        F.min(non_null_hour).alias("_first"), F.max(non_null_hour).alias("_last")
    )

    # Bound each month of the span with two null sentinel rows, then explode each row into the hours up to the next row.
    months = sequence(
        month_start("_first"), month_start("_last"), expr("INTERVAL 1 MONTH")
    )
    lower_bound = greatest("_first", col("_month").cast("timestamp_ntz"))
    upper_bound = least(
        col("_last") + one_hour, add_months("_month", 1).cast("timestamp_ntz")
    )
    sentinels = spans.withColumn("_month", explode(months)).select(
        *keys, "_month", explode(array(lower_bound, upper_bound)).alias("hour_start")
    )
    rows = hourly.withColumn("_month", month_start("hour_start")).unionByName(
        sentinels, allowMissingColumns=True
    )
    month_window = Window.partitionBy(*keys, "_month").orderBy(
        "hour_start", any_not_null(value_cols)
    )
    hours_until_next = when(
        col("hour_start") < col("_next"),
        sequence("hour_start", col("_next") - one_hour, one_hour),
    )
    is_original_hour = col("_hour") == col("hour_start")
    return (
        rows.withColumn("_next", lead("hour_start").over(month_window))
        .withColumn("_hour", explode(hours_until_next))
        .select(
            *keys,
            col("_hour").alias("hour_start"),
            *[when(is_original_hour, col(name)).alias(name) for name in value_cols],
        )
    )
