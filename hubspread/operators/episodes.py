"""Gap-based sessionization of events into episodes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, when

from hubspread.functions.market_time import month_start
from hubspread.operators.windows import expanding_window


def find_episodes(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Sessionize each series' events, one per timestamp, into runs with no gap longer than `max_gap`.

    Returns `keys`, `first_time`, `last_time`, the `events` count, and the `peak` and `total` of `value_col` per run.

    Runs are first computed per month. Only those near a month boundary, at most two per month, are then
    merged per series, so a series with very many events is distributed across many tasks.
    """
    single_event_runs = events.select(
        *keys,
        col(time_col).alias("first_time"),
        col(time_col).alias("last_time"),
        lit(1).alias("events"),
        col(value_col).alias("peak"),
        col(value_col).alias("total"),
    )
    return merge_episodes(single_event_runs, keys, max_gap)


def merge_episodes(
    runs: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge runs that are at most `max_gap` apart. They must have the `find_episodes` schema and not overlap."""
    month = month_start("first_time")
    is_interior = month_start(col("first_time") - max_gap) == month_start(
        col("last_time") + max_gap
    )
    monthly_runs = _merge_adjacent_runs(runs, keys, month, max_gap)
    return _merge_adjacent_runs(monthly_runs, keys, when(is_interior, month), max_gap)


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], block: Column, max_gap: timedelta
) -> DataFrame:
    """Merge consecutive runs in the same series and block that are at most `max_gap` apart."""
    partition_cols = [*keys, "_block"]
    previous_end = lag("last_time").over(
        Window.partitionBy(*partition_cols).orderBy("first_time")
    )
    return (
        runs.withColumn("_block", block)
        .withColumn("_after_pause", col("first_time") > previous_end + max_gap)
        .withColumn(
            "_run",
            count_if("_after_pause").over(
                expanding_window("first_time", partition_cols)
            ),
        )
        .groupBy(*partition_cols, "_run")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("events").alias("events"),
            F.max("peak").alias("peak"),
            F.sum("total").alias("total"),
        )
        .drop("_block", "_run")
    )
