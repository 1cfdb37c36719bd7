"""Resampling to days, weeks and months, including empty periods.

Gaps are filled after aggregation, when a series has at most 366 rows per year regardless of input size.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    when,
)

from hubspread.functions.columns import ColumnOrName
from hubspread.functions.market_time import day_of, month_end, week_end


class Grain(NamedTuple):
    """A calendar granularity. Each period is identified by its last day, in the column named by `label`."""

    name: str
    label: str
    end_of: Callable[[ColumnOrName], Column]
    periods_between: Callable[[Column, Column], Column]
    advance: Callable[[Column, Column], Column]

    def __str__(self) -> str:
        return self.name


DAY = Grain("day", "day", day_of, lambda start, end: datediff(end, start), date_add)
WEEK = Grain(
    "week",
    "week_end",
    week_end,
    lambda start, end: (datediff(end, start) / 7).cast("int"),
    lambda end, weeks: date_add(end, 7 * weeks),
)
MONTH = Grain(
    "month",
    "month_end",
    month_end,
    lambda start, end: months_between(end, start).cast("int"),
    lambda end, months: last_day(add_months(end, months)),
)
GRAINS = (DAY, WEEK, MONTH)


def grain_named(name: str) -> Grain:
    """Look up a grain by name: 'day', 'week' or 'month'."""
    for grain in GRAINS:
        if grain.name == name:
            return grain
    raise ValueError(f"Unknown grain {name!r}")


def period_means(
    df: DataFrame,
    time_col: str,
    grain: Grain,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Average `value_cols` over each non-empty period, ignoring nulls per column."""
    grouped = df.groupBy(*keys, grain.end_of(time_col).alias(grain.label))
    return grouped.agg(*[avg(name).alias(name) for name in value_cols])


def resample_mean(
    df: DataFrame,
    time_col: str,
    grain: Grain,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Average `value_cols` over every period in each series' date range, filling empty periods with nulls."""
    return fill_missing_periods(
        period_means(df, time_col, grain, value_cols, keys), grain, keys
    )


def resample_sum(
    df: DataFrame,
    time_col: str,
    grain: Grain,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sum `value_cols` over every period in each series' date range, filling empty periods with zeros."""
    grouped = df.groupBy(*keys, grain.end_of(time_col).alias(grain.label))
    sums = grouped.agg(*[F.sum(name).alias(name) for name in value_cols])
    return fill_missing_periods(sums, grain, keys).fillna(0, subset=list(value_cols))


def fill_missing_periods(
    periods: DataFrame, grain: Grain, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a row of nulls for each missing period within a series' date range.

    `periods` must have one row per key and `grain.label`. Each row is exploded to fill the gap after it, so the
    input is scanned once and needs no join to a calendar table. Rows with a null period are dropped.
    """
    period = col(grain.label)
    value_cols = [name for name in periods.columns if name not in (*keys, grain.label)]
    next_period = lead(period).over(Window.partitionBy(*keys).orderBy(period))
    return (
        periods.withColumn(
            "_gap", coalesce(grain.periods_between(period, next_period) - 1, lit(0))
        )
        .withColumn(
            "_step", explode(when(period.isNotNull(), sequence(lit(0), "_gap")))
        )
        .select(
            *keys,
            grain.advance(period, col("_step")).alias(grain.label),
            *[when(col("_step") == 0, col(name)).alias(name) for name in value_cols],
        )
    )
