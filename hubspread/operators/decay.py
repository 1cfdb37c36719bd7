"""Exponentially weighted sums and means, computed with a parallel prefix scan.

A decayed sum follows the recurrence `sum = previous sum * decay + term`. This looks sequential, but the updates compose
associatively, so it runs in three steps: scan each block of a series independently, scan the block totals (one row
each), then add the decayed carryover from earlier blocks to each row. Old terms are not truncated.

Within a run of rows, each term is scaled by the inverse of the decay since the run's start. That turns the recurrence
into a plain running sum, which Spark computes natively.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    sqrt,
    struct,
    when,
    zip_with,
)

from hubspread.functions.columns import ColumnOrName, all_of, as_column
from hubspread.functions.market_time import MICROSECOND, epoch_micros
from hubspread.operators.windows import expanding_window

# Elapsed wall-clock time, or a number of rows.
HalfLife = timedelta | float

# Run length is capped so the scale factor cannot overflow. Beyond the maximum lookback, a run's weight underflows to 0.
_HALF_LIVES_PER_RUN = 128
_MAX_LOOKBACK_HALF_LIVES = 1100 + _HALF_LIVES_PER_RUN
_MAX_TICKS = 2**60

# Variance is a difference of two means. Below this fraction of the mean square, a series is treated as constant.
MIN_RELATIVE_VARIANCE = 1e-4


def span_to_half_life(span: float) -> float:
    """Return the half-life in rows with the same centre of mass as a simple moving average of `span` rows."""
    if span <= 1:
        raise ValueError(f"A span must be more than one row, got {span}")
    return -1 / math.log2(1 - 2 / (span + 1))


def with_ewm_regression(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    time_col: str,
    x: str,
    y: str,
    half_life: HalfLife,
    min_relative_variance: float = MIN_RELATIVE_VARIANCE,
) -> DataFrame:
    """Add the exponentially weighted `slope`, `intercept` and `correlation` of `y` on `x` up to the current row.

    Only rows with both values have weight. All three are null while the variance of `x` is at most
    `min_relative_variance` times its mean square; the correlation is also null while the same holds for `y`.
    See `with_decayed_sums` for the other arguments.
    """
    xs, ys = (
        when(isnotnull(x) & isnotnull(y), col(name).cast("double")) for name in (x, y)
    )
    moments = {"_x": xs, "_y": ys, "_xx": xs * xs, "_yy": ys * ys, "_xy": xs * ys}

    def covariance(first: str, second: str) -> Column:
        return col(f"_{first}{second}") - col(f"_{first}") * col(f"_{second}")

    def variance(name: str) -> Column:
        return when(
            covariance(name, name) > min_relative_variance * col(f"_{name}{name}"),
            covariance(name, name),
        )

    slope = covariance("x", "y") / variance("x")
    return with_ewm_means(df, keys, block_col, time_col, moments, half_life).select(
        *df.columns,
        slope.alias("slope"),
        (col("_y") - slope * col("_x")).alias("intercept"),
        (covariance("x", "y") / sqrt(variance("x")) / sqrt(variance("y"))).alias(
            "correlation"
        ),
    )


def with_ewm_means(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    time_col: str,
    means: Mapping[str, ColumnOrName],
    half_life: HalfLife,
) -> DataFrame:
    """Add an exponentially weighted moving average for each entry of `means`, which maps output names to values.

    Null values have no weight, but their rows still advance the decay. A mean is null before the first non-null value,
    and once the latest one is over a thousand half-lives old. See `with_decayed_sums` for the other arguments.
    """
    weights = {
        f"_weight_{name}": isnotnull(value).cast("double")
        for name, value in means.items()
    }
    sums = with_decayed_sums(
        df, keys, block_col, time_col, {**means, **weights}, half_life
    )
    min_weight = 0.5**1000
    ratios = {
        name: when(col(weight) >= min_weight, col(name) / col(weight))
        for name, weight in zip(means, weights)
    }
    return sums.withColumns(ratios).drop(*weights)


def with_decayed_sums(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    time_col: str,
    terms: Mapping[str, ColumnOrName],
    half_life: HalfLife,
) -> DataFrame:
    """Add an exponentially decayed running sum for each entry of `terms`, which maps output names to values.

    Weights halve every `half_life`. Each series must have one row per `time_col` value. `block_col` must be
    non-decreasing over time, such as the month; a task holds one block at a time. Null values count as 0, and rows
    with a null key, block or time are dropped.
    """
    is_time_based = isinstance(half_life, timedelta)
    half_life_ticks = half_life / MICROSECOND if is_time_based else half_life
    if half_life_ticks <= 0:
        raise ValueError(f"A half-life must be positive, got {half_life}")
    partition_cols = [*keys, block_col]
    block_window = Window.partitionBy(*partition_cols).orderBy(time_col)
    age = (
        col("_tick") - F.first("_tick").over(expanding_window(time_col, partition_cols))
    ) % _ceil_ticks(_HALF_LIVES_PER_RUN * half_life_ticks)
    rows = (
        df.filter(all_of(map(isnotnull, [*partition_cols, time_col])))
        .withColumn(
            "_tick",
            (
                epoch_micros(time_col)
                if is_time_based
                else row_number().over(block_window).cast("long")
            ),
        )
        .withColumn("_age", age)
        .withColumns(
            {
                "_run": col("_tick") - col("_age"),
                "_scale": F.pow(2.0, col("_age") / half_life_ticks),
            }
        )
    )
    sums = [
        F.sum(coalesce(as_column(term), lit(0.0)) * col("_scale"))
        for term in terms.values()
    ]

    runs = rows.groupBy(*partition_cols, "_run").agg(
        array(*sums).alias("_totals"), count("*").alias("_rows")
    )
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(block_col, "_run")
    )
    runs = runs.withColumn(
        "_start", col("_run") if is_time_based else cumulative_rows - col("_rows")
    )
    carryover = _compute_carryover(runs, keys, block_col, len(terms), half_life_ticks)

    local_sums = rows.withColumn(
        "_sums",
        array(
            *[
                total.over(expanding_window(time_col, [*partition_cols, "_run"]))
                for total in sums
            ]
        ),
    )
    prior_sums = col("_carried")[col("_run")]
    return local_sums.join(carryover, partition_cols).select(
        *df.columns,
        *[
            ((prior_sums[i] + col("_sums")[i]) / col("_scale")).alias(name)
            for i, name in enumerate(terms)
        ],
    )


def _compute_carryover(
    runs: DataFrame,
    keys: Sequence[str],
    block_col: str,
    num_terms: int,
    half_life_ticks: float,
) -> DataFrame:
    """For each block, build a map from each run to the totals of all earlier runs, decayed to that run's start."""
    lookback_window = (
        Window.partitionBy(*keys)
        .orderBy("_start")
        .rangeBetween(-_ceil_ticks(_MAX_LOOKBACK_HALF_LIVES * half_life_ticks), -1)
    )

    def add_decayed_totals(acc: Column, run: Column) -> Column:
        # Apply the decay in two halves, as the full factor could underflow before it is multiplied by a scaled total.
        half_decay = F.pow(0.5, (col("_start") - run["_start"]) / (2 * half_life_ticks))
        return zip_with(
            acc,
            run["_totals"],
            lambda prior_sum, total: prior_sum + total * half_decay * half_decay,
        )

    totals = aggregate(
        "_earlier", array_repeat(lit(0.0), num_terms), add_decayed_totals
    )
    return (
        runs.withColumn(
            "_earlier", collect_list(struct("_start", "_totals")).over(lookback_window)
        )
        .groupBy(*keys, block_col)
        .agg(map_from_entries(collect_list(struct("_run", totals))).alias("_carried"))
    )


def _ceil_ticks(ticks: float) -> int:
    return min(math.ceil(ticks), _MAX_TICKS)
