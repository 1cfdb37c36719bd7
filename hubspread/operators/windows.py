"""Row-based window functions for time series.

The column functions put each series in a single window partition. They are intended for tables already aggregated
to daily or coarser grain, which bounds the partition size. `average_duplicates`, `with_previous` and
`with_trailing_stats` support series of any frequency.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    month,
    rank,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from hubspread.functions.columns import ColumnOrName, all_of
from hubspread.functions.market_time import month_start


def expanding_window(time_col: ColumnOrName, keys: Sequence[str] = ()) -> WindowSpec:
    """Return a window from the start of the series through the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def running_total(
    value_col: ColumnOrName, time_col: str, keys: Sequence[str] = ()
) -> Column:
    """Return the cumulative sum of `value_col`. A null value yields null for that row without resetting the sum."""
    return when(
        isnotnull(value_col), F.sum(value_col).over(expanding_window(time_col, keys))
    )


def lead_value(
    value_col: ColumnOrName, offset: int, time_col: str, keys: Sequence[str] = ()
) -> Column:
    """Return the value `offset` rows ahead in the series, or null if there is no such row."""
    return lead(value_col, offset).over(Window.partitionBy(*keys).orderBy(time_col))


def backfill(
    value_col: ColumnOrName, time_col: str, keys: Sequence[str] = ()
) -> Column:
    """Return the first non-null value at or after the current row.

    Sorts in descending order, because Spark rescans a forward-looking window frame for every row.
    """
    return last(value_col, ignorenulls=True).over(
        expanding_window(desc(time_col), keys)
    )


def seasonal_normal(
    value_col: str, month_col: str, years: int, keys: Sequence[str] = ()
) -> Column:
    """Average a monthly value over the same calendar month of the last `years` years, including the current year.

    The result is null unless all those years have a value; an earlier year is never substituted for a missing one.
    """
    window = (
        Window.partitionBy(*keys, month(month_col))
        .orderBy(year(month_col))
        .rangeBetween(1 - years, 0)
    )
    return when(F.count(value_col).over(window) == years, avg(value_col).over(window))


def average_duplicates(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Deduplicate on `partition_cols` and `order`, averaging `value_cols`. Duplicates must match in all other columns.

    A `groupBy` would need its own shuffle. This shares its shuffle and sort with downstream windows that also
    partition by `partition_cols` and sort by `order`.
    """
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    means = {name: avg(name).over(peer_window) for name in value_cols}
    is_first = row_number().over(window) == rank().over(window)
    return (
        df.withColumns({**means, "_is_first": is_first})
        .filter("_is_first")
        .drop("_is_first")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], block_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Add `previous`, the preceding row's `value_col` regardless of any time gap, to series with unique timestamps.

    `block_col` must be non-decreasing over time, such as the month. Each block is a separate window partition, joined
    to the last value of the previous block. Rows with a null key, block or time are dropped.
    """
    partition_cols = [*keys, block_col]
    valid_df = df.filter(all_of(map(isnotnull, [*partition_cols, time_col])))
    last_values = valid_df.groupBy(*partition_cols).agg(
        max_by(value_col, time_col).alias("_before")
    )
    carryover = last_values.withColumn(
        "_before", lag("_before").over(Window.partitionBy(*keys).orderBy(block_col))
    )
    window = Window.partitionBy(*partition_cols).orderBy(time_col)
    lagged = valid_df.withColumns(
        {
            "_opens": isnull(lag(time_col).over(window)),
            "_lag": lag(value_col).over(window),
        }
    )
    previous = when(col("_opens"), col("_before")).otherwise(col("_lag"))
    # A hash join built on the one-row-per-block side preserves time order, so downstream windows need not re-sort.
    return lagged.join(carryover.hint("shuffle_hash"), partition_cols).select(
        *df.columns, previous.alias("previous")
    )


def with_trailing_stats(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, window_size: int
) -> DataFrame:
    """Add `trailing_mean` over the last `window_size` rows and `running_total` to series with unique timestamps.

    The mean is null unless the window has `window_size` non-null values; the total is null where the value is null.
    Rows with a null key or time are dropped.

    No task has to hold a whole series. Each month is computed separately, then joined to one small carryover row
    with the total and the last few values of the preceding months.
    """
    if window_size < 1:
        raise ValueError(f"A trailing mean needs at least one row, got {window_size}")
    partition_cols = [*keys, "_month"]
    valid_df = df.withColumn("_month", month_start(time_col)).filter(
        all_of(map(isnotnull, partition_cols))
    )
    month_window = Window.partitionBy(*partition_cols).orderBy(time_col)
    trailing_window = month_window.rowsBetween(1 - window_size, Window.currentRow)
    partial_stats = valid_df.withColumns(
        {
            "_lacking": greatest(window_size - row_number().over(month_window), lit(0)),
            "_recent_sum": F.sum(value_col).over(trailing_window),
            "_recent_count": F.count(value_col).over(trailing_window),
            "_total": running_total(value_col, time_col, partition_cols),
        }
    )
    is_complete = col("_recent_count") + col("_lacking") == window_size
    trailing_sum = col("_recent_sum") + get("_carried_sums", "_lacking")
    return partial_stats.join(
        _compute_carryover(valid_df, keys, time_col, value_col, window_size),
        partition_cols,
    ).select(
        *df.columns,
        when(is_complete, trailing_sum / window_size).alias("trailing_mean"),
        (col("_carried_total") + col("_total")).alias("running_total"),
    )


def _compute_carryover(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, window_size: int
) -> DataFrame:
    """For each month, return the total of all earlier months and the sums of the last 0, 1, 2, ... values before it."""
    partition_cols = [*keys, "_month"]
    reverse_rank = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc(time_col))
    )
    # Marking the tail rows instead of filtering them lets this side of the join reuse the main side's shuffle.
    monthly = (
        df.withColumn(
            "_tail", when(reverse_rank < window_size, struct(time_col, value_col))
        )
        .groupBy(*partition_cols)
        .agg(F.sum(value_col).alias("_sum"), collect_list("_tail").alias("_tail"))
    )
    series_window = Window.partitionBy(*keys).orderBy("_month")
    previous_total = F.sum("_sum").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_tails = flatten(
        collect_list("_tail").over(series_window.rowsBetween(-window_size, -1))
    )
    sums = transform(
        sequence(lit(0), least(size("_newest_first"), lit(window_size - 1))),
        lambda count: aggregate(
            F.slice("_newest_first", 1, count), lit(0.0), lambda acc, x: acc + x
        ),
    )
    return monthly.select(
        *partition_cols,
        coalesce(previous_total, lit(0.0)).alias("_carried_total"),
        sort_array(previous_tails, asc=False)[value_col].alias("_newest_first"),
    ).select(*partition_cols, "_carried_total", sums.alias("_carried_sums"))
