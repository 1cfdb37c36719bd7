"""Count concurrent time spans with a sweep line over their endpoints.

Deltas are pre-aggregated by timestamp before the shuffle, so any number of identical spans reduce to two rows. The
sweep is a running sum partitioned by time block: each block is joined to its starting depth and the first endpoint
after it, so no task holds a whole series and no pairwise comparison of spans is needed.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
)

from hubspread.functions.columns import all_of
from hubspread.functions.market_time import (
    MICROSECOND,
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
)
from hubspread.operators.intervals import Span
from hubspread.operators.windows import expanding_window

DEFAULT_BLOCK_WIDTH = timedelta(days=28)


def compute_coverage(
    spans: DataFrame,
    span: Span,
    by: Sequence[str] = (),
    *,
    block: timedelta = DEFAULT_BLOCK_WIDTH
) -> DataFrame:
    """Split the time covered by each group's spans into maximal intervals with a constant `open_spans` count.

    The intervals do not overlap, and their bounds are wall-clock times in the columns named by `span`. Duplicate spans
    count separately. Empty spans, reversed spans and rows with a null key or bound are ignored. `block` does not affect
    the result: choose it so that a group's distinct endpoints within one block fit in a task.
    """
    start, end = map(epoch_micros, span)
    depths = sweep_line(
        spans.filter(start < end).select(*by, edges(start, end, 1)), by, block
    )
    bounds = [
        from_epoch_micros(tick_col).alias(name)
        for tick_col, name in zip(("tick", "next_tick"), span)
    ]
    return depths.filter(col("depth") > 0).select(
        *by, *bounds, col("depth").alias("open_spans")
    )


def edges(start: Column, end: Column, delta: int) -> Column:
    """Generate a span's two sweep-line events: `delta` at `start` and `-delta` at `end`."""
    endpoints = ((start, delta), (end, -delta))
    return inline(
        array(
            *[
                struct(tick.alias("tick"), lit(step).alias("change"))
                for tick, step in endpoints
            ]
        )
    )


def sum_deltas_by_tick(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the deltas from `edges` per key and tick, dropping ticks that net to zero, as between adjacent spans."""
    return (
        deltas.groupBy(*keys, "tick")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def sweep_line(
    deltas: DataFrame, by: Sequence[str], block: timedelta = DEFAULT_BLOCK_WIDTH
) -> DataFrame:
    """Return every `tick` at which the deltas from `edges` change a group's depth, which starts at 0.

    The new `depth` is valid until `next_tick`, which is null for the last tick. `is_first` flags a group's first tick.
    Rows with a null key or tick are dropped.
    """
    if block <= timedelta(0):
        raise ValueError("block must be positive")
    partition_cols = [*by, "_block"]
    net_deltas = sum_deltas_by_tick(
        deltas.filter(all_of(map(isnotnull, [*by, "tick"]))), by
    )
    net_deltas = net_deltas.withColumn(
        "_block", floor_to_multiple("tick", block // MICROSECOND)
    )
    group_window = Window.partitionBy(*by).orderBy("_block")
    block_window = Window.partitionBy(*partition_cols).orderBy("tick")
    carryover = net_deltas.groupBy(*partition_cols).agg(
        F.sum("change").alias("change"), F.min("tick").alias("tick")
    )
    carryover = carryover.select(
        *partition_cols,
        F.sum("change")
        .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_depth_before"),
        lead("tick").over(group_window).alias("_tick_after"),
    )
    local_depths = net_deltas.withColumns(
        {
            "_depth": F.sum("change").over(expanding_window("tick", partition_cols)),
            "_next": lead("tick").over(block_window),
            "_opens": row_number().over(block_window) == 1,
        }
    )
    # The deltas are already sorted by block, so a sort-merge join does not reshuffle them. An inner join would push a
    # null filter down to one side only, preventing the two sides from reusing the same shuffle.
    return local_depths.join(carryover.hint("merge"), partition_cols, "left").select(
        *by,
        "tick",
        (coalesce("_depth_before", lit(0)) + col("_depth")).alias("depth"),
        coalesce("_next", "_tick_after").alias("next_tick"),
        (col("_opens") & isnull("_depth_before")).alias("is_first"),
    )
