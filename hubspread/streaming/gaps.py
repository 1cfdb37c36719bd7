"""Streaming gap detection for price curves."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from hubspread.functions.market_time import (
    MICROSECOND,
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
)
from hubspread.operators.coverage import edges, sum_deltas_by_tick, sweep_line
from hubspread.operators.joins import join_catalogue
from hubspread.operators.resample import MONTH, Grain
from hubspread.operators.tasks import repartition_by_hash, estimate_num_partitions
from hubspread.sources.stored_table import PartitionSpec, StoredTable
from hubspread.sources.workspace import staged
from hubspread.streaming.base import (
    StreamJob,
    is_batch_applied,
    is_late,
    create_side_output,
)

# The partition for gaps that cross a period boundary or are open-ended: at most a few per curve and period.
_LONG_GAPS_PARTITION = "long"
_MICROS_PER_MINUTE = timedelta(minutes=1) // MICROSECOND


class PriceGaps(StreamJob):
    """Tracks runs of empty slots between prices in each curve. A delayed price shrinks, splits or closes a gap.

    A curve's slot length is its interval in `curves`, the static catalogue, and slots are aligned to the Unix
    epoch. A non-null price fills the slot containing its start time. A price loaded more than `max_delay` after
    that time is routed to `late_prices` instead.

    The table also stores the unbounded gaps before a curve's first price and after its last, so no other state is
    needed: each batch subtracts its filled slots from the gaps and rewrites only the affected periods.
    """

    input_table = "prices"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        curves: DataFrame,
        *,
        grain: Grain = MONTH,
        max_delay: timedelta = timedelta(days=7),
    ):
        slot_ticks = col("interval_minutes").cast("long") * _MICROS_PER_MINUTE
        self.slots = curves.filter(col("interval_minutes") > 0).select(
            "curve_id", slot_ticks.alias("slot_ticks")
        )
        self.grain, self.max_delay = grain, max_delay
        period = grain.end_of("gap_start")
        partition = when(
            period == grain.end_of("gap_end"), period.cast("string")
        ).otherwise(_LONG_GAPS_PARTITION)
        schema = "curve_id bigint, gap_start timestamp_ntz, gap_end timestamp_ntz, missing_slots bigint"
        self.table = StoredTable(
            spark,
            f"{output_dir}/price_gaps",
            schema,
            PartitionSpec(f"{grain} of short gaps", partition),
        )
        self.late_prices = create_side_output(
            spark, f"{output_dir}/prices_too_late_for_gaps", grain
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        too_late = is_late(self.max_delay)
        if not is_batch_applied(self.late_prices, batch_id):
            self.late_prices.append(batch_df.filter(too_late), {"batch": batch_id})
        with staged(
            self._filled_edges(batch_df.filter(~too_late & isnotnull("value"))),
            "filled-slots",
        ) as filled_df:
            partitions = [
                _LONG_GAPS_PARTITION,
                *(
                    str(period)
                    for (period,) in filled_df.select("period").distinct().collect()
                ),
            ]
            gaps_df = self._remaining(
                self.table.read(partitions), filled_df.drop("period")
            )
            self.table.replace(gaps_df, partitions, {"batch": batch_id})

    def result(self) -> DataFrame:
        return self.table.read().filter(isnotnull("missing_slots"))

    def _filled_edges(self, prices_df: DataFrame) -> DataFrame:
        """Return the start and end edges of each period's runs of filled slots. Edges of adjacent slots cancel out."""
        start = floor_to_multiple(epoch_micros("start_time"), col("slot_ticks"))
        df = join_catalogue(prices_df, self.slots, "curve_id").select(
            "curve_id", "slot_ticks", start.alias("start")
        )
        period = self.grain.end_of(from_epoch_micros("start")).alias("period")
        df = df.select("*", period).repartition(
            estimate_num_partitions(prices_df), "curve_id", "period"
        )
        slot_edges = edges(col("start"), col("start") + col("slot_ticks"), -1)
        return sum_deltas_by_tick(
            df.distinct().select("curve_id", "period", slot_edges),
            ["curve_id", "period"],
        )

    def _remaining(self, gaps_df: DataFrame, filled_df: DataFrame) -> DataFrame:
        """Find each curve's remaining gaps with a sweep line. Depth is 0 inside a gap and outside any filled slot."""
        gap_edges_df = gaps_df.select(
            "curve_id", edges(epoch_micros("gap_start"), epoch_micros("gap_end"), 1)
        )
        depth_df = sweep_line(
            repartition_by_hash(
                gap_edges_df.unionByName(filled_df), "curve_id", "tick"
            ),
            ["curve_id"],
        )
        gap_before = when(
            col("is_first"), struct(lit(None).alias("start"), col("tick").alias("end"))
        )
        gap_after = when(
            col("depth") == 0,
            struct(col("tick").alias("start"), col("next_tick").alias("end")),
        )
        intervals_df = depth_df.select(
            "curve_id", inline(array_compact(array(gap_before, gap_after)))
        )
        return join_catalogue(intervals_df, self.slots, "curve_id", "left").select(
            "curve_id",
            from_epoch_micros("start").alias("gap_start"),
            from_epoch_micros("end").alias("gap_end"),
            expr("(`end` - start) div slot_ticks").alias("missing_slots"),
        )
