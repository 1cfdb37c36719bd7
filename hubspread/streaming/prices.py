"""Streaming jobs for spot prices and futures settlements."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hubspread.functions.market_time import hour_start
from hubspread.operators.resample import MONTH, Grain
from hubspread.operators.reshape import latest
from hubspread.plans.forwards.curves import MARK_ORDER
from hubspread.plans.spot.price_sums import (
    price_sums,
    price_sums_table,
    spreads_from_sums,
)
from hubspread.sources.stored_table import (
    StoredTable,
    partition_by_bucket,
    partition_by_period,
)
from hubspread.streaming.base import (
    StreamJob,
    is_batch_applied,
    is_late,
    create_side_output,
)


class HourlyPrices(StreamJob):
    """Maintains the count, mean, minimum and maximum price per curve and hour.

    A row loaded more than `max_delay` after its start time is routed to `late_prices` instead. Lateness is based
    on the row's own load time rather than a watermark, so it does not depend on batch boundaries.
    """

    input_table = "prices"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        *,
        grain: Grain = MONTH,
        max_delay: timedelta = timedelta(days=7),
    ):
        schema = (
            "curve_id bigint, hour_start timestamp_ntz,"
            " value_count bigint, total double, min_price double, max_price double"
        )
        partition_spec = partition_by_period("hour_start", grain)
        self.table = StoredTable(
            spark, f"{output_dir}/hourly_prices", schema, partition_spec, self._combine
        )
        self.late_prices = create_side_output(spark, f"{output_dir}/late_prices", grain)
        self.max_delay = max_delay

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        too_late = is_late(self.max_delay)
        if not is_batch_applied(self.late_prices, batch_id):
            self.late_prices.append(batch_df.filter(too_late), {"batch": batch_id})
        partial_aggs_df = batch_df.filter(~too_late & col("value").isNotNull()).select(
            "curve_id",
            hour_start("start_time").alias("hour_start"),
            lit(1).alias("value_count"),
            *[col("value").alias(name) for name in ("total", "min_price", "max_price")],
        )
        self.table.append(self._combine(partial_aggs_df), {"batch": batch_id})

    def result(self) -> DataFrame:
        mean = (col("total") / col("value_count")).alias("mean_price")
        return self.table.read().select(
            "curve_id", "hour_start", "value_count", mean, "min_price", "max_price"
        )

    @staticmethod
    def _combine(partial_aggs_df: DataFrame) -> DataFrame:
        return partial_aggs_df.groupBy("curve_id", "hour_start").agg(
            F.sum("value_count").alias("value_count"),
            F.sum("total").alias("total"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )


class NodeDart(StreamJob):
    """Maintains the hourly day-ahead price, real-time price and DART per point, whichever market arrives first.

    The table stores partial sums for each hour, and a late or corrected price appends a row. `curves` is the
    static price catalogue.
    """

    input_table = "prices"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        curves: DataFrame,
        *,
        grain: Grain = MONTH,
    ):
        self.curves = curves
        self.table = price_sums_table(spark, f"{output_dir}/price_sums", grain)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            price_sums(batch_df, self.curves), {"batch": batch_id}, gathered=True
        )

    def result(self) -> DataFrame:
        return spreads_from_sums(self.table.combine(self.table.read_parts()))


class LatestMarks(StreamJob):
    """Maintains the latest settlement per futures curve. A late correction for an older date never overwrites it."""

    input_table = "forward_prices"

    def __init__(self, spark: SparkSession, output_dir: str, *, buckets: int = 8):
        schema = "curve_id bigint, trade_date date, settlement_price double, loaded_at timestamp_ntz"
        deduplicate = partial(latest, keys=["curve_id"], order=MARK_ORDER)
        self.table = StoredTable(
            spark,
            f"{output_dir}/marks",
            schema,
            partition_by_bucket("curve_id", buckets),
            deduplicate,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            self.table.combine(batch_df.dropna(subset="settlement_price")),
            {"batch": batch_id},
        )
