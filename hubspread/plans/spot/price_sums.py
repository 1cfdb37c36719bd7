"""Mergeable partial aggregates of settlement point prices, for incremental updates with late-arriving rows.

An hourly price is a mean of per-timestamp means, so it cannot be updated incrementally. The sum and count for each
timestamp can.
"""

from pyspark.sql import DataFrame, SparkSession

from hubspread.functions.market_time import day_of
from hubspread.market import REAL_TIME
from hubspread.operators.hourly import (
    QUARTER_SUMS_SCHEMA,
    merge_quarter_sums,
    pivot_quarter_sums,
    quarter_sums,
)
from hubspread.operators.joins import join_catalogue
from hubspread.operators.resample import MONTH, Grain
from hubspread.operators.tasks import repartition_by_hash, estimate_num_partitions
from hubspread.plans.spot.prices import in_market, point_curves, with_dart
from hubspread.sources.stored_table import StoredTable, partition_by_period

_SERIES_KEYS = ("settlement_point", "real_time")


def price_sums(prices: DataFrame, curves: DataFrame) -> DataFrame:
    """Compute `quarter_sums` per settlement point and market, range-partitioned by day and settlement point."""
    points = point_curves(curves).withColumn("real_time", in_market(REAL_TIME))
    point_prices = join_catalogue(prices, points, "curve_id").withColumn(
        "day", day_of("start_time")
    )
    point_prices = point_prices.repartitionByRange(
        estimate_num_partitions(prices), "day", "settlement_point"
    )
    return quarter_sums(
        point_prices, [*_SERIES_KEYS, "day"], "start_time", "value"
    ).drop("day")


def price_sums_table(
    spark: SparkSession, path: str, grain: Grain = MONTH
) -> StoredTable:
    """Return a `StoredTable` for the output of `price_sums`."""
    schema = f"settlement_point string, real_time boolean, {QUARTER_SUMS_SCHEMA}"
    return StoredTable(
        spark, path, schema, partition_by_period("hour_start", grain), _added
    )


def spreads_from_sums(sums: DataFrame) -> DataFrame:
    """Compute `da_price`, `rt_price` and `dart` for each settlement point and hour with sums in both markets."""
    price_columns = {False: "da_price", True: "rt_price"}
    return with_dart(
        pivot_quarter_sums(sums, ["settlement_point"], "real_time", price_columns)
    )


def _added(sums: DataFrame) -> DataFrame:
    """Merge partial sums, co-locating both markets per point and hour so `spreads_from_sums` needs no extra shuffle."""
    return merge_quarter_sums(
        repartition_by_hash(sums, "settlement_point", "hour_start"), _SERIES_KEYS
    )
