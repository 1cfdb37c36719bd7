"""Validate and publish the spot price history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    hour,
    isnull,
    lit,
    minute,
    try_mod,
    when,
)

from hubspread.functions.market_time import interval_start, month_start
from hubspread.operators.joins import join_catalogue
from hubspread.plans.spot.prices import BOTH_MARKETS, read_price_tables
from hubspread.sources.sinks import write_table
from hubspread.sources.tables import Source, validate_table_schemas
from hubspread.sources.workspace import new_scratch_path


def price_history_publish(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write valid prices to `history`, partitioned by market and month, and the rest to `quarantine` with a status.

    Returns the row count, distinct curve count and sum of values per status and month, covering every input row.
    """
    output_dir = output_dir or new_scratch_path(spark, "price-history")
    validate_table_schemas(spark, source, ["prices", "price_curves"])
    prices = with_validation_status(*read_price_tables(spark, source)).withColumn(
        "month", month_start("start_time")
    )
    is_valid = col("status") == "ok"
    history = write_table(
        prices.filter(is_valid).drop("status"),
        output_dir,
        "history",
        ["market_type", "month"],
    )
    quarantine = write_table(prices.filter(~is_valid), output_dir, "quarantine")
    return (
        quarantine.unionByName(history.withColumn("status", lit("ok")))
        .groupBy("status", "month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("curve_id").alias("curve_count"),
            F.sum("value").alias("value_sum"),
        )
    )


def with_validation_status(prices: DataFrame, curves: DataFrame) -> DataFrame:
    """Join prices to the curve catalogue and add a `status` column with the first failed check, or 'ok'."""
    is_valid_curve = (
        col("settlement_point").isNotNull()
        & col("market_type").isin([market.market_type for market in BOTH_MARKETS])
        & (col("interval_minutes") > 0)
    )
    catalogue = curves.withColumn("sound_curve", coalesce(is_valid_curve, lit(False)))
    minute_of_day = hour("start_time") * 60 + minute("start_time")
    is_interval_aligned = col("whole_minute") & (
        try_mod(minute_of_day, "interval_minutes") == 0
    )
    status = (
        when(isnull("sound_curve"), "unknown_curve")
        .when(~col("sound_curve"), "bad_curve")
        .when(~is_interval_aligned, "off_grid")
        .when(isnull("value"), "null_value")
        .otherwise("ok")
    )
    return (
        join_catalogue(prices, catalogue, "curve_id", "left")
        .withColumn(
            "whole_minute", col("start_time") == interval_start("start_time", 1)
        )
        .withColumn("status", status)
        .drop("sound_curve", "whole_minute")
    )
