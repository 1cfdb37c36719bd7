"""Common views of spot prices, used as starting points for ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, month, year

from hubspread.functions.market_time import day_of, hour_ending
from hubspread.market import HUB_PATTERN, HUBS, LAKE_HUBS, NORMAL_YEARS
from hubspread.operators.hourly import fill_missing_hours, hourly_mean
from hubspread.operators.joins import join_catalogue, join_selection
from hubspread.operators.resample import DAY, MONTH, period_means, resample_mean
from hubspread.operators.reshape import pivot_mean
from hubspread.operators.windows import lead_value, seasonal_normal
from hubspread.plans.spot.hubs import dart_spread
from hubspread.plans.spot.prices import (
    BOTH_MARKETS,
    curve_prices,
    in_market,
    read_price_tables,
)
from hubspread.sources.tables import Source, read_feed, read_table

_PRICE_COLUMNS = ("curve_id", "settlement_point", "market_type", "start_time", "value")


def catalogued_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Left join prices to the catalogue; settlement point, market and interval are null for unmatched curves."""
    return join_catalogue(*read_price_tables(spark, source), "curve_id", "left")


def market_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-null prices for hourly day-ahead and 15-minute real-time curves."""
    return curve_prices(spark, source, in_market(*BOTH_MARKETS)).select(*_PRICE_COLUMNS)


def hub_prices(
    spark: SparkSession, source: Source, *, pattern: str = HUB_PATTERN
) -> DataFrame:
    """Return non-null prices for settlement points that match a LIKE pattern (all hubs by default)."""
    prices, curves = read_price_tables(spark, source)
    matching_curves = curves.filter(col("settlement_point").like(pattern))
    return join_selection(
        prices.filter(col("value").isNotNull()), matching_curves, "curve_id"
    ).select(*_PRICE_COLUMNS)


def negative_prices(
    spark: SparkSession, source: Source, *, below: float = 0.0
) -> DataFrame:
    """Return market prices strictly below a threshold, which indicate oversupply and congestion."""
    return curve_prices(
        spark, source, in_market(*BOTH_MARKETS), col("value") < below
    ).select(*_PRICE_COLUMNS)


def complete_dart_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Filter `dart_spread` to hours in which all four hubs have both prices, for like-for-like comparisons."""
    return dart_spread(spark, source).dropna()


def hub_settlements_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the four hubs' data lake settlement prices to one column per hub, at the feed's native resolution."""
    settlements = read_feed(spark, source, "settlement").dropna(subset="target_time")
    columns = {key: HUBS[hub.upper()] for key, hub in LAKE_HUBS.items()}
    return pivot_mean(settlements, ["target_time"], "curve_key", "value", columns)


def lake_hourly_settlements(spark: SparkSession, source: Source) -> DataFrame:
    """Resample each data lake settlement curve to hourly means, including rows for missing hours."""
    settlements = read_feed(spark, source, "settlement").dropna(subset="curve_key")
    hourly = hourly_mean(settlements, ["curve_key"], "target_time", "value").drop(
        "time_count"
    )
    return fill_missing_hours(hourly, ["curve_key"])


def curve_daily_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each curve's daily mean price over its full history; null on days without data."""
    prices = read_table(spark, source, "prices").withColumnRenamed("value", "price")
    return resample_mean(prices, "start_time", DAY, ["price"], ["curve_id"])


def curve_price_ahead(
    spark: SparkSession, source: Source, *, days: int = 14
) -> DataFrame:
    """Return `curve_daily_prices` with the curve's price `days` days later as `later_price`."""
    later_price = lead_value("price", days, "day", ["curve_id"])
    return curve_daily_prices(spark, source).withColumn("later_price", later_price)


def curve_seasonal_normal(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each curve's monthly mean price and its five-year mean for the same calendar month."""
    prices = read_table(spark, source, "prices").withColumnRenamed("value", "price")
    normal = seasonal_normal("price", "month_end", NORMAL_YEARS, ["curve_id"])
    return period_means(
        prices, "start_time", MONTH, ["price"], ["curve_id"]
    ).withColumn("five_year_mean", normal)


def curve_price_shape(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each curve's mean price by hour ending, for shaping a block price into hourly prices."""
    grouped = read_table(spark, source, "prices").groupBy(
        "curve_id", hour_ending("start_time").alias("hour_ending")
    )
    return grouped.agg(avg("value").alias("price"))


def daily_price_arrivals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the price rows loaded each day, with year and month columns for roll-ups."""
    daily_counts = (
        read_table(spark, source, "prices")
        .groupBy(day_of("loaded_at").alias("day"))
        .count()
    )
    return daily_counts.select(
        "day",
        year("day").alias("year"),
        month("day").alias("month"),
        col("count").alias("row_count"),
    )
