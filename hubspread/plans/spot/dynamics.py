"""Price movement and volatility per curve. With a warehouse source, these reports do not shuffle the prices."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lag, max_by, min_by, sqrt

from hubspread.operators.decay import with_ewm_means
from hubspread.operators.windows import average_duplicates, with_previous
from hubspread.sources.tables import Source
from hubspread.sources.warehouse import read_with_month

_CURVE_KEYS = ["curve_id"]


def curve_monthly_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly OHLC bars per curve, with the largest absolute change between consecutive prices."""
    price_change = col("price") - lag("price").over(
        Window.partitionBy(*_CURVE_KEYS, "month").orderBy("start_time")
    )
    return (
        _deduplicated_prices(spark, source)
        .withColumn("step", F.abs(price_change))
        .groupBy(*_CURVE_KEYS, "month")
        .agg(
            count("*").alias("prices"),
            min_by("price", "start_time").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", "start_time").alias("close_price"),
            F.max("step").alias("largest_step"),
        )
    )


def price_ewm_volatility(
    spark: SparkSession, source: Source, *, half_life_days: float = 7.0
) -> DataFrame:
    """Return each price with its curve's exponentially weighted mean and volatility, for setting adaptive limits.

    Weights halve every `half_life_days` of wall-clock time. Volatility is the weighted root mean square of
    consecutive price changes, regardless of the time between them, and is null on a curve's first row.
    """
    prices = with_previous(
        _deduplicated_prices(spark, source), _CURVE_KEYS, "month", "start_time", "price"
    )
    ewm_inputs = {
        "ewm_price": "price",
        "mean_square": F.pow(col("price") - col("previous"), 2),
    }
    smoothed = with_ewm_means(
        prices,
        _CURVE_KEYS,
        "month",
        "start_time",
        ewm_inputs,
        timedelta(half_life_days),
    )
    return smoothed.select(
        *_CURVE_KEYS,
        "start_time",
        "price",
        "ewm_price",
        sqrt("mean_square").alias("ewm_volatility")
    )


def _deduplicated_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return one `price` per curve and timestamp by averaging duplicate and reloaded rows."""
    non_null = read_with_month(spark, source, "prices").filter(isnotnull("value"))
    prices = non_null.select(
        *_CURVE_KEYS, "month", "start_time", col("value").alias("price")
    )
    return average_duplicates(
        prices, [*_CURVE_KEYS, "month"], ["start_time"], ["price"]
    )
