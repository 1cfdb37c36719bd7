"""Predict the probability that a settlement point's day-ahead price exceeds its real-time price."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
)

from hubspread.functions.market_time import timestamp_ntz_lit
from hubspread.plans.spot.prices import point_spreads, read_price_tables
from hubspread.sources.tables import Source
from hubspread.sources.workspace import materialize

PRICE_BANDS = 10

# Pseudo-count, in hours, used to shrink a rate towards its prior.
PRIOR_HOURS = 30

# Precision of the normal prior on a settlement point's log-odds offset (standard deviation of about 0.25).
LEAN_PRECISION = 16.0


def dart_sign_model(
    spark: SparkSession, source: Source, *, cutoff: date = date(2022, 7, 1)
) -> DataFrame:
    """Train on the hours before `cutoff`, and predict the `probability` of a positive DART for the remaining hours.

    The model is a two-level logistic model: a market-wide rate per hour of day and day-ahead price band, plus an
    offset per settlement point and hour. Both are shrunk where data is sparse, so an unseen point gets the
    market rate. Training aggregates the history to counts in one pass. The model is stored as two tables, so
    it scales to any number of points. Scoring uses only features that are known a day ahead.
    """
    examples = materialize(
        _build_labeled_examples(*read_price_tables(spark, source)), "dart-examples"
    )
    is_training = col("hour_start") < timestamp_ntz_lit(cutoff)
    counts = (
        examples.filter(is_training)
        .groupBy("settlement_point", "hour", "band")
        .agg(count("*").alias("hours"), count_if("da_above").alias("above"))
    )
    # Safe to broadcast: one row per hour of day and price band, regardless of input size.
    rates = broadcast(_compute_market_rates(counts))
    log_odds = log(col("rate") / (1 - col("rate"))) + coalesce("lean", lit(0.0))
    return (
        examples.filter(~is_training)
        .join(rates, ["hour", "band"])
        .join(
            _compute_point_offsets(counts, rates), ["settlement_point", "hour"], "left"
        )
        .withColumn("probability", 1 / (1 + exp(-log_odds)))
        .select("settlement_point", "hour_start", "da_price", "da_above", "probability")
    )


def _build_labeled_examples(prices: DataFrame, curves: DataFrame) -> DataFrame:
    # Bands are about 3 $/MWh wide around zero and 40% wide at high prices; the outer two are open-ended.
    band = least(
        greatest(floor(3 * asinh(col("da_price") / 10)), lit(0)), lit(PRICE_BANDS - 1)
    )
    return point_spreads(prices, curves).withColumns(
        {"hour": hour("hour_start"), "band": band, "da_above": F.round("dart", 6) > 0}
    )


def _compute_market_rates(counts: DataFrame) -> DataFrame:
    """Compute the positive-DART `rate` per hour and band, shrunk towards the hourly rate, itself shrunk towards 0.5."""
    hour_band_grid = counts.sparkSession.range(24, numPartitions=1).select(
        col("id").cast("int").alias("hour"),
        explode(lit(list(range(PRICE_BANDS)))).alias("band"),
        lit(0).alias("hours"),
        lit(0).alias("above"),
    )
    band_counts = (
        hour_band_grid.unionByName(counts.drop("settlement_point"))
        .groupBy("hour", "band")
        .agg(F.sum("hours").alias("hours"), F.sum("above").alias("above"))
    )
    hour_window = Window.partitionBy("hour")
    hour_rate = _smoothed_rate(
        F.sum("above").over(hour_window), F.sum("hours").over(hour_window), lit(0.5)
    )
    return band_counts.select(
        "hour",
        "band",
        _smoothed_rate(col("above"), col("hours"), hour_rate).alias("rate"),
    )


def _compute_point_offsets(counts: DataFrame, rates: DataFrame) -> DataFrame:
    """Estimate each point's hourly offset (`lean`) with one penalised Newton step from the market log-odds."""
    expected = col("hours") * col("rate")
    offset = F.sum(col("above") - expected) / (
        F.sum(expected * (1 - col("rate"))) + LEAN_PRECISION
    )
    return (
        counts.join(rates, ["hour", "band"])
        .groupBy("settlement_point", "hour")
        .agg(offset.alias("lean"))
    )


def _smoothed_rate(
    positive_hours: Column, total_hours: Column, prior: Column
) -> Column:
    return (positive_hours + PRIOR_HOURS * prior) / (total_hours + PRIOR_HOURS)
