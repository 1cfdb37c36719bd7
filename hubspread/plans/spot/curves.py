"""Reports that cover every price curve."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    lag,
    lit,
    percentile_approx,
    when,
    year,
)

from hubspread.functions.market_time import month_start, seconds_between
from hubspread.market import REAL_TIME
from hubspread.operators.episodes import find_episodes
from hubspread.operators.hourly import fill_missing_hours, hourly_mean
from hubspread.operators.joins import join_catalogue
from hubspread.plans.spot.prices import curve_prices, in_market, read_price_tables
from hubspread.sources.tables import Source, read_table

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Real-time prices at or above this threshold are spikes; spikes at most one interval apart form one episode.
SPIKE_PRICE = 200.0
SPIKE_GAP = timedelta(minutes=REAL_TIME.interval_minutes)


def curve_hourly_resample(spark: SparkSession, source: Source) -> DataFrame:
    """Resample each real-time curve to hourly means with a count of priced intervals, including empty hours."""
    prices = curve_prices(spark, source, in_market(REAL_TIME)).withColumnRenamed(
        "value", "price"
    )
    hourly = hourly_mean(prices, ["curve_id"], "start_time", "price")
    return fill_missing_hours(hourly, ["curve_id"]).fillna({"time_count": 0})


def price_spike_episodes(
    spark: SparkSession, source: Source, *, threshold: float = SPIKE_PRICE
) -> DataFrame:
    """Find runs of consecutive real-time intervals priced at or above `threshold`, with their length and peak."""
    high_prices = curve_prices(
        spark, source, in_market(REAL_TIME), col("value") >= threshold
    )
    spikes = high_prices.groupBy("curve_id", "start_time").agg(
        F.max("value").alias("price")
    )
    return format_spike_episodes(
        find_episodes(spikes, ["curve_id"], "start_time", "price", SPIKE_GAP)
    )


def format_spike_episodes(episodes: DataFrame) -> DataFrame:
    """Convert `find_episodes` output to the public spike episode schema."""
    return episodes.select(
        "curve_id",
        "first_time",
        "last_time",
        col("events").alias("spikes"),
        col("peak").alias("peak_price"),
        (col("total") / col("events")).alias("mean_price"),
    )


def price_feed_audit(
    spark: SparkSession, source: Source, *, late_after: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Report data quality per curve: nulls, duplicates, conflicts, late arrivals, gaps and catalogue membership.

    Gaps are measured within each month and then between months, so a skewed curve is never sorted in a single task.
    """
    prices, curves = read_price_tables(spark, source)
    interval_stats = prices.groupBy(
        "curve_id", col("start_time").alias("first_time")
    ).agg(
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("null_count"),
        lit(1).alias("time_count"),
        when(F.min("value") < F.max("value"), 1).otherwise(0).alias("conflict_count"),
        count_if(col("loaded_at") > col("start_time") + late_after).alias("late_count"),
        lit(None).cast("long").alias("longest_gap_seconds"),
    )
    interval_stats = interval_stats.withColumns(
        {"last_time": col("first_time"), "month": month_start("first_time")}
    )
    audit = _merge_span_audits(
        _merge_span_audits(interval_stats, ["curve_id", "month"]), ["curve_id"]
    )
    enriched = join_catalogue(
        audit, curves.withColumn("known", lit(True)), "curve_id", "left"
    )
    return enriched.fillna({"known": False}).select(
        "curve_id",
        "known",
        "settlement_point",
        "market_type",
        *_AUDIT_COUNTS,
        "longest_gap_seconds",
    )


_AUDIT_COUNTS = (
    "row_count",
    "null_count",
    "time_count",
    "conflict_count",
    "late_count",
)


def _merge_span_audits(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge the audit metrics of disjoint time spans, including the gaps between spans."""
    previous_end = lag("last_time").over(
        Window.partitionBy(*keys).orderBy("first_time")
    )
    return (
        spans.withColumn("pause", seconds_between(previous_end, "first_time"))
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in _AUDIT_COUNTS],
            F.max(greatest("longest_gap_seconds", "pause")).alias(
                "longest_gap_seconds"
            ),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def price_quantiles_approx(
    spark: SparkSession, source: Source, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate yearly price quantiles per curve using mergeable sketches, for tail risk and outlier caps."""
    prices = read_table(spark, source, "prices").filter(col("value").isNotNull())
    yearly = prices.groupBy("curve_id", year("start_time").alias("year")).agg(
        count("*").alias("value_count"),
        F.min("value").alias("min_price"),
        percentile_approx("value", list(QUANTILES.values()), int(1 / rank_error)).alias(
            "quantiles"
        ),
        F.max("value").alias("max_price"),
    )
    quantiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return yearly.select(
        "curve_id", "year", "value_count", "min_price", *quantiles, "max_price"
    )
