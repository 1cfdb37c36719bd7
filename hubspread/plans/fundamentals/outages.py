"""Generation capacity outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col

from hubspread.functions.columns import sum_columns
from hubspread.functions.market_time import start_of_hour_ending
from hubspread.market import OUTAGE_CATEGORIES, OUTAGE_ZONES
from hubspread.operators.episodes import find_episodes
from hubspread.sources.tables import Source, read_table

TOTAL_COLUMNS = tuple(f"{category}_total" for category in OUTAGE_CATEGORIES)

# Prevents floating-point error from flagging an hour as above its threshold.
_MW_TOLERANCE = 1e-6


def outage_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each outage record with its start time, category totals and per-zone values."""
    return read_table(spark, source, "outage_capacity").select(
        start_of_hour_ending("report_date", "hour_ending").alias("start_time"),
        "hour_ending",
        *category_totals(),
        *[
            f"{category}_mw_{zone}"
            for category in OUTAGE_CATEGORIES
            for zone in sorted(OUTAGE_ZONES)
        ],
    )


def hourly_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Average each category's total outage capacity by hour, ignoring totals with a missing zone."""
    by_hour = outage_totals(spark, source).groupBy(
        col("start_time").alias("hour_start")
    )
    return by_hour.agg(*[avg(name).alias(name) for name in TOTAL_COLUMNS])


def outage_spells(
    spark: SparkSession, source: Source, *, factor: float = 1.25
) -> DataFrame:
    """Find runs of consecutive hours in which a zone's resource outages exceed `factor` times their overall mean.

    Outage records are averaged per hour. A missing hour breaks a run, and `spell_end` is the end of its last hour.
    """
    hourly = outage_totals(spark, source).groupBy("start_time")
    hourly = hourly.agg(
        *[avg(f"resource_mw_{zone}").alias(zone) for zone in OUTAGE_ZONES]
    )
    hourly = hourly.unpivot("start_time", list(OUTAGE_ZONES), "zone", "outage_mw")
    thresholds = hourly.groupBy("zone").agg(
        (factor * avg("outage_mw")).alias("limit_mw")
    )
    # Safe to broadcast: there is one threshold for each of the four zones.
    exceedances = hourly.join(broadcast(thresholds), "zone").filter(
        col("outage_mw") - col("limit_mw") > _MW_TOLERANCE
    )
    return find_episodes(
        exceedances, ["zone"], "start_time", "outage_mw", timedelta(hours=1)
    ).select(
        "zone",
        col("first_time").alias("spell_start"),
        (col("last_time") + timedelta(hours=1)).alias("spell_end"),
        col("peak").alias("peak_outage_mw"),
    )


def category_totals() -> list[Column]:
    """Build the `<category>_total` sums over the four zones; null if any zone is missing, to avoid undercounting."""
    return [
        sum_columns(f"{category}_mw_{zone}" for zone in OUTAGE_ZONES).alias(name)
        for category, name in zip(OUTAGE_CATEGORIES, TOTAL_COLUMNS)
    ]
