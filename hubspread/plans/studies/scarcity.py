"""Overlap between price spikes and the outages that may have caused them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hubspread.functions.market_time import MICROSECOND, epoch_micros
from hubspread.market import REAL_TIME
from hubspread.operators.coverage import compute_coverage
from hubspread.operators.intervals import overlap_join
from hubspread.plans.fundamentals.outages import outage_spells
from hubspread.plans.spot.curves import price_spike_episodes
from hubspread.sources.tables import Source
from hubspread.sources.workspace import materialize

_SPIKE = ("first_time", "end_time")
_SPELL = ("spell_start", "spell_end")
# Spike and outage intervals have a source row for every hour, so exploding them by day stays smaller than the source.
_BIN_WIDTH = timedelta(days=1)


def spike_outage_overlap(
    spark: SparkSession,
    source: Source,
    *,
    spikes: DataFrame | None = None,
    spells: DataFrame | None = None
) -> DataFrame:
    """Join `price_spike_episodes` to all overlapping `outage_spells`, regardless of zone.

    An episode ends at the end of its last price interval. `overlap_minutes` is the duration of the overlap.
    """
    spikes = _with_end_time(spikes or price_spike_episodes(spark, source))
    spells = spells or outage_spells(spark, source)
    return overlap_join(spikes, spells, _SPIKE, _SPELL, bin_width=_BIN_WIDTH).select(
        "curve_id",
        "first_time",
        "zone",
        "spell_start",
        "spell_end",
        _minutes_between("overlap_start", "overlap_end").alias("overlap_minutes"),
        "peak_price",
        "peak_outage_mw",
    )


def spike_outage_share(
    spark: SparkSession,
    source: Source,
    *,
    spikes: DataFrame | None = None,
    spells: DataFrame | None = None
) -> DataFrame:
    """Compute the fraction of each spike episode that overlaps high-outage periods, keeping episodes with no overlap.

    `outage_minutes` does not double-count concurrent `outage_spells` in different zones. `most_zones` is
    the peak number of zones with concurrent high outages during the episode.
    """
    spikes = materialize(
        _with_end_time(spikes or price_spike_episodes(spark, source)), "spike-episodes"
    )
    outage_coverage = compute_coverage(spells or outage_spells(spark, source), _SPELL)
    episode_keys = ["curve_id", "first_time"]
    overlap_stats = (
        overlap_join(spikes, outage_coverage, _SPIKE, _SPELL, bin_width=_BIN_WIDTH)
        .groupBy(*episode_keys)
        .agg(
            F.sum(_minutes_between("overlap_start", "overlap_end")).alias(
                "outage_minutes"
            ),
            F.max("open_spans").alias("most_zones"),
        )
    )
    return (
        spikes.select(
            *episode_keys, "peak_price", _minutes_between(*_SPIKE).alias("minutes")
        )
        .join(overlap_stats, episode_keys, "left")
        .fillna(0, ["outage_minutes", "most_zones"])
        .withColumn("outage_share", col("outage_minutes") / col("minutes"))
    )


def spike_breadth(
    spark: SparkSession, source: Source, *, spikes: DataFrame | None = None
) -> DataFrame:
    """Return the intervals over which the number of `curves` with concurrent `price_spike_episodes` is constant.

    A spike on a few curves suggests local congestion; a spike on nearly all suggests a system-wide shortage.
    """
    spike_coverage = compute_coverage(
        _with_end_time(spikes or price_spike_episodes(spark, source)), _SPIKE
    )
    return spike_coverage.toDF("start_time", "end_time", "curves")


def _with_end_time(spikes: DataFrame) -> DataFrame:
    return spikes.withColumn(
        "end_time", col("last_time") + timedelta(minutes=REAL_TIME.interval_minutes)
    )


def _minutes_between(start_column: str, end_column: str) -> Column:
    return (epoch_micros(end_column) - epoch_micros(start_column)) / (
        timedelta(minutes=1) / MICROSECOND
    )
