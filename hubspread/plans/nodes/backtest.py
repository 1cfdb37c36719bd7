"""Point-in-time backtest of a day-ahead trading rule, using only data available at each bid deadline."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    hour,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from hubspread.functions.market_time import day_of
from hubspread.market import REAL_TIME
from hubspread.operators.joins import join_catalogue
from hubspread.operators.tasks import estimate_num_partitions
from hubspread.operators.windows import lead_value, running_total, expanding_window
from hubspread.plans.spot.prices import in_market, point_curves, read_price_tables
from hubspread.sources.tables import Source

# A mean spread within this many $/MWh of zero is treated as no signal.
_SIGNAL_TOLERANCE = 1e-6

_DAY_KEYS = ("settlement_point", "day")
_HOUR_KEYS = (*_DAY_KEYS, "hour")
_TIME_KEYS = (*_HOUR_KEYS, "real_time", "start_time")


def node_walk_forward_backtest(
    spark: SparkSession,
    source: Source,
    *,
    deadline_hours: float = 14.0,
    lookback_days: int = 28,
) -> DataFrame:
    """Compute daily PnL from selling 1 MW day-ahead when recent DART is positive and buying when it is negative.

    Bids are due `deadline_hours` before the day starts. The `signal` is the mean hourly DART over the preceding
    `lookback_days`, using prices loaded before the deadline. Trades settle on all prices, including late arrivals.
    """
    versions = _point_in_time_daily_dart(
        *read_price_tables(spark, source),
        timedelta(hours=deadline_hours),
        lookback_days,
    )

    # Each version feeds signals until it is superseded or leaves the lookback. The final one also settles its own day.
    valid_to = least(date_sub("replaced_on", 1), date_add("day", lookback_days))
    signal_days = when(
        col("known_on") <= valid_to, sequence("known_on", valid_to)
    ).otherwise(array())
    target_days = when(
        isnull("replaced_on"), array_append(signal_days, col("day"))
    ).otherwise(signal_days)
    exploded = versions.withColumn(
        "replaced_on", lead_value("known_on", 1, "known_on", _DAY_KEYS)
    ).select(
        "settlement_point",
        col("day").alias("priced_day"),
        explode(target_days).alias("day"),
        "hours",
        "dart",
    )
    is_settlement = col("priced_day") == col("day")
    daily = exploded.groupBy(*_DAY_KEYS).agg(
        F.sum(when(is_settlement, 0).otherwise(col("hours"))).alias("known_hours"),
        F.sum(when(~is_settlement, col("dart"))).alias("known_dart"),
        F.sum(when(is_settlement, col("dart"))).alias("settled_dart"),
    )
    volume = (
        when(col("signal") > _SIGNAL_TOLERANCE, -1)
        .when(col("signal") < -_SIGNAL_TOLERANCE, 1)
        .otherwise(0)
    )
    return (
        daily.filter(isnotnull("settled_dart"))
        .withColumn("signal", try_divide("known_dart", "known_hours"))
        .select(
            *_DAY_KEYS,
            "known_hours",
            "signal",
            volume.alias("volume"),
            (-volume * col("settled_dart")).alias("pnl"),
        )
        .withColumn("cumulative_pnl", running_total("pnl", "day", ["settlement_point"]))
    )


def _point_in_time_daily_dart(
    prices: DataFrame, curves: DataFrame, deadline: timedelta, lookback_days: int
) -> DataFrame:
    """Compute total DART and its count of `hours` per point and day, as of each bid day (`known_on`).

    To avoid replicating prices across lookback windows, each ingested price is propagated as a delta to its
    timestamp, hour and day. Prices that arrive too late for any lookback are collapsed into one final version.
    """
    day = day_of("start_time")
    bid_day = date_add(greatest(day_of(col("loaded_at") + deadline), day), 1)
    updates = join_catalogue(
        prices.dropna(subset="value"), point_curves(curves), "curve_id"
    ).select(
        "settlement_point",
        day.alias("day"),
        in_market(REAL_TIME).alias("real_time"),
        "start_time",
        least(bid_day, date_add(day, lookback_days + 1)).alias("known_on"),
        "value",
    )
    # All remaining steps are keyed by point and day, so they share this single shuffle.
    updates = updates.repartition(
        estimate_num_partitions(prices), *_DAY_KEYS
    ).withColumn("hour", hour("start_time"))
    sums = updates.groupBy(*_TIME_KEYS, "known_on").agg(
        F.sum("value").alias("total"), count("*").alias("values")
    )
    deltas = _with_version_deltas(
        sums,
        _TIME_KEYS,
        _cumulative_sum("total", _TIME_KEYS) / _cumulative_sum("values", _TIME_KEYS),
    )

    legs = {"rt": col("real_time"), "da": ~col("real_time")}
    hourly = deltas.groupBy(*_HOUR_KEYS, "known_on").agg(
        *[
            F.sum(when(legs[leg], col(name))).alias(f"{leg}_{name}")
            for leg in legs
            for name in ("change", "added")
        ]
    )
    leg_prices = {
        leg: _cumulative_sum(f"{leg}_change", _HOUR_KEYS)
        / _cumulative_sum(f"{leg}_added", _HOUR_KEYS)
        for leg in legs
    }
    spreads = _with_version_deltas(
        hourly, _HOUR_KEYS, leg_prices["da"] - leg_prices["rt"]
    )
    daily = spreads.groupBy(*_DAY_KEYS, "known_on").agg(
        F.sum("added").alias("added"), F.sum("change").alias("change")
    )
    return daily.withColumns(
        {
            "hours": _cumulative_sum("added", _DAY_KEYS),
            "dart": _cumulative_sum("change", _DAY_KEYS),
        }
    )


def _cumulative_sum(value_col: str, keys: Sequence[str]) -> Column:
    return F.sum(value_col).over(expanding_window("known_on", keys))


def _with_version_deltas(
    versions: DataFrame, keys: Sequence[str], level: Column
) -> DataFrame:
    """Drop versions with a null `level`, then add its delta (`change`) and a first-version flag (`added`) per key."""
    previous_level = lag("level").over(Window.partitionBy(*keys).orderBy("known_on"))
    valid_versions = versions.withColumn("level", level).filter(isnotnull("level"))
    return valid_versions.withColumns(
        {
            "change": col("level") - coalesce(previous_level, lit(0.0)),
            "added": previous_level.isNull().cast("int"),
        }
    )
