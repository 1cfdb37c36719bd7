"""Trading hub prices and DART, the day-ahead minus real-time spread."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from hubspread.functions.columns import any_not_null, lookup_label
from hubspread.functions.market_time import (
    day_of,
    hour_ending,
    hour_start,
    is_on_peak,
    timestamp_ntz_lit,
)
from hubspread.market import (
    DAY_AHEAD,
    HUB_PATTERN,
    HUBS,
    LAKE_HUBS,
    NORTH_HUB,
    REAL_TIME,
    SpotMarket,
)
from hubspread.operators.hourly import fill_missing_hours, hourly_pivot
from hubspread.operators.joins import join_selection
from hubspread.operators.resample import DAY, fill_missing_periods, period_means
from hubspread.operators.reshape import pivot_mean
from hubspread.plans.spot.prices import (
    in_market,
    read_price_tables,
    get_prices_for_points,
)
from hubspread.sources.tables import Source, read_feed

# Hubs without an output column are grouped under this label; they still determine which timestamps appear.
_OTHER = "other"


def day_ahead_prices(
    spark: SparkSession, source: Source, *, hubs: Mapping[str, str] = HUBS
) -> DataFrame:
    """Pivot mean day-ahead prices to one column per hub, for every timestamp at which any hub has a price."""
    prices, leg_columns = _hub_legs(spark, source, hubs, DAY_AHEAD)
    return pivot_mean(prices, ["start_time"], "leg", "value", leg_columns).drop(
        f"{_OTHER}_da"
    )


def real_time_prices(
    spark: SparkSession, source: Source, *, hubs: Mapping[str, str] = HUBS
) -> DataFrame:
    """Pivot hourly real-time prices to one column per hub, filling missing hours with nulls."""
    prices, leg_columns = _hub_legs(spark, source, hubs, REAL_TIME)
    hourly = fill_missing_hours(
        hourly_pivot(prices, [], "start_time", "value", "leg", leg_columns)
    )
    return hourly.withColumnRenamed("hour_start", "start_time").drop(f"{_OTHER}_rt")


def dart_spread(
    spark: SparkSession, source: Source, *, hubs: Mapping[str, str] = HUBS
) -> DataFrame:
    """Compute the hourly real-time price, day-ahead price and DART for each hub.

    Returns one row per day-ahead hour within the time range of the real-time data. DART is null when a hub is
    missing either price. Both markets come from a single scan of the prices, with no join between them.
    """
    prices, leg_columns = _hub_legs(spark, source, hubs, REAL_TIME, DAY_AHEAD)
    flagged_prices = prices.withColumn(
        "on_the_hour", col("start_time") == hour_start("start_time")
    )
    valid_prices = flagged_prices.filter(col("real_time") | col("on_the_hour"))
    hourly = hourly_pivot(valid_prices, [], "start_time", "value", "leg", leg_columns)

    def hour_if_priced(market: SpotMarket) -> Column:
        columns = [f"{hub}_{market.short_name}" for hub in (*hubs.values(), _OTHER)]
        return when(any_not_null(columns), col("hour_start"))

    real_time_hour = hour_if_priced(REAL_TIME)
    real_time_bounds = hourly.agg(
        array(F.min(real_time_hour), F.max(real_time_hour))
    ).scalar()
    # Deriving `start_time` from the prices blocks predicate pushdown below the aggregation. The scan and
    # first shuffle therefore match the subquery's, and Spark runs them only once.
    day_ahead_hours = hourly.withColumn("start_time", hour_if_priced(DAY_AHEAD))
    return day_ahead_hours.filter(
        col("start_time").between(real_time_bounds[0], real_time_bounds[1])
    ).select(
        "start_time",
        *[f"{hub}_rt" for hub in hubs.values()],
        *[f"{hub}_da" for hub in hubs.values()],
        *[
            (col(f"{hub}_da") - col(f"{hub}_rt")).alias(f"{hub}_dart")
            for hub in hubs.values()
        ],
    )


def on_peak_daily(
    spark: SparkSession, source: Source, *, empty_days: bool = True
) -> DataFrame:
    """Compute daily on-peak means of the north hub's real-time price, day-ahead price and DART.

    Nulls are ignored per column. Days with no on-peak hours are included unless `empty_days` is false.
    """
    hourly = dart_spread(spark, source, hubs={NORTH_HUB: "north"}).filter(
        is_on_peak("start_time")
    )
    daily = period_means(
        hourly, "start_time", DAY, ["north_rt", "north_da", "north_dart"]
    )
    return fill_missing_periods(daily, DAY) if empty_days else daily


def hub_hourly_settlement(
    spark: SparkSession,
    source: Source,
    *,
    after: date = date(2021, 1, 1),
    hubs: Mapping[str, str] = LAKE_HUBS,
) -> DataFrame:
    """Compute the mean settlement price per hub, day and hour ending from the lake feed."""
    settlements = read_feed(spark, source, "settlement", hubs).filter(
        col("target_time") > timestamp_ntz_lit(after)
    )
    return settlements.groupBy(
        col("curve_key").alias("hub"),
        day_of("target_time").alias("day"),
        hour_ending("target_time").alias("hour_ending"),
    ).agg(avg("value").alias("settlement"))


def hub_price_reconciliation(
    spark: SparkSession, source: Source, *, tolerance: float = 0.01
) -> DataFrame:
    """Count hourly real-time price mismatches between the lake and the relational store, per hub and day."""
    points = {key: hub.upper() for key, hub in LAKE_HUBS.items()}
    lake = read_feed(spark, source, "settlement", points).select(
        col("curve_key").alias("hub"), col("target_time").alias("start_time"), "value"
    )
    store = get_prices_for_points(spark, source, points.values(), REAL_TIME).select(
        col("settlement_point").alias("hub"), "start_time", "value"
    )
    combined = lake.withColumn("from_lake", lit(True)).unionByName(
        store.withColumn("from_lake", lit(False))
    )
    hourly = hourly_pivot(
        combined,
        ["hub"],
        "start_time",
        "value",
        "from_lake",
        {True: "lake", False: "store"},
    )
    difference = F.round(F.abs(col("lake") - col("store")), 6)
    return hourly.groupBy("hub", day_of("hour_start").alias("day")).agg(
        count(difference).alias("both_hours"),
        count_if(isnull("store")).alias("lake_only_hours"),
        count_if(isnull("lake")).alias("store_only_hours"),
        count_if(difference > tolerance).alias("differing_hours"),
    )


def _hub_legs(
    spark: SparkSession, source: Source, hubs: Mapping[str, str], *markets: SpotMarket
) -> tuple[DataFrame, dict[int, str]]:
    """Return all hub prices with a `leg` ID per hub and market, and a mapping from leg ID to column name."""
    prices, curves = read_price_tables(spark, source)
    leg_names = [
        f"{hub}_{market.short_name}"
        for market in markets
        for hub in (*hubs.values(), _OTHER)
    ]
    hub = coalesce(lookup_label("settlement_point", hubs), lit(_OTHER))
    suffix = lookup_label(
        "market_type", {market.market_type: market.short_name for market in markets}
    )
    is_hub = col("settlement_point").like(HUB_PATTERN) | col("settlement_point").isin(
        list(hubs)
    )
    legs = curves.filter(is_hub & in_market(*markets)).select(
        "curve_id",
        array_position(lit(leg_names), concat_ws("_", hub, suffix)).alias("leg"),
        in_market(REAL_TIME).alias("real_time"),
    )
    return join_selection(prices, legs, "curve_id"), dict(enumerate(leg_names, start=1))
