"""Actual load, load forecasts and temperature forecasts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, max_by, try_divide, when

from hubspread.functions.columns import any_not_null, lookup_label
from hubspread.functions.market_time import hour_ending
from hubspread.functions.statistics import error_metrics
from hubspread.market import (
    LOAD_ACTUALS,
    LOAD_FORECASTS,
    LOAD_ZONES,
    NORTH_HUB,
    SYSTEM_ACTUALS,
    TEMPERATURE_FORECASTS,
)
from hubspread.operators.hourly import hourly_pivot
from hubspread.operators.reshape import pivot_mean
from hubspread.plans.fundamentals.outages import hourly_outages
from hubspread.plans.fundamentals.series import catalogued_series
from hubspread.plans.spot.prices import BOTH_MARKETS, get_prices_for_points
from hubspread.sources.tables import Source, read_table


def load_actuals(
    spark: SparkSession, source: Source, *, zones: Mapping[int, str] = LOAD_ACTUALS
) -> DataFrame:
    """Pivot actual load into columns for the weather zones, load zones and system, averaging revisions."""
    return pivot_mean(
        read_table(spark, source, "series"), ["start_time"], "series_id", "value", zones
    )


def load_forecasts(
    spark: SparkSession, source: Source, *, zones: Mapping[int, str] = LOAD_FORECASTS
) -> DataFrame:
    """Pivot forecast load into columns for the zones and system, averaging revisions."""
    return pivot_mean(
        read_table(spark, source, "series"), ["start_time"], "series_id", "value", zones
    )


def temperature_forecasts(
    spark: SparkSession,
    source: Source,
    *,
    zones: Mapping[int, str] = TEMPERATURE_FORECASTS,
) -> DataFrame:
    """Pivot temperature forecasts into one column per weather zone, averaging revisions."""
    return pivot_mean(
        catalogued_series(spark, source), ["start_time"], "series_id", "value", zones
    )


def load_forecast_error(
    spark: SparkSession,
    source: Source,
    *,
    forecasts: Mapping[int, str] = LOAD_FORECASTS,
) -> DataFrame:
    """Return actual load, forecast and error (actual - forecast) per zone, for times with both actuals and forecasts.

    Actuals and forecasts share a table, so one aggregation replaces two pivots and a join.
    """
    zone_by_actual_id = {ids.actual_id: zone for zone, ids in LOAD_ZONES.items()}
    zone_by_label = {
        forecasts[ids.forecast_id]: zone for zone, ids in LOAD_ZONES.items()
    }
    actual_cols = {
        series_id: f"{zone_by_actual_id.get(series_id, 'other')}_actual"
        for series_id in LOAD_ACTUALS
    }
    forecast_cols = {
        series_id: f"{zone_by_label.get(label, 'other')}_forc"
        for series_id, label in forecasts.items()
    }
    pivoted = pivot_mean(
        read_table(spark, source, "series"),
        ["start_time"],
        "series_id",
        "value",
        actual_cols | forecast_cols,
    )
    return pivoted.filter(
        any_not_null(actual_cols.values()) & any_not_null(forecast_cols.values())
    ).select(
        "start_time",
        *[f"{zone}_actual" for zone in LOAD_ZONES],
        *[f"{zone}_forc" for zone in LOAD_ZONES],
        *[
            (col(f"{zone}_actual") - col(f"{zone}_forc")).alias(f"{zone}_diff")
            for zone in LOAD_ZONES
        ],
    )


def load_forecast_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the latest forecast loaded before each hour against the final actual, by zone and hour ending."""
    eligible_loads = zone_loads(read_table(spark, source, "series")).filter(
        col("is_actual") | (col("loaded_at") < col("start_time"))
    )
    revisions = eligible_loads.groupBy(
        "zone", "start_time", "is_actual", "loaded_at"
    ).agg(avg("value").alias("value"))

    def get_latest_value(condition: Column) -> Column:
        return max_by("value", when(condition, col("loaded_at")))

    latest_loads = revisions.groupBy("zone", "start_time").agg(
        get_latest_value(col("is_actual")).alias("actual"),
        get_latest_value(~col("is_actual")).alias("forecast"),
    )
    error = col("actual") - col("forecast")
    return (
        latest_loads.filter(error.isNotNull())
        .groupBy("zone", hour_ending("start_time").alias("hour_ending"))
        .agg(
            *error_metrics(error), avg(F.abs(try_divide(error, "actual"))).alias("mape")
        )
    )


def system_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return hourly system-wide load, wind output and solar output."""
    return hourly_pivot(
        read_table(spark, source, "series"),
        [],
        "start_time",
        "value",
        "series_id",
        SYSTEM_ACTUALS,
    )


def net_load_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Return hourly system load net of wind and solar, joined with resource outages and north hub prices."""
    outages = hourly_outages(spark, source).select(
        "hour_start", col("resource_total").alias("outage_mw")
    )
    north_prices = get_prices_for_points(spark, source, [NORTH_HUB], *BOTH_MARKETS)
    price_cols = {
        market.market_type: f"north_{market.short_name}" for market in BOTH_MARKETS
    }
    hourly_prices = hourly_pivot(
        north_prices, [], "start_time", "value", "market_type", price_cols
    )
    return (
        system_hours(spark, source)
        .filter(col("load_mw").isNotNull())
        .withColumn("net_load_mw", col("load_mw") - col("wind_mw") - col("solar_mw"))
        .join(outages, "hour_start", "left")
        .join(hourly_prices, "hour_start", "left")
    )


def zone_loads(series: DataFrame) -> DataFrame:
    """Return the non-null actuals and forecasts for `LOAD_ZONES`, with `zone` and `is_actual` columns."""
    zone_by_series_id = {
        series_id: zone for zone, ids in LOAD_ZONES.items() for series_id in ids
    }
    actual_ids = [ids.actual_id for ids in LOAD_ZONES.values()]
    return series.filter(
        col("series_id").isin(list(zone_by_series_id)) & col("value").isNotNull()
    ).select(
        lookup_label("series_id", zone_by_series_id).alias("zone"),
        col("series_id").isin(actual_ids).alias("is_actual"),
        "start_time",
        "value",
        "loaded_at",
    )
