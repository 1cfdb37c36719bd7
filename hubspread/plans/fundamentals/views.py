"""Common load, renewable and outage views used as starting points for ad hoc analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide, weekday

from hubspread.functions.columns import lookup_label, lookup_label_or_key
from hubspread.functions.market_time import day_of, month_end, weekday_name
from hubspread.market import (
    LAKE_HUBS,
    LAKE_WIND_REGIONS,
    LOAD_ACTUALS,
    LOAD_FORECASTS,
    LOAD_ZONES,
    MW_PER_GW,
    RENEWABLE_ACTUALS,
    RENEWABLE_FORECASTS,
    SYSTEM_ACTUALS,
    TEMPERATURE_FORECASTS,
)
from hubspread.operators.correlation import correlation_matrix
from hubspread.operators.hourly import hourly_mean
from hubspread.operators.joins import align
from hubspread.operators.resample import (
    MONTH,
    period_means,
    resample_mean,
    resample_sum,
)
from hubspread.operators.reshape import pivot_month_by_year, pivot_mean
from hubspread.operators.windows import with_trailing_stats
from hubspread.plans.fundamentals.load import load_actuals, zone_loads
from hubspread.plans.fundamentals.outages import TOTAL_COLUMNS, hourly_outages
from hubspread.plans.fundamentals.renewables import (
    renewable_actuals,
    renewable_forecasts,
    wind_forecast,
)
from hubspread.plans.fundamentals.series import readings
from hubspread.sources.schemas import decimals_to_double
from hubspread.sources.tables import Source, read_feed, read_table
from hubspread.sources.workspace import materialize


def lake_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read all lake feeds as stored, preserving decimal types."""
    return read_table(spark, source, "lake_curves")


def lake_values(spark: SparkSession, source: Source) -> DataFrame:
    """Read all lake feeds with decimals cast to doubles for arithmetic."""
    return decimals_to_double(lake_table(spark, source))


def labelled_lake_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return `lake_values` with hub and wind region keys mapped to names; individual sites keep their keys."""
    return lake_values(spark, source).withColumn(
        "curve_key", lookup_label_or_key("curve_key", LAKE_HUBS | LAKE_WIND_REGIONS)
    )


def outage_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Read all outage postings with the declared schema, converting NaN to null."""
    return read_table(spark, source, "outage_capacity")


def zoned_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return all series rows with `zone` looked up by series ID; it is null for individual sites."""
    zones = (
        TEMPERATURE_FORECASTS
        | LOAD_FORECASTS
        | LOAD_ACTUALS
        | RENEWABLE_FORECASTS
        | RENEWABLE_ACTUALS
    )
    return read_table(spark, source, "series").withColumn(
        "zone", lookup_label("series_id", zones)
    )


def zone_load_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return all versions of actual and forecast load for the compared zones, for tracing revisions."""
    return zone_loads(read_table(spark, source, "series"))


def zone_load_actuals(spark: SparkSession, source: Source) -> DataFrame:
    """Return actual load for `LOAD_ZONES` as `<zone>_actual` columns, ready to join to another table."""
    renames = {
        LOAD_ACTUALS[ids.actual_id]: f"{zone}_actual"
        for zone, ids in LOAD_ZONES.items()
    }
    return (
        load_actuals(spark, source)
        .select("start_time", *renames)
        .withColumnsRenamed(renames)
    )


def zone_load_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the pairwise correlation of actual load between zones."""
    return correlation_matrix(load_actuals(spark, source), list(LOAD_ACTUALS.values()))


def renewable_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute system load, wind plus solar output and net load in GW, and the renewable share of load."""
    system = pivot_mean(
        read_table(spark, source, "series"),
        ["start_time"],
        "series_id",
        "value",
        SYSTEM_ACTUALS,
    )
    load = col("load_mw")
    renewable = col("wind_mw") + col("solar_mw")
    return system.select(
        "start_time",
        (load / MW_PER_GW).alias("load_gw"),
        (renewable / MW_PER_GW).alias("renewable_gw"),
        ((load - renewable) / MW_PER_GW).alias("net_load_gw"),
        try_divide(renewable, load).alias("renewable_share"),
    )


def wind_actual_vs_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Join actual and forecast wind output for each region, keeping timestamps present in both."""
    regions = [
        region
        for region in dict.fromkeys(RENEWABLE_FORECASTS.values())
        if region != "system_wide"
    ]
    actual = renewable_actuals(spark, source).filter(
        col("series_type") == "WindPowerActuals"
    )
    forecast = renewable_forecasts(spark, source).filter(
        col("series_type") == "WindPowerForecast"
    )
    join_inputs = (df.select("start_time", *regions) for df in (actual, forecast))
    return align(*join_inputs, on=["start_time"], suffixes=("_actual", "_forc"))


def wind_forecast_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot every vintage of the lake's wind forecast to one column per region."""
    forecasts = wind_forecast(spark, source).dropna(
        subset=["reference_date", "target_time"]
    )
    columns = {
        key: region.removeprefix("HB_").lower()
        for key, region in LAKE_WIND_REGIONS.items()
    }
    return pivot_mean(
        forecasts, ["reference_date", "target_time"], "curve_key", "value", columns
    )


def wind_output_smoothed(
    spark: SparkSession, source: Source, *, rows: int = 15
) -> DataFrame:
    """Return hourly output per wind region and site with a trailing mean over `rows` observed hours."""
    stats = with_trailing_stats(
        _hourly_wind_output(spark, source), ["curve_key"], "hour_start", "mwh", rows
    )
    return stats.drop("running_total")


def wind_energy_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Sum recorded MWh by month for each wind region and site; months without readings are 0."""
    return resample_sum(
        _hourly_wind_output(spark, source), "hour_start", MONTH, ["mwh"], ["curve_key"]
    )


def outages_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly mean outage capacity by category, including months with no data."""
    return resample_mean(
        hourly_outages(spark, source), "hour_start", MONTH, TOTAL_COLUMNS
    )


def outages_vs_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compare hourly resource outages with the monthly mean to distinguish forced outages from maintenance."""
    month = month_end("hour_start").alias("month_end")
    hourly = hourly_outages(spark, source).select(month, "hour_start", "resource_total")
    monthly = hourly.groupBy("month_end").agg(
        avg("resource_total").alias("monthly_mean")
    )
    return hourly.join(monthly, "month_end").withColumn(
        "excess", col("resource_total") - col("monthly_mean")
    )


def series_by_month_and_year(
    spark: SparkSession, source: Source, *, years: Sequence[int] | None = None
) -> DataFrame:
    """Pivot each series' mean reading by month and year; `years` defaults to all years with data."""
    monthly = period_means(
        readings(spark, source), "start_time", MONTH, ["reading"], ["series_id"]
    )
    if years is None:
        monthly = materialize(monthly, "series-months")
        years = sorted(
            year for (year,) in monthly.select(F.year("month_end")).distinct().collect()
        )
    filtered = monthly.filter(F.year("month_end").isin(list(years)))
    return pivot_month_by_year(filtered, "month_end", "reading", years, ["series_id"])


def series_weekday_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each series' mean reading by day of week."""
    # Group by weekday number to avoid formatting a weekday name for every row.
    by_weekday = readings(spark, source).groupBy("series_id", weekday("start_time"))
    profile = by_weekday.agg(
        F.min(day_of("start_time")).alias("day"), avg("reading").alias("reading")
    )
    return profile.select(
        "series_id", weekday_name("day").alias("weekday_name"), "reading"
    )


def _hourly_wind_output(spark: SparkSession, source: Source) -> DataFrame:
    actuals = (
        read_feed(spark, source, "wind_actual")
        .dropna(subset="curve_key")
        .withColumnRenamed("value", "mwh")
    )
    return hourly_mean(actuals, ["curve_key"], "target_time", "mwh").drop("time_count")
