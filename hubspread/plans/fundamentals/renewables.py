"""Wind and solar output and forecasts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, isnull, when

from hubspread.functions.market_time import day_of
from hubspread.functions.statistics import error_metrics
from hubspread.market import (
    LAKE_WIND_REGIONS,
    MW_PER_GW,
    RENEWABLE_ACTUALS,
    RENEWABLE_FORECASTS,
    RENEWABLE_FUELS,
)
from hubspread.operators.resample import MONTH, resample_mean
from hubspread.operators.reshape import pivot_mean
from hubspread.operators.windows import with_trailing_stats
from hubspread.plans.fundamentals.series import catalogued_series
from hubspread.sources.schemas import decimals_to_double
from hubspread.sources.tables import Source, read_feed, read_table


def wind_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Read the short-term wind forecast feed from the lake, including all forecast vintages."""
    return read_feed(spark, source, "wind_forecast")


def solar_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Read the short-term solar forecast feed from the lake, including all forecast vintages."""
    return read_feed(spark, source, "solar_forecast")


def wind_actuals(
    spark: SparkSession,
    source: Source,
    *,
    regions: Mapping[str, str] = LAKE_WIND_REGIONS,
) -> DataFrame:
    """Read actual regional and total wind generation from the lake, mapping curve keys to readable names."""
    return read_feed(spark, source, "wind_actual", regions)


def renewable_forecasts(
    spark: SparkSession,
    source: Source,
    *,
    regions: Mapping[int, str] = RENEWABLE_FORECASTS,
) -> DataFrame:
    """Pivot wind and solar forecasts by region, with one row per timestamp and series type."""
    return _pivot_by_region(spark, source, regions)


def renewable_actuals(
    spark: SparkSession,
    source: Source,
    *,
    regions: Mapping[int, str] = RENEWABLE_ACTUALS,
) -> DataFrame:
    """Pivot actual wind and solar output by region, with one row per timestamp and series type."""
    return _pivot_by_region(spark, source, regions)


def renewables_daily(
    spark: SparkSession, source: Source, *, rows: int = 15
) -> DataFrame:
    """Compute daily means of system-wide wind and solar output and of their trailing means over `rows` readings.

    Trailing means are computed before the daily aggregation. Days missing any of the four values are dropped.
    """
    actuals = renewable_actuals(spark, source).filter(
        col("series_type").isin(list(RENEWABLE_FUELS))
    )
    trailing_stats = with_trailing_stats(
        actuals, ["series_type"], "start_time", "system_wide", rows
    )
    mean_exprs = [
        avg(when(col("series_type") == series_type, col(column))).alias(
            f"{fuel}_{suffix}"
        )
        for series_type, fuel in RENEWABLE_FUELS.items()
        for column, suffix in (("system_wide", "rt"), ("trailing_mean", f"ma{rows}"))
    ]
    return (
        trailing_stats.groupBy(day_of("start_time").alias("day"))
        .agg(*mean_exprs)
        .dropna()
    )


def renewables_monthly(
    spark: SparkSession, source: Source, *, daily: DataFrame | None = None
) -> DataFrame:
    """Resample `renewables_daily` to monthly mean wind and solar output in GW, including empty months."""
    daily = daily or renewables_daily(spark, source)
    return resample_mean(daily, "day", MONTH, ["wind_rt", "solar_rt"]).select(
        "month_end",
        (col("wind_rt") / MW_PER_GW).alias("wind_gw"),
        (col("solar_rt") / MW_PER_GW).alias("solar_gw"),
    )


def wind_forecast_skill(spark: SparkSession, source: Source) -> DataFrame:
    """Compute wind forecast error metrics by horizon in days, for every region and site in the lake."""
    feeds = decimals_to_double(read_table(spark, source, "lake_curves"))
    is_forecast = (col("feed") == "wind_forecast") & col("reference_date").isNotNull()
    # Actuals get a null horizon, so they can go through the same aggregation as the forecasts.
    days_ahead = when(is_forecast, datediff(day_of("target_time"), "reference_date"))
    values_by_horizon = (
        feeds.filter(is_forecast | (col("feed") == "wind_actual"))
        .dropna(subset=["curve_key", "target_time"])
        .groupBy("curve_key", "target_time", days_ahead.alias("days_ahead"))
        .agg(avg("value").alias("value"))
    )
    target_window = Window.partitionBy("curve_key", "target_time")
    actual = F.max(when(isnull("days_ahead"), col("value"))).over(target_window)
    errors = values_by_horizon.withColumn("error", actual - col("value")).dropna(
        subset=["days_ahead", "error"]
    )
    return errors.groupBy("curve_key", "days_ahead").agg(*error_metrics("error"))


def _pivot_by_region(
    spark: SparkSession, source: Source, regions: Mapping[int, str]
) -> DataFrame:
    typed_series = catalogued_series(spark, source).filter(
        col("series_type").isNotNull()
    )
    return pivot_mean(
        typed_series, ["start_time", "series_type"], "series_id", "value", regions
    )
