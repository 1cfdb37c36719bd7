"""DART and basis spreads by settlement point."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, row_number, year

from hubspread.functions.market_time import is_on_peak, month_end
from hubspread.market import DAY_AHEAD, NORTH_HUB
from hubspread.operators.resample import MONTH, period_means
from hubspread.operators.reshape import pivot_month_by_year
from hubspread.operators.windows import running_total
from hubspread.plans.spot.prices import (
    hourly_hub_prices,
    point_hours,
    point_spreads,
    read_price_tables,
)
from hubspread.sources.tables import Source


def node_dart_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily on-peak and off-peak prices and DART per point, over hours priced in both markets."""
    hourly = point_spreads(*read_price_tables(spark, source), by_day=True)
    blocks = hourly.groupBy(
        "point_id", "settlement_point", "day", is_on_peak("hour_start").alias("on_peak")
    ).agg(
        count("*").alias("hours"),
        avg("da_price").alias("da_price"),
        avg("rt_price").alias("rt_price"),
    )
    return blocks.drop("point_id").withColumn("dart", col("da_price") - col("rt_price"))


def node_cumulative_dart(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily and cumulative PnL per point from selling 1 MW day-ahead every hour."""
    by_day = point_spreads(*read_price_tables(spark, source), by_day=True).groupBy(
        "point_id", "settlement_point", "day"
    )
    daily_pnl = by_day.agg(count("*").alias("hours"), F.sum("dart").alias("pnl")).drop(
        "point_id"
    )
    return daily_pnl.withColumn(
        "cumulative_pnl", running_total("pnl", "day", ["settlement_point"])
    )


def node_dart_leaders(
    spark: SparkSession, source: Source, *, places: int = 10
) -> DataFrame:
    """Return each month's top points by mean DART, breaking ties at six decimal places by name."""
    rank_window = Window.partitionBy("month_end").orderBy(
        F.round("mean_dart", 6).desc(), "settlement_point"
    )
    return (
        monthly_dart(point_spreads(*read_price_tables(spark, source)))
        .select(
            "month_end",
            row_number().over(rank_window).alias("place"),
            "settlement_point",
            "hours",
            "mean_dart",
        )
        .filter(col("place") <= places)
    )


def node_seasonal_basis(
    spark: SparkSession,
    source: Source,
    *,
    hub: str = NORTH_HUB,
    years: Sequence[int] = range(2016, 2024)
) -> DataFrame:
    """Pivot each point's mean day-ahead basis to the hub by month and year, excluding the hub itself."""
    hourly = hourly_basis(spark, source, hub).filter(
        (col("settlement_point") != hub) & year("hour_start").isin(list(years))
    )
    monthly = period_means(hourly, "hour_start", MONTH, ["basis"], ["settlement_point"])
    return pivot_month_by_year(
        monthly, "month_end", "basis", years, ["settlement_point"]
    )


def monthly_dart(spreads: DataFrame) -> DataFrame:
    """Compute `mean_dart` and the number of `hours` with a DART per point and `month_end`."""
    by_month = spreads.groupBy(
        "settlement_point", month_end("hour_start").alias("month_end")
    )
    return by_month.agg(count("*").alias("hours"), avg("dart").alias("mean_dart"))


def hourly_basis(spark: SparkSession, source: Source, hub: str) -> DataFrame:
    """Compute `basis` as each point's hourly day-ahead price minus the hub's, where both exist."""
    point_prices = point_hours(*read_price_tables(spark, source), [DAY_AHEAD])
    joined = point_prices.join(
        hourly_hub_prices(spark, source, DAY_AHEAD, {hub: "hub_price"}), "hour_start"
    )
    return joined.select(
        "settlement_point",
        "hour_start",
        (col("da_price") - col("hub_price")).alias("basis"),
    )
