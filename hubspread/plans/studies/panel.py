"""Drivers of the strategy's margins: wind, solar, gas price and heat rate."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hubspread.market import MW_PER_GW
from hubspread.operators.correlation import correlation_matrix
from hubspread.operators.regression import least_squares
from hubspread.operators.resample import MONTH, WEEK, period_means, resample_mean
from hubspread.operators.windows import lead_value, running_total
from hubspread.plans.forwards.gas import gas_heat_rate
from hubspread.plans.fundamentals.renewables import renewables_daily
from hubspread.plans.studies.strategy import forward_short_pnl
from hubspread.sources.tables import Source

FUEL_LEAD_ROWS = 14


def driver_panel(
    spark: SparkSession,
    source: Source,
    *,
    margins: DataFrame | None = None,
    renewables: DataFrame | None = None,
    fuel: DataFrame | None = None,
) -> DataFrame:
    """Inner join daily strategy margins with `renewables_daily` and `gas_heat_rate` on date.

    `margins` is any DataFrame with `delivery_date`, `north_dart` and `spread`; it defaults to `forward_short_pnl`.
    `total_inter` is total intermittent generation (wind plus solar).
    """
    margins = margins or forward_short_pnl(spark, source)
    renewables = renewables or renewables_daily(spark, source)
    fuel = fuel or gas_heat_rate(spark, source)
    return (
        margins.select("delivery_date", "north_dart", "spread")
        .join(renewables.withColumnRenamed("day", "delivery_date"), "delivery_date")
        .join(
            fuel.select(col("trade_date").alias("delivery_date"), "gas_price", "hr"),
            "delivery_date",
        )
        .withColumn("total_inter", col("wind_rt") + col("solar_rt"))
    )


def monthly_cumulative_spread(
    spark: SparkSession, source: Source, *, panel: DataFrame | None = None
) -> DataFrame:
    """Compute the panel's monthly mean margins and renewable output, with a running total of the spread."""
    panel = panel or driver_panel(spark, source)
    return resample_mean(
        panel, "delivery_date", MONTH, ["north_dart", "spread", "total_inter"]
    ).select(
        "month_end",
        "north_dart",
        "spread",
        (col("total_inter") / MW_PER_GW).alias("total_inter_gw"),
        running_total("spread", "month_end").alias("cumulative_spread"),
    )


def weekly_fuel_lead(
    spark: SparkSession,
    source: Source,
    *,
    rows: int = FUEL_LEAD_ROWS,
    after: date = date(2019, 12, 1),
    panel: DataFrame | None = None,
) -> DataFrame:
    """Compute weekly means of the panel and of fuel prices `rows` rows ahead, with the cumulative spread.

    Weeks with any null mean are dropped.
    """
    daily = _with_fuel_leads(panel or driver_panel(spark, source), rows)
    weekly = (
        period_means(daily, "delivery_date", WEEK, _measure_columns(daily))
        .dropna()
        .filter(col("week_end") > after)
    )
    return weekly.withColumn("cumulative_spread", running_total("spread", "week_end"))


def driver_correlation(
    spark: SparkSession,
    source: Source,
    *,
    rows: int = FUEL_LEAD_ROWS,
    panel: DataFrame | None = None,
) -> DataFrame:
    """Compute the correlation matrix of the panel's measures, including fuel prices `rows` rows ahead."""
    daily = _with_fuel_leads(panel or driver_panel(spark, source), rows)
    return correlation_matrix(daily, _measure_columns(daily))


def spread_driver_regression(
    spark: SparkSession, source: Source, *, panel: DataFrame | None = None
) -> DataFrame:
    """Fit a least-squares regression of the daily spread on wind and solar (in GW), gas price and heat rate."""
    panel = panel or driver_panel(spark, source)
    daily = panel.withColumns(
        {f"{fuel}_gw": col(f"{fuel}_rt") / MW_PER_GW for fuel in ("wind", "solar")}
    )
    fit = least_squares(daily, "spread", ["wind_gw", "solar_gw", "gas_price", "hr"])
    return fit.withColumnRenamed("rows", "days")


def _with_fuel_leads(panel: DataFrame, rows: int) -> DataFrame:
    return panel.withColumns(
        {
            "lead_gas": lead_value("gas_price", rows, "delivery_date"),
            "lead_hr": lead_value("hr", rows, "delivery_date"),
        }
    )


def _measure_columns(daily: DataFrame) -> list[str]:
    return [name for name in daily.columns if name != "delivery_date"]
