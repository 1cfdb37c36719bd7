"""Spark spreads and implied heat rates for gas-fired generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from hubspread.plans.forwards.gas import gas_heat_rate
from hubspread.plans.spot.hubs import on_peak_daily
from hubspread.sources.tables import Source


def spark_spread_daily(
    spark: SparkSession,
    source: Source,
    *,
    plant_heat_rate: float = 7.0,
    on_peak: DataFrame | None = None,
    fuel: DataFrame | None = None,
) -> DataFrame:
    """Compute the on-peak day-ahead spark spread ($/MWh) for a north hub plant at `plant_heat_rate` (MMBtu/MWh).

    The prompt gas price is a proxy for the daily fuel cost. `implied_hr` is the break-even heat rate,
    and `hr_premium` is its excess over `hr`, the market heat rate quoted for the next month.
    """
    on_peak = on_peak or on_peak_daily(spark, source, empty_days=False)
    fuel = fuel or gas_heat_rate(spark, source)
    implied_heat_rate = try_divide("north_da", "gas_price")
    return (
        on_peak.join(fuel.withColumnRenamed("trade_date", "day"), "day")
        .dropna(subset=["north_da", "gas_price"])
        .select(
            "day",
            "north_da",
            "gas_price",
            (col("north_da") - plant_heat_rate * col("gas_price")).alias(
                "spark_spread"
            ),
            implied_heat_rate.alias("implied_hr"),
            "hr",
            (implied_heat_rate - col("hr")).alias("hr_premium"),
        )
    )
