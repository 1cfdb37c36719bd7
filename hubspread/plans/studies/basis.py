"""Forward basis: the spread between a delivery day's two-week forward price and its final price."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from hubspread.market import WEEKDAY_POWER
from hubspread.operators.resample import (
    MONTH,
    WEEK,
    period_means,
    resample_mean,
    resample_sum,
)
from hubspread.operators.reshape import pivot_by_conditions
from hubspread.plans.forwards.gas import gas_calendar_spreads
from hubspread.plans.forwards.power import DAILY_HISTORY_AFTER
from hubspread.plans.forwards.quotes import get_curve_quotes, select_curves
from hubspread.plans.spot.hubs import on_peak_daily
from hubspread.plans.studies.seasons import SEASONAL_CUTOFF_DATE, seasonal_table
from hubspread.sources.tables import Source

# Maps each price column to its lead time in days from quote to delivery.
BASIS_LEADS = {"second_week": 14, "first_week": 7, "spot_price": 0}

# Weekly and monthly means at or above this threshold ($/MWh) reflect scarcity events rather than seasonality.
PRICE_CAP = 5000.0

# Date range for comparing power basis with gas spreads and storage.
GAS_STUDY_START = date(2018, 1, 1)
GAS_STUDY_END = date(2020, 2, 6)


def forward_ladder(
    spark: SparkSession,
    source: Source,
    *,
    contract: str = WEEKDAY_POWER,
    traded_after: date | None = None,
) -> DataFrame:
    """Return the two-week, one-week and same-day prices for each delivery day that has all three quotes."""
    curves = select_curves(spark, source, contract=contract).withColumnRenamed(
        "strip", "delivery_date"
    )
    quotes = get_curve_quotes(spark, source, curves, traded_after=traded_after)
    lead_conditions = {
        name: datediff("delivery_date", "trade_date") == lead
        for name, lead in BASIS_LEADS.items()
    }
    return pivot_by_conditions(
        quotes, ["delivery_date"], "settlement_price", lead_conditions
    )


def forward_basis(
    spark: SparkSession,
    source: Source,
    *,
    traded_after: date = DAILY_HISTORY_AFTER,
    on_peak: DataFrame | None = None,
) -> DataFrame:
    """Return `forward_ladder` with the two-week price's spreads over the spot, one-week and day-ahead prices."""
    on_peak = on_peak or on_peak_daily(spark, source)
    day_ahead = on_peak.select(col("day").alias("delivery_date"), "north_da")
    return (
        forward_ladder(spark, source, traded_after=traded_after)
        .join(day_ahead, "delivery_date")
        .withColumns(
            {
                "basis": col("second_week") - col("spot_price"),
                "basis_2_1": col("second_week") - col("first_week"),
                "basis_da": col("second_week") - col("north_da"),
            }
        )
    )


def weekly_basis(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2020, 1, 1),
    end: date = date(2023, 2, 7),
    spot_cap: float = PRICE_CAP,
    basis: DataFrame | None = None,
) -> DataFrame:
    """Compute weekly means of `forward_basis`, excluding weeks with nulls or a spot price at or above `spot_cap`."""
    basis = basis or forward_basis(spark, source)
    return _complete_weeks(basis, start, end).filter(col("spot_price") < spot_cap)


def seasonal_basis_mean(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = 2020,
    before: date = SEASONAL_CUTOFF_DATE,
    cap: float = PRICE_CAP,
    weekly: DataFrame | None = None,
) -> DataFrame:
    """Average the weekly basis to spot by month and year, assigning each week to the month of its Sunday."""
    weekly = weekly or weekly_basis(spark, source)
    monthly = period_means(weekly, "week_end", MONTH, ["basis", "basis_2_1"]).filter(
        col("basis_2_1") < cap
    )
    return seasonal_table(monthly, "basis", first_year, before)


def seasonal_basis_sum(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = 2020,
    before: date = SEASONAL_CUTOFF_DATE,
    weekly: DataFrame | None = None,
) -> DataFrame:
    """Sum the weekly spreads between the two-week and one-week forwards by month and year."""
    weekly = weekly or weekly_basis(spark, source)
    return seasonal_table(
        resample_sum(weekly, "week_end", MONTH, ["basis_2_1"]),
        "basis_2_1",
        first_year,
        before,
    )


def power_gas_basis(
    spark: SparkSession,
    source: Source,
    *,
    basis: DataFrame | None = None,
    gas: DataFrame | None = None,
) -> DataFrame:
    """Join `forward_basis` to the `gas_calendar_spreads` traded on each delivery day."""
    basis = basis or forward_basis(spark, source)
    gas = gas or gas_calendar_spreads(spark, source)
    gas_spreads = gas.select(
        col("trade_date").alias("delivery_date"), "nat_gas_basis", "nat_gas_basis_2"
    )
    return basis.join(gas_spreads, "delivery_date")


def weekly_power_gas(
    spark: SparkSession,
    source: Source,
    *,
    start: date = GAS_STUDY_START,
    end: date = GAS_STUDY_END,
    power_gas: DataFrame | None = None,
) -> DataFrame:
    """Compute weekly means of `power_gas_basis` from `start` to `end`, excluding weeks with nulls."""
    return _complete_weeks(power_gas or power_gas_basis(spark, source), start, end)


def seasonal_da_basis(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = 2019,
    before: date = SEASONAL_CUTOFF_DATE,
    power_gas: DataFrame | None = None,
) -> DataFrame:
    """Sum the daily spreads between the two-week forward and the day-ahead price by month and year."""
    power_gas = power_gas or power_gas_basis(spark, source)
    monthly = resample_sum(power_gas, "delivery_date", MONTH, ["basis_da"])
    return seasonal_table(monthly, "basis_da", first_year, before)


def seasonal_gas_spread(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = 2019,
    before: date = SEASONAL_CUTOFF_DATE,
    power_gas: DataFrame | None = None,
) -> DataFrame:
    """Average the spread of third-month over prompt-month gas by month and year, for dates in `power_gas_basis`."""
    power_gas = power_gas or power_gas_basis(spark, source)
    monthly = resample_mean(power_gas, "delivery_date", MONTH, ["nat_gas_basis_2"])
    return seasonal_table(monthly, "nat_gas_basis_2", first_year, before)


def _complete_weeks(daily: DataFrame, start: date, end: date) -> DataFrame:
    value_columns = [name for name in daily.columns if name != "delivery_date"]
    in_period = daily.filter(col("delivery_date").between(start, end))
    return period_means(in_period, "delivery_date", WEEK, value_columns).dropna()
