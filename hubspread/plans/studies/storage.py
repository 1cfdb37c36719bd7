"""National gas storage inventory compared with its seasonal normal."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hubspread.market import NORMAL_YEARS
from hubspread.operators.resample import (
    DAY,
    MONTH,
    fill_missing_periods,
    period_means,
    resample_mean,
)
from hubspread.operators.windows import backfill, seasonal_normal
from hubspread.plans.forwards.gas import gas_nearby_months
from hubspread.plans.studies.basis import GAS_STUDY_END, GAS_STUDY_START
from hubspread.plans.studies.seasons import SEASONAL_CUTOFF_DATE, seasonal_table
from hubspread.sources.tables import Source, read_table


def daily_inventory(
    spark: SparkSession, source: Source, *, reports: DataFrame | None = None
) -> DataFrame:
    """Return daily national inventory from the first report to the last; null between reports.

    `reports` is any DataFrame with `report_date` and `inventory`; it defaults to the `gas_inventory` table.
    """
    return resample_mean(
        reports or read_table(spark, source, "gas_inventory"),
        "report_date",
        DAY,
        ["inventory"],
    )


def storage_vs_normal(
    spark: SparkSession,
    source: Source,
    *,
    start: date = date(2018, 1, 1),
    end: date = date(2025, 1, 31),
    gas: DataFrame | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Compare national inventory with its five-year mean for the month, for each `trade_date` in `gas`.

    Daily normals are backfilled from the month ends between `start` and `end`, and each normal includes its own
    month. The result therefore has look-ahead bias: use it for historical analysis, not as a trading signal.
    `reports` overrides `gas_inventory`, as in `daily_inventory`.
    """
    gas = gas or gas_nearby_months(spark, source)
    daily = daily_inventory(spark, source, reports=reports)
    monthly_normals = (
        period_means(daily, "day", MONTH, ["inventory"])
        .select(
            col("month_end").alias("day"),
            seasonal_normal("inventory", "month_end", NORMAL_YEARS).alias("normal"),
        )
        .filter(col("day").between(start, end))
    )
    normals = fill_missing_periods(monthly_normals, DAY).select(
        "day", backfill("normal", "day").alias("five_year_mean")
    )
    return (
        daily.join(normals, "day")
        .withColumnRenamed("day", "trade_date")
        .join(gas, "trade_date", "left_semi")
        .withColumn("storage_delta", col("inventory") - col("five_year_mean"))
    )


def storage_in_period(
    spark: SparkSession,
    source: Source,
    *,
    start: date = GAS_STUDY_START,
    end: date = GAS_STUDY_END,
    storage: DataFrame | None = None,
) -> DataFrame:
    """Filter `storage_vs_normal` to a date range, by default the same one as `weekly_power_gas`."""
    storage = storage or storage_vs_normal(spark, source)
    return storage.filter(col("trade_date").between(start, end))


def seasonal_inventory(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = 2019,
    before: date = date(2023, 2, 1),
    storage: DataFrame | None = None,
) -> DataFrame:
    """Average national inventory by month and year, using only reports whose dates are in `storage_vs_normal`."""
    storage = storage or storage_vs_normal(spark, source)
    monthly = resample_mean(storage, "trade_date", MONTH, ["inventory"])
    return seasonal_table(monthly, "inventory", first_year, before)


def seasonal_storage_delta(
    spark: SparkSession,
    source: Source,
    *,
    first_year: int = 2019,
    before: date = SEASONAL_CUTOFF_DATE,
    storage: DataFrame | None = None,
) -> DataFrame:
    """Average the difference between national inventory and its five-year mean by month and year."""
    storage = storage or storage_vs_normal(spark, source)
    monthly = resample_mean(storage, "trade_date", MONTH, ["storage_delta"])
    return seasonal_table(monthly, "storage_delta", first_year, before)
