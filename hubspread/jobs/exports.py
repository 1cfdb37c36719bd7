"""Extracts and reports for downstream teams."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from hubspread.plans.forwards.gas import gas_calendar_spreads
from hubspread.plans.forwards.views import power_settlements
from hubspread.plans.observations import observations
from hubspread.plans.studies.basis import (
    GAS_STUDY_END,
    GAS_STUDY_START,
    forward_basis,
    power_gas_basis,
    weekly_power_gas,
)
from hubspread.plans.studies.storage import storage_in_period, storage_vs_normal
from hubspread.sources.sinks import write_extract, write_table
from hubspread.sources.tables import Source
from hubspread.sources.workspace import new_scratch_path, staged


def negative_basis_days(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    below: float = -20.0,
) -> DataFrame:
    """Export delivery days with a basis under the `below` threshold to CSV.

    A negative basis means the spot quote ended above the price from two weeks earlier.
    """
    output_dir = output_dir or new_scratch_path(spark, "negative-basis")
    negative_days = (
        forward_basis(spark, source)
        .filter(col("basis") < below)
        .orderBy("delivery_date")
    )
    return write_extract(negative_days, output_dir, "negative_basis_days")


def power_curve_extract(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    traded_after: date | None = None,
) -> DataFrame:
    """Export the north power settlements to CSV, partitioned by contract."""
    output_dir = output_dir or new_scratch_path(spark, "power-curve")
    settlements = power_settlements(spark, source, traded_after=traded_after)
    return write_extract(settlements, output_dir, "power_settlements", ["contract"])


def weekly_power_gas_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    start: date = GAS_STUDY_START,
    end: date = GAS_STUDY_END,
) -> DataFrame:
    """Write weekly power and gas spreads and daily gas storage for a date range; return the weekly table."""
    output_dir = output_dir or new_scratch_path(spark, "power-gas")
    with staged(gas_calendar_spreads(spark, source), "gas-spreads") as gas_spreads:
        storage = storage_vs_normal(spark, source, gas=gas_spreads)
        daily_storage = storage_in_period(
            spark, source, start=start, end=end, storage=storage
        )
        write_table(daily_storage, output_dir, "storage_in_period")
        power_gas = power_gas_basis(spark, source, gas=gas_spreads)
        weekly_spreads = weekly_power_gas(
            spark, source, start=start, end=end, power_gas=power_gas
        )
        return write_table(weekly_spreads, output_dir, "weekly_power_gas")


def observations_union(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write prices, series and lake feeds to a long-format `observations` table; return statistics per curve."""
    output_dir = output_dir or new_scratch_path(spark, "observations")
    observations_df = write_table(
        observations(spark, source), output_dir, "observations"
    )
    return observations_df.groupBy("source", "curve").agg(
        count("*").alias("row_count"),
        count("value").alias("value_count"),
        count("loaded_at").alias("loaded_count"),
        count("reference_date").alias("reference_count"),
        F.min("start_time").alias("first_time"),
        avg("value").alias("mean_value"),
    )
