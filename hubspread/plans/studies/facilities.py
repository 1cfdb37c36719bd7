"""Gas inventory per storage facility, parsed directly from spreadsheets. Each workbook represents one facility."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lead,
    next_day,
    sequence,
)

from hubspread.market import NORMAL_YEARS
from hubspread.operators.resample import DAY, MONTH, fill_missing_periods, period_means
from hubspread.operators.reshape import latest
from hubspread.operators.windows import backfill, seasonal_normal
from hubspread.sources.tables import Source, read_table
from hubspread.sources.workbooks import select_valid_rows, parse_inventories

_FACILITY_KEYS = ["workbook_id"]


def facility_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dated rows of every readable workbook, with their source file and sheet row."""
    return select_valid_rows(
        parse_inventories(read_table(spark, source, "inventory_workbooks"))
    )


def facility_daily_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each facility's daily inventory from its first reported value to its last; null between reports."""
    return fill_missing_periods(
        _daily_reported_inventory(spark, source), DAY, _FACILITY_KEYS
    )


def facility_next_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return `facility_daily_inventory` with `next_inventory` backfilled from the first report on or after each day."""
    next_inventory = backfill("inventory", "day", _FACILITY_KEYS)
    return facility_daily_inventory(spark, source).withColumn(
        "next_inventory", next_inventory
    )


def facility_storage_vs_normal(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each facility's monthly inventory with its five-year mean for the same calendar month."""
    return (
        period_means(
            _daily_reported_inventory(spark, source),
            "day",
            MONTH,
            ["inventory"],
            _FACILITY_KEYS,
        )
        .withColumn(
            "five_year_mean",
            seasonal_normal("inventory", "month_end", NORMAL_YEARS, _FACILITY_KEYS),
        )
        .withColumn("storage_delta", col("inventory") - col("five_year_mean"))
    )


def national_reports(reports: DataFrame) -> DataFrame:
    """Aggregate `facility_reports` to a total `inventory` and a count of `facilities` for each Friday.

    Weeks run from Saturday to Friday, and each facility contributes its latest non-null daily value of the week.
    Missing weeks are forward-filled, but only between a facility's first and last reported weeks.
    """
    daily = period_means(
        reports.dropna(subset="inventory"),
        "report_date",
        DAY,
        ["inventory"],
        _FACILITY_KEYS,
    )
    daily = daily.withColumn("friday", next_day(date_sub("day", 1), "Fri"))
    weekly = latest(daily, [*_FACILITY_KEYS, "friday"], ["day", "inventory"])
    next_report_friday = lead("friday").over(
        Window.partitionBy(*_FACILITY_KEYS).orderBy("friday")
    )
    return (
        weekly.withColumn(
            "last_friday", coalesce(date_sub(next_report_friday, 7), "friday")
        )
        .withColumn(
            "report_date",
            explode(sequence("friday", "last_friday", expr("INTERVAL 7 DAYS"))),
        )
        .groupBy("report_date")
        .agg(F.sum("inventory").alias("inventory"), count("*").alias("facilities"))
    )


def _daily_reported_inventory(spark: SparkSession, source: Source) -> DataFrame:
    reports = facility_reports(spark, source).dropna(subset="inventory")
    return period_means(reports, "report_date", DAY, ["inventory"], _FACILITY_KEYS)
