"""Run the national storage study directly from facility workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hubspread.jobs.inventory import inventory_workbook_ingest
from hubspread.plans.studies.facilities import national_reports
from hubspread.plans.studies.storage import storage_vs_normal
from hubspread.sources.sinks import write_table
from hubspread.sources.tables import Source, validate_table_schemas
from hubspread.sources.workspace import new_scratch_path


def workbook_storage_study(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all workbooks into weekly national reports, then write and return their `storage_vs_normal` result.

    `facilities` is the number of readings in that day's report, or 0 on days without a report. In addition to
    `storage_study`, the job writes the intermediate tables `inventory` and `national_reports`, and lists skipped
    files in `rejected_workbooks`.
    """
    validate_table_schemas(
        spark, source, ["forward_prices", "forward_curves", "forward_lookups"]
    )
    output_dir = output_dir or new_scratch_path(spark, "storage-study")
    inventory = inventory_workbook_ingest(spark, source, output_dir)
    reports = write_table(national_reports(inventory), output_dir, "national_reports")
    facility_counts = reports.select(
        col("report_date").alias("trade_date"), "facilities"
    )
    study = storage_vs_normal(spark, source, reports=reports).join(
        facility_counts, "trade_date", "left"
    )
    columns = [
        "trade_date",
        "facilities",
        "inventory",
        "five_year_mean",
        "storage_delta",
    ]
    return write_table(
        study.fillna({"facilities": 0}).select(*columns), output_dir, "storage_study"
    )
