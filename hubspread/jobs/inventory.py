"""Ingest storage facility inventory workbooks."""

from pyspark.sql import DataFrame, SparkSession

from hubspread.sources.sinks import write_table
from hubspread.sources.tables import Source, read_table
from hubspread.sources.workbooks import (
    select_valid_rows,
    parse_inventories,
    rejected_workbooks,
)
from hubspread.sources.workspace import new_scratch_path, staged


def inventory_workbook_ingest(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write valid workbook rows to `inventory` and list invalid files in `rejected_workbooks`; return `inventory`."""
    output_dir = output_dir or new_scratch_path(spark, "inventory")
    with staged(
        parse_inventories(read_table(spark, source, "inventory_workbooks")), "sheets"
    ) as parsed:
        write_table(rejected_workbooks(parsed), output_dir, "rejected_workbooks")
        return write_table(
            select_valid_rows(parsed).drop("file_name"), output_dir, "inventory"
        )
