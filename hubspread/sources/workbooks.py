"""Gas inventory spreadsheets, parsed in parallel on the executors."""

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hubspread.sources.xlsx import iter_first_sheet_rows

DATE_HEADER = "Date"
INVENTORY_HEADER = "Inventory"

# Excel's 1900 date system stores a date as the number of days since this epoch.
_EXCEL_EPOCH = date(1899, 12, 30)
_MIN_DATE_SERIAL = (date(1900, 1, 1) - _EXCEL_EPOCH).days
_MAX_DATE_SERIAL = (date.max - _EXCEL_EPOCH).days

_PARSED_SCHEMA = pa.schema(
    {
        "sheet_row": pa.int32(),
        "serial": pa.float64(),
        "inventory": pa.float64(),
        "reason": pa.string(),
    }
)


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the `file_name` and `content` of every xlsx file under `folder`."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    return files_df.select(col("path").alias("file_name"), "content")


def parse_inventories(workbooks_df: DataFrame) -> DataFrame:
    """Parse each workbook's `content` into its dated sheet rows, or into one row with the failure `reason`.

    All other columns are passed through. Split the result with `select_valid_rows` and `rejected_workbooks`.
    """
    schema = StructType(
        [*workbooks_df.drop("content").schema, *from_arrow_schema(_PARSED_SCHEMA)]
    )
    # Workbooks are compressed, so size-based input splits can leave hours of parsing to a few tasks.
    parallelism = workbooks_df.sparkSession.sparkContext.defaultParallelism
    if len(workbooks_df.inputFiles()) < parallelism:
        workbooks_df = workbooks_df.repartition(parallelism)
    return workbooks_df.mapInArrow(_parse_batches, schema)


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the `sheet_row`, `report_date` and `inventory` of rows dated in the years 1900 to 9999."""
    valid_df = parsed_df.where(
        (col("serial") >= _MIN_DATE_SERIAL) & (col("serial") < _MAX_DATE_SERIAL + 1)
    )
    report_date = date_add(lit(_EXCEL_EPOCH), col("serial").try_cast("int"))
    return (
        valid_df.withColumn("serial", report_date)
        .withColumnRenamed("serial", "report_date")
        .drop("reason")
    )


def rejected_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return the workbooks that failed to parse, each with its failure `reason`."""
    return parsed_df.where(col("reason").isNotNull()).drop(
        "sheet_row", "serial", "inventory"
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per workbook. The xlsx format limits a sheet to about a million rows."""
    for batch in batches:
        passthrough = batch.drop_columns("content")
        for index, content in enumerate(batch["content"]):
            rows = pa.RecordBatch.from_pylist(
                _parse_workbook(content.as_py()), _PARSED_SCHEMA
            )
            repeated = passthrough.take(pa.repeat(index, len(rows)))
            yield pa.record_batch(
                [*repeated.columns, *rows.columns],
                [*repeated.column_names, *_PARSED_SCHEMA.names],
            )


def _parse_workbook(content: bytes | None) -> list[dict]:
    if content is None:
        return [{"reason": "no content"}]
    try:
        return _parse_inventory_rows(content)
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt archive or sheet can raise from any layer, and one bad file must not fail the whole job.
        return [{"reason": f"unreadable: {type(error).__name__}: {error}"}]


def _parse_inventory_rows(content: bytes) -> list[dict]:
    rows = iter_first_sheet_rows(content)
    row_number, header = next(rows, (None, {}))
    header_index = (
        {text: column for column, text in sorted(header.items(), reverse=True)}
        if row_number == 1
        else {}
    )
    missing_headers = [
        name for name in (DATE_HEADER, INVENTORY_HEADER) if name not in header_index
    ]
    if missing_headers:
        return [{"reason": f"missing header: {', '.join(missing_headers)}"}]
    records = []
    for row_number, cells in rows:
        serial = cells.get(header_index[DATE_HEADER])
        inventory = cells.get(header_index[INVENTORY_HEADER])
        if isinstance(serial, float):
            inventory = inventory if isinstance(inventory, float) else None
            records.append(
                {"sheet_row": row_number, "serial": serial, "inventory": inventory}
            )
    return records
