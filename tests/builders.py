"""Helpers for building small test inputs."""

import io
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubspread.market import BENCHMARK_GAS
from hubspread.sources.schemas import SCHEMAS
from hubspread.sources.sinks import current_version_dir

NAN = float("nan")
at = datetime.fromisoformat
parse_date = date.fromisoformat

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def tables(spark: SparkSession, **rows: Iterable[Sequence]) -> dict[str, DataFrame]:
    """Build the source tables from the given rows, leaving unspecified tables empty."""
    return {
        name: make_df(spark, schema, rows.get(name, []))
        for name, schema in SCHEMAS.items()
    }


def make_gas_quotes(prices: Mapping[date, float]) -> dict[str, list[tuple]]:
    """Build futures table rows that quote the three nearby months of benchmark gas at one price per day."""
    curves, quotes = [], []
    for day, price in prices.items():
        for month in range(12 * day.year + day.month, 12 * day.year + day.month + 3):
            curves.append(
                (
                    len(curves),
                    date(month // 12, month % 12 + 1, 1),
                    None,
                    1,
                    None,
                    None,
                    None,
                    None,
                    2,
                )
            )
            quotes.append((curves[-1][0], day, price, at(str(day))))
    lookups = [
        (1, "hub", BENCHMARK_GAS["hub"]),
        (2, "product", BENCHMARK_GAS["product"]),
    ]
    return {
        "forward_lookups": lookups,
        "forward_curves": curves,
        "forward_prices": quotes,
    }


def deliver(
    folder: Path, table: str, name: str, rows: Iterable[Sequence], **column_renames: str
) -> Path:
    """Add a Parquet file to a source table, optionally renaming columns to simulate a schema mismatch."""
    path = folder / f"{table}.parquet" / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table], rows).rename_columns(column_renames), path
    )
    return path


def read_published_table(spark: SparkSession, output_dir: Path, name: str) -> DataFrame:
    """Read the current version of a stored table as an external reader would."""
    return spark.read.parquet(current_version_dir(spark, str(output_dir), name))


def corrupt_file(path: Path) -> None:
    """Zero out a test file, preserving its size and timestamps so that only reading it reveals the corruption."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def serial(day: date) -> int:
    return (day - date(1899, 12, 30)).days


def make_workbook(rows: Sequence[Sequence], inline_strings: bool = False) -> bytes:
    """Build an xlsx file with `rows` in its first sheet, omitting cells that are None."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if inline_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheet_rows = ""
    for row_num, row in enumerate(rows, start=1):
        cells = "".join(
            render_cell(f"{chr(ord('A') + column)}{row_num}", value)
            for column, value in enumerate(row)
        )
        sheet_rows += f'<row r="{row_num}">{cells}</row>' if cells else ""
    return make_workbook_from_xml(sheet_rows, "".join(shared_strings))


def make_workbook_from_xml(sheet_rows: str, shared_strings: str = "") -> bytes:
    """Build an xlsx file whose first sheet is stored as sheet2.xml, after a draft that readers must ignore."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Reported" sheetId="2" r:id="b"/><sheet name="Draft" sheetId="1" r:id="a"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheet_rows}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
