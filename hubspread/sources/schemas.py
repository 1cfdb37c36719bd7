"""Input table schemas and helpers for casting incoming data to them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hubspread.functions.columns import nan_to_null
from hubspread.market import OUTAGE_CATEGORIES, OUTAGE_ZONES

# Lookup dimensions of a futures curve; each has a `<kind>_id` column and a `kind` value in the lookup table.
CURVE_NAME_COLUMNS = (
    "hub",
    "commodity",
    "contract",
    "contract_type",
    "exchange",
    "product",
)
OUTAGE_COLUMNS = tuple(
    f"{category}_mw_{zone}" for category in OUTAGE_CATEGORIES for zone in OUTAGE_ZONES
)

_ID = LongType()
_INT = IntegerType()
_NUMBER = DoubleType()
_TEXT = StringType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "prices": _table(curve_id=_ID, start_time=_TIME, value=_NUMBER, loaded_at=_TIME),
    "price_curves": _table(
        curve_id=_ID, settlement_point=_TEXT, market_type=_TEXT, interval_minutes=_INT
    ),
    "series": _table(series_id=_ID, start_time=_TIME, value=_NUMBER, loaded_at=_TIME),
    "series_curves": _table(series_id=_ID, series_type=_TEXT),
    "forward_prices": _table(
        curve_id=_ID, trade_date=_DATE, settlement_price=_NUMBER, loaded_at=_TIME
    ),
    "forward_curves": _table(
        curve_id=_ID,
        strip=_DATE,
        expiration_date=_DATE,
        **{f"{kind}_id": _ID for kind in CURVE_NAME_COLUMNS},
    ),
    "forward_lookups": _table(lookup_id=_ID, kind=_TEXT, name=_TEXT),
    "contract_imports": _table(commodity=_TEXT, contract=_TEXT, exchange=_TEXT),
    "lake_curves": _table(
        feed=_TEXT,
        curve_key=_TEXT,
        reference_date=_DATE,
        target_time=_TIME,
        value=DecimalType(36, 10),
    ),
    "outage_capacity": _table(
        report_date=_DATE,
        hour_ending=_INT,
        **dict.fromkeys(OUTAGE_COLUMNS, _NUMBER),
        loaded_at=_TIME,
    ),
    "gas_inventory": _table(report_date=_DATE, inventory=_NUMBER),
    "inventory_workbooks": _table(
        workbook_id=_ID, file_name=_TEXT, content=BinaryType()
    ),
}


class SchemaError(ValueError):
    """Raised when an input is missing a declared column or stores it with the wrong type."""


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Feeds send both, and NaN would propagate through means and sums."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return (
        df.withColumns({name: nan_to_null(name) for name in double_columns})
        if double_columns
        else df
    )


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, leaving other columns unchanged."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: col(f"`{name}`").cast("double") for name in decimal_columns}
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of `table` from any DataFrame, replacing NaN with null."""
    schema = SCHEMAS[table]
    missing_columns = [name for name in schema.names if name not in df.columns]
    if missing_columns:
        raise SchemaError(f"{table} lacks the columns {', '.join(missing_columns)}")
    return nans_to_null(
        df.select(*[col(field.name).cast(field.dataType) for field in schema])
    )
