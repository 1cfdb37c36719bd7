"""Helpers for comparing Spark results with SQL definitions run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hubspread.sources.schemas import SCHEMAS


def run_sql(statement: str, source_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            # Parquet statistics exclude NaN, so by default DuckDB assumes the data contains none.
            connection.sql(
                f"FROM read_parquet('{source_dir}/{table}.parquet', can_have_nan = true)"
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows in any order, with a float tolerance for summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sorted(actual), _sorted(expected)
    for name in actual.schema.names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-7, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def _sorted(table: pa.Table) -> pa.Table:
    exact_columns = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    rounded_columns = {
        name: pc.round(table[name], 6)
        for name in table.schema.names
        if name not in exact_columns
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
        )
    )
