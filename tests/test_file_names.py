"""Test that zero-byte files and glob characters in file names are handled consistently at any file count."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hubspread.sources.deliveries import Deliveries
from hubspread.sources.footers import MAX_DRIVER_FILES
from hubspread.sources.schemas import SchemaError
from hubspread.sources.tables import read_table
from tests.builders import at, collect_sorted_rows

HOUR = at("2021-06-01")


def deliver(folder: Path, names: list[str], first: int = 0) -> Path:
    """Write one price row per file, with sequential curve IDs starting at `first`."""
    (table_dir := folder / "prices.parquet").mkdir(parents=True, exist_ok=True)
    for curve_id, name in enumerate(names, first):
        row = {
            "curve_id": curve_id,
            "start_time": HOUR,
            "value": 1.0,
            "loaded_at": HOUR,
        }
        pq.write_table(pa.Table.from_pylist([row]), table_dir / f"{name}.parquet")
    return table_dir


@pytest.mark.parametrize("count", [2, 200])
def test_zero_byte_file_raises_even_after_table_passed_validation(
    spark, tmp_path, count
):
    table_dir = deliver(
        tmp_path / "the desk", [f"load {index}" for index in range(count)]
    )
    assert read_table(spark, table_dir.parent, "prices").count() == count
    (table_dir / "upload broke off.parquet").touch()
    with pytest.raises(
        SchemaError, match=r"not Parquet \(in .*/upload broke off.parquet\)"
    ):
        read_table(spark, table_dir.parent, "prices")


@pytest.mark.parametrize("count", [2, MAX_DRIVER_FILES])
def test_glob_characters_in_file_names_are_treated_literally(spark, tmp_path, count):
    deliver(tmp_path, ["load0", "load1"], first=-2)
    previous_deliveries = Deliveries(
        spark, tmp_path, "prices", str(tmp_path / "ledgers")
    )
    previous_deliveries.record()
    names = [
        *(f"new{index}" for index in range(count)),
        "load[1]",
        "load?",
        "load{0,1}",
    ]
    deliver(tmp_path, names)
    new_df = Deliveries(
        spark, tmp_path, "prices", str(tmp_path / "ledgers")
    ).read_since(previous_deliveries.digest)
    assert collect_sorted_rows(new_df, "curve_id") == [
        (curve_id,) for curve_id in range(len(names))
    ]
