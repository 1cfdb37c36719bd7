"""Test that Parquet footer validation prevents schema mismatches from being read as nulls, at any file count."""

from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql.functions import lit, replace

from hubspread.sources import files, footers
from hubspread.sources.deliveries import Deliveries
from hubspread.sources.schemas import SchemaError
from hubspread.sources.tables import read_table
from tests.builders import at, deliver, collect_sorted_rows

HOUR = at("2021-06-01")
NUM_FILES = 200


def deliver_prices(input_dir, index: int, **column_renames: str):
    return deliver(
        input_dir,
        "prices",
        f"year={index % 3}/part {index:03d}",
        [(index, HOUR, 1.0, HOUR)],
        **column_renames,
    )


@pytest.fixture
def market(tmp_path):
    for index in range(NUM_FILES):
        deliver_prices(tmp_path, index)
    return tmp_path


def test_detects_invalid_file_at_any_position_using_only_executors(spark, market):
    with patch.object(files, "read_tail", side_effect=AssertionError):
        for index in (0, 7, 101, 150, NUM_FILES - 1):
            assert read_table(spark, market, "prices").count() == NUM_FILES
            deliver_prices(market, index, value="price")
            with pytest.raises(
                SchemaError,
                match=rf"prices lacks the column value \(in .*part {index:03d}.parquet\)",
            ):
                read_table(spark, market, "prices")
            deliver_prices(market, index)


@pytest.mark.parametrize(
    "count", [1, footers.MAX_DRIVER_FILES, footers.MAX_DRIVER_FILES + 1]
)
def test_validation_is_cached_until_new_file_arrives(spark, tmp_path, count):
    for index in range(count):
        deliver_prices(tmp_path, index)
    read_table(spark, tmp_path, "prices")
    with patch.object(footers, "check_files") as mock_check_files, patch.object(
        footers, "check_listing"
    ) as mock_check_listing:
        read_table(spark, tmp_path, "prices")
    assert not mock_check_files.called and not mock_check_listing.called
    deliver_prices(tmp_path, count, loaded_at="seen_at")
    for _ in range(2):
        with pytest.raises(SchemaError, match="lacks the column loaded_at"):
            read_table(spark, tmp_path, "prices")


@pytest.mark.parametrize("scheme", ["file:", "known-only-to-spark:"])
def test_reports_all_errors_even_if_workers_cannot_open_filesystem(
    spark, market, scheme
):
    deliver_prices(market, 5, value="price")
    # Deliberately corrupt two files: truncate one and make the other too short to hold a footer.
    truncated_file = deliver_prices(market, 8)
    truncated_file.write_bytes(truncated_file.read_bytes()[:-3])
    deliver_prices(market, 11).write_bytes(b"x")
    listing_df = footers.list_file_metadata(spark, f"{market}/prices.parquet")
    listing_df = listing_df.withColumn(
        "path", replace("path", lit("file:"), lit(scheme))
    )
    assert [
        (path[-11:], problem)
        for path, problem in collect_sorted_rows(
            footers.file_faults(listing_df, "prices")
        )
    ] == [
        ("005.parquet", "prices lacks the column value"),
        ("008.parquet", "prices has a file that is not Parquet"),
        ("011.parquet", "prices has a file that is not Parquet"),
    ]
    with pytest.raises(SchemaError, match="005.parquet, the first of 3 faulty files"):
        footers.check_listing(listing_df, "prices")


def test_falls_back_to_full_read_only_for_files_workers_cannot_open(spark, market):
    deliver_prices(market, 5, value="price")
    deliver(market, "prices", "year=9/sound", [(1, HOUR, 1.0, HOUR)])
    deliver(
        market,
        "prices",
        "year=9/faulty [1]",
        [(1, HOUR, 1.0, HOUR)],
        loaded_at="seen_at",
    )

    def fake_resolve(directory: str):
        if directory.endswith("year=9"):
            raise TimeoutError
        return LocalFileSystem(), directory.removeprefix("file:")

    fallback_patch = patch.object(
        footers, "_relayed_faults", wraps=footers._relayed_faults
    )
    with patch.object(
        footers, "files", SimpleNamespace(resolve=fake_resolve)
    ), fallback_patch as fallback_spy:
        errors_df = footers.file_faults(
            footers.list_file_metadata(spark, f"{market}/prices.parquet"), "prices"
        )
    assert collect_sorted_rows(errors_df, "problem") == [
        ("prices lacks the column loaded_at",),
        ("prices lacks the column value",),
    ]
    assert len(fallback_spy.call_args.args[0].inputFiles()) == 2


@pytest.mark.parametrize(
    "stored",
    [
        pa.bool_(),
        pa.int16(),
        pa.uint32(),
        pa.uint64(),
        pa.large_string(),
        pa.dictionary(pa.int8(), pa.string()),
        pa.binary(3),
        pa.date32(),
        pa.timestamp("ms"),
        pa.timestamp("us", "UTC"),
        pa.decimal128(9, 2),
    ],
    ids=str,
)
def test_type_mismatch_error_uses_spark_type_name(spark, tmp_path, stored):
    path = str(tmp_path / "gas_inventory.parquet")
    pq.write_table(
        pa.schema({"Report_Date": pa.date32(), "inventory": stored}).empty_table(), path
    )
    with pytest.raises(SchemaError) as exc_info:
        read_table(spark, tmp_path, "gas_inventory")
    assert str(exc_info.value).startswith(
        f"gas_inventory.inventory is {spark.read.parquet(path).dtypes[1][1]}, not"
    )


def test_nested_field_does_not_match_top_level_column(spark, tmp_path):
    schema = pa.schema(
        {
            "report_date": pa.list_(pa.date32()),
            "note": pa.struct({"inventory": pa.float64()}),
        }
    )
    pq.write_table(schema.empty_table(), tmp_path / "gas_inventory.parquet")
    with pytest.raises(
        SchemaError,
        match="report_date is nested, not date; gas_inventory lacks the column inventory",
    ):
        read_table(spark, tmp_path, "gas_inventory")


def make_readers(spark, input_dir) -> list:
    """Return callables that read the prices table through `read_table` and through `Deliveries.read`."""
    return [
        lambda: read_table(spark, input_dir, "prices"),
        Deliveries(spark, input_dir, "prices", f"{input_dir}/ledgers").read,
    ]


@pytest.mark.parametrize("count", [4, footers.MAX_DRIVER_FILES + 1])
def test_reads_all_files_in_mixed_directory_layout(spark, tmp_path, count):
    subdirs = ["", "2021/06/", "year=2021/", "year=2021/late/"]
    for curve_id in range(count):
        deliver(
            tmp_path,
            "prices",
            f"{subdirs[curve_id % 4]}{curve_id}",
            [(curve_id, HOUR, 1.0, HOUR)],
        )
    for read in make_readers(spark, tmp_path):
        assert collect_sorted_rows(read(), "curve_id") == [
            (curve_id,) for curve_id in range(count)
        ]


@pytest.mark.parametrize("count", [2, footers.MAX_DRIVER_FILES + 1])
def test_partition_discovery_requires_all_files_in_partition_directories(
    spark, tmp_path, count
):
    for curve_id in range(count):
        deliver(
            tmp_path,
            "prices",
            f"curve_id={curve_id}/part",
            [(-1, HOUR, 1.0, HOUR)],
            curve_id="other",
        )
    for read in make_readers(spark, tmp_path):
        assert collect_sorted_rows(read(), "curve_id") == [
            (curve_id,) for curve_id in range(count)
        ]
    deliver(tmp_path, "prices", "loose", [(99, HOUR, 1.0, HOUR)])
    for read in make_readers(spark, tmp_path):
        with pytest.raises(
            SchemaError, match="different partition folders, such as .*loose.parquet"
        ):
            read()


def test_partition_discovery_ignores_directories_above_table_root(spark, tmp_path):
    deliver_prices(tmp_path / "value=final", 1, value="price")
    with pytest.raises(SchemaError, match="lacks the column value"):
        read_table(spark, tmp_path / "value=final", "prices")
