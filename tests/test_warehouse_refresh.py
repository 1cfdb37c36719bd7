"""Tests that incremental refresh keeps bucketed tables in sync with their source and queries shuffle-free."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hubspread.plans.spot.dynamics import curve_monthly_bars
from hubspread.sources import warehouse
from hubspread.sources.schemas import SchemaError
from hubspread.sources.warehouse import (
    open_warehouse,
    publish_warehouse,
    refresh_warehouse,
    list_unreferenced_versions,
)
from tests.builders import at, collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.execution import get_final_plan, get_shuffle_keys
from tests.stops import Stop, crash_before_publishing


class WarehouseHarness:
    """Manage a landing directory of price files and a warehouse refreshed from it."""

    def __init__(self, spark, root: Path) -> None:
        self.spark = spark
        self.landing = root / "landing"
        self.folder = str(root / "the desk's")
        (self.landing / "prices.parquet").mkdir(parents=True)

    def deliver(self, name: str, values, value_column: str = "value") -> None:
        times = [
            at(f"2021-{1 + value % 5:02d}-{1 + value // 5:02d}") for value in values
        ]
        columns = [
            [value % 3 for value in values],
            times,
            list(map(float, values)),
            times,
        ]
        table = pa.table(columns, ["curve_id", "start_time", value_column, "loaded_at"])
        pq.write_table(table, self.landing / "prices.parquet" / f"{name}.parquet")

    def refresh(self, **options) -> list[float]:
        prices_df = refresh_warehouse(
            self.spark, self.landing, self.folder, ["prices"], **options
        )["prices"]
        return [value for (value,) in collect_sorted_rows(prices_df, "value")]

    def rows_by_version(self) -> list[int]:
        version_dirs = sorted(Path(self.folder).glob("prices/v*"))
        return [
            sum(
                pq.read_metadata(file).num_rows
                for file in version_dir.glob("*.parquet")
            )
            for version_dir in version_dirs
        ]

    def unused(self) -> list[str]:
        return [
            Path(version_dir).name
            for version_dir in list_unreferenced_versions(
                self.spark, self.folder, "prices"
            )
        ]


@pytest.fixture
def desk(cautious, tmp_path) -> WarehouseHarness:
    return WarehouseHarness(cautious, tmp_path)


def test_refresh_writes_only_new_rows_and_keeps_queries_shuffle_free(cautious, desk):
    desk.deliver("first", range(100))
    desk.refresh()
    desk.deliver("second", [100, 101])
    assert desk.refresh() == desk.refresh() == list(range(102))
    assert (desk.rows_by_version(), desk.unused()) == ([100, 2], [])
    bars_df = curve_monthly_bars(
        cautious, open_warehouse(cautious, desk.folder, "another_catalog")
    )
    assert not get_shuffle_keys(get_final_plan(bars_df))
    assert_same_rows(bars_df, curve_monthly_bars(cautious, desk.landing))


def test_interrupted_refresh_and_invalid_input_leave_table_unchanged(cautious, desk):
    desk.deliver("first", [1])
    desk.refresh()
    desk.deliver("second", [2], value_column="price")
    with pytest.raises(SchemaError, match="lacks the column value"):
        desk.refresh()
    desk.deliver("second", [2])
    with pytest.raises(Stop), crash_before_publishing("_LAYOUT"):
        desk.refresh()
    assert collect_sorted_rows(
        open_warehouse(cautious, desk.folder)["prices"], "value"
    ) == [(1.0,)]
    assert (desk.refresh(), desk.unused()) == ([1, 2], ["v000002"])


def test_refresh_rebuilds_table_when_file_ledger_is_missing_or_source_file_changed(
    cautious, desk
):
    desk.deliver("first", [1])
    publish_warehouse(cautious, desk.landing, desk.folder, ["prices"])
    assert desk.refresh() == [1]
    desk.deliver("first", [2, 3])
    assert (desk.refresh(), desk.unused()) == ([2, 3], ["v000001", "v000002"])


def test_refresh_compacts_table_when_append_limit_is_exceeded(desk, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_ADDITIONS", 1)
    for batch_id in range(3):
        desk.deliver(f"load-{batch_id}", [batch_id])
        assert desk.refresh() == list(range(batch_id + 1))
    assert desk.rows_by_version() == [1, 1, 3]


def test_refresh_rebuckets_when_capacity_is_exceeded_or_bucket_key_changes(
    cautious, desk, monkeypatch
):
    monkeypatch.setattr(warehouse, "ROWS_PER_BUCKET", 1)
    row_count = 2 * cautious.sparkContext.defaultParallelism
    desk.deliver("first", [0])
    desk.refresh()
    desk.deliver("second", [1] * row_count)
    assert desk.refresh() == desk.refresh(whole_curves=True) == [0, *[1] * row_count]
    assert desk.rows_by_version() == [1, row_count + 1, row_count + 1]


def test_bucket_count_leaves_headroom_for_incremental_loads(
    cautious, desk, monkeypatch
):
    monkeypatch.setattr(warehouse, "ROWS_PER_BUCKET", 1)
    rows_per_batch = cautious.sparkContext.defaultParallelism
    for batch_id in range(3):
        desk.deliver(f"load-{batch_id}", [batch_id] * rows_per_batch)
        assert len(desk.refresh()) == (batch_id + 1) * rows_per_batch
    assert desk.rows_by_version() == [rows_per_batch] * 3
