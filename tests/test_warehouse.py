"""Tests that bucketed tables in the session catalog return the same rows as file sources while avoiding shuffles."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hubspread import catalog
from hubspread.cli import main
from hubspread.definitions import build_definition_sql
from hubspread.sources.tables import read_table
from hubspread.sources.warehouse import Warehouse, open_warehouse, publish_warehouse
from tests.builders import at, read_published_table, collect_sorted_rows, tables
from tests.comparison import assert_same_rows, run_sql
from tests.execution import get_final_plan, get_shuffle_keys
from tests.stops import Stop, crash_before_publishing

QUERIES = catalog.queries()
HOUR = at("2021-06-01")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("tables") / "the desk's")


@pytest.fixture(scope="module")
def warehouse(cautious, odd_tables, folder) -> Warehouse:
    return publish_warehouse(
        cautious, odd_tables, folder, ["prices", "price_curves", "series"]
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("curve_monthly_bars", []),
        # Each carry-over of state shuffles only one row per curve and month: by curve, then back by curve and month.
        ("price_ewm_volatility", [("curve_id",)] * 2 + [("curve_id", "month")] * 2),
        ("series_ewm_mean", [("series_id",), ("series_id", "month")]),
    ],
)
def test_per_curve_queries_do_not_shuffle_fact_tables(
    cautious, warehouse, odd_tables, name, shuffles
):
    result_df = QUERIES[name](cautious, warehouse)
    plan = get_final_plan(result_df)
    assert "Bucketed: true" in plan and "Bucketed: false" not in plan
    assert get_shuffle_keys(plan) == shuffles
    assert_same_rows(result_df, run_sql(build_definition_sql(name), odd_tables))


def test_other_queries_accept_warehouse_source(cautious, warehouse, odd_tables):
    assert list(warehouse) == ["prices", "price_curves", "series"]
    assert_same_rows(
        QUERIES["dart_spread"](cautious, warehouse),
        run_sql(build_definition_sql("dart_spread"), odd_tables),
    )
    with pytest.raises(KeyError, match="no table gas_inventory"):
        read_table(cautious, warehouse, "gas_inventory")


def test_bucket_files_are_sorted_and_one_curve_spans_most_files(warehouse, folder):
    file_contents = [
        pq.read_table(file).to_pydict()
        for file in Path(folder).glob("prices/v000001/*.parquet")
    ]
    sort_keys_by_file = [
        list(zip(columns["curve_id"], columns["start_time"]))
        for columns in file_contents
    ]
    assert all(sort_keys == sorted(sort_keys) for sort_keys in sort_keys_by_file)
    assert (
        sum(1 in columns["curve_id"] for columns in file_contents)
        > len(file_contents) / 2
    )


def test_open_warehouse_registers_bucketing_in_fresh_catalog(
    cautious, warehouse, folder, tmp_path
):
    expected_df = QUERIES["curve_monthly_bars"](cautious, warehouse)
    result_df = QUERIES["curve_monthly_bars"](
        cautious, open_warehouse(cautious, folder, "elsewhere")
    )
    assert not get_shuffle_keys(get_final_plan(result_df))
    assert_same_rows(result_df, expected_df)
    main(
        [
            "query",
            "curve_monthly_bars",
            folder,
            "--warehouse",
            "--output",
            str(tmp_path),
        ]
    )
    assert_same_rows(
        read_published_table(cautious, tmp_path, "curve_monthly_bars"), expected_df
    )


def test_bucketing_by_curve_colocates_curves_and_settlements(
    cautious, odd_tables, tmp_path
):
    table_names = ["forward_prices", "forward_curves"]
    bucketed_tables = publish_warehouse(
        cautious, odd_tables, str(tmp_path), table_names, whole_curves=True
    )
    assert not get_shuffle_keys(
        get_final_plan(
            bucketed_tables["forward_prices"].join(
                bucketed_tables["forward_curves"], "curve_id"
            )
        )
    )
    result_df = QUERIES["forward_price_lead"](cautious, bucketed_tables)
    assert not get_shuffle_keys(get_final_plan(result_df))
    assert_same_rows(
        result_df, run_sql(build_definition_sql("forward_price_lead"), odd_tables)
    )


def test_republish_replaces_table_atomically_without_deleting_files(spark, tmp_path):
    def publish(value: float) -> Warehouse:
        return publish_warehouse(
            spark,
            tables(spark, prices=[(1, HOUR, value, HOUR)]),
            str(tmp_path),
            ["prices"],
        )

    first_version_df = publish(1.0)["prices"]
    with pytest.raises(Stop), crash_before_publishing("_FINISHED"):
        publish(2.0)
    assert collect_sorted_rows(
        open_warehouse(spark, str(tmp_path))["prices"], "value"
    ) == [(1.0,)]
    assert (
        collect_sorted_rows(publish(3.0)["prices"], "value"),
        collect_sorted_rows(first_version_df, "value"),
    ) == ([(3.0,)], [(1.0,)])


def test_warehouse_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="plain name"):
        Warehouse(spark, "a; b")
