"""Tests for the physical plan properties that let queries scale to much larger inputs."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from hubspread import catalog
from hubspread.definitions import build_definition_sql
from hubspread.operators import joins
from hubspread.sources.sinks import write_table
from hubspread.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.execution import get_final_plan

QUERIES = catalog.queries()

# ReadSchema prefixes that identify each fact table in a plan.
FACT_COLUMNS = {
    "prices": "curve_id:bigint,start_time",
    "series": "series_id:bigint,start_time",
    "forward_prices": "curve_id:bigint,trade_date",
}


@pytest.mark.parametrize(
    ("name", "facts"),
    [
        ("real_time_prices", ["prices"]),
        ("dart_spread", ["prices"]),
        ("curve_hourly_resample", ["prices"]),
        ("node_dart_daily", ["prices"]),
        ("load_forecast_error", ["series"]),
        ("series_calendar_resample", ["series"]),
        ("series_rolling_mean", ["series"]),
        ("renewables_monthly", ["series"]),
        ("gas_heat_rate", ["forward_prices"]),
        ("forward_month_end_marks", ["forward_prices"]),
        ("strategy_lead_sweep", ["prices", "forward_prices"]),
        ("weekly_basis", ["prices", "forward_prices"]),
        ("weekly_fuel_lead", ["prices", "series"]),
    ],
)
def test_fact_tables_are_scanned_once_without_python_udfs_or_nested_loop_joins(
    cautious, odd_tables, name, facts
):
    plan = get_final_plan(QUERIES[name](cautious, odd_tables))
    assert [
        plan.count(f"ReadSchema: struct<{FACT_COLUMNS[table]}") for table in facts
    ] == [1] * len(facts)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("load_actuals", "In(series_id, [110,"),
        ("day_ahead_prices", "In(curve_id, ["),
        ("hub_prices", "In(curve_id, ["),
        ("negative_prices", "LessThan(value,0.0)"),
        ("price_spike_episodes", "GreaterThanOrEqual(value,200.0)"),
        ("wind_actuals", "EqualTo(feed,wind_actual), In(curve_key"),
        ("gas_nearby_months", "GreaterThan(trade_date,2019-01-01)"),
        ("term_structure", "In(trade_date, [2023-01-24,2023-02-03,2023-02-07])"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    cautious, odd_tables, name, pushed
):
    plan = get_final_plan(QUERIES[name](cautious, odd_tables))
    assert pushed in plan
    assert "loaded_at" not in plan


def test_rolling_mean_reuses_monthly_shuffle(cautious, odd_tables):
    plan = get_final_plan(QUERIES["series_rolling_mean"](cautious, odd_tables))
    assert re.search(
        r"ReusedExchange .*reading.*hashpartitioning\(series_id#\w+, _month", plan
    )


def test_daily_dart_shuffles_prices_only_twice(cautious, odd_tables):
    plan = get_final_plan(QUERIES["node_dart_daily"](cautious, odd_tables))
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(.*(hour_start|day)#", plan)) == 2
    )


def test_quote_decoding_scans_lookups_once_without_shuffle(cautious, odd_tables):
    plan = get_final_plan(QUERIES["forward_quotes_decoded"](cautious, odd_tables))
    assert plan.count("ReadSchema: struct<lookup_id") == 1
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("name", ["node_dart_daily", "forward_basis"])
def test_dimensions_over_broadcast_limits_use_shuffle_join_with_same_result(
    cautious, odd_tables, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    result_df = QUERIES[name](cautious, odd_tables)
    assert "Broadcast" not in get_final_plan(result_df)
    assert_same_rows(result_df, run_sql(build_definition_sql(name), odd_tables))


def test_filtered_large_table_is_broadcast_only_within_row_limit(
    cautious, odd_tables, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)
    curves_df, quotes_df = (
        read_table(cautious, odd_tables, table)
        for table in ("forward_curves", "forward_prices")
    )
    for max_id, expect_broadcast in ((5, True), (6, False)):
        joined_df = quotes_df.join(
            joins.broadcast_if_few_rows(curves_df.where(f"curve_id <= {max_id}")),
            "curve_id",
        )
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == expect_broadcast


def test_small_file_over_row_limit_is_not_broadcast(cautious, tmp_path):
    ids = pa.table({"id": np.arange(2 * joins.MAX_BROADCAST_ROWS)})
    pq.write_table(
        ids,
        tmp_path / "ids.parquet",
        use_dictionary=False,
        column_encoding="DELTA_BINARY_PACKED",
    )
    assert (tmp_path / "ids.parquet").stat().st_size < joins.MAX_BROADCAST_ROWS / 10
    ids_df = cautious.read.parquet(str(tmp_path / "ids.parquet"))
    assert joins.broadcast_if_few_rows(ids_df) is ids_df


@pytest.fixture(scope="module")
def cramped(spark) -> SparkSession:
    """Return a session with auto-broadcast disabled and the AQE partition size and skew threshold set to 20 KB."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    return session


def make_skewed_settlements(spark: SparkSession) -> DataFrame:
    return spark.range(80_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id % 500, 1) AS curve_id",
        "DATE '2021-06-01' AS trade_date",
        "rand(1) AS settlement_price",
        "TIMESTAMP_NTZ '2021-06-02' AS loaded_at",
    )


def test_skew_join_is_used_when_curves_exceed_broadcast_limits(
    cramped, odd_tables, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    source = {
        name: read_table(cramped, odd_tables, name)
        for name in ("forward_curves", "forward_lookups")
    }
    result_df = QUERIES["trading_days"](
        cramped, source | {"forward_prices": make_skewed_settlements(cramped)}
    )
    assert "Join(skew=true) [curve_id" in get_final_plan(result_df)


def test_skewed_partition_is_written_by_multiple_tasks(cramped, tmp_path):
    write_table(
        make_skewed_settlements(cramped), str(tmp_path), "quotes", ["trade_date"]
    )
    assert (
        len(list(tmp_path.glob("quotes/v000001/trade_date=2021-06-01/*.parquet"))) > 3
    )
