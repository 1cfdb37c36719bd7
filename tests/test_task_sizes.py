"""Tests that task counts scale with row counts to bound task size, and fact tables avoid unnecessary shuffles."""

import json
import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import desc, lit, month, nullif

from hubspread.definitions import build_definition_sql
from hubspread.jobs.corrections import price_corrections_upsert
from hubspread.jobs.price_versions import price_version_history
from hubspread.operators import tasks
from hubspread.operators.factors import factor_scores, principal_factors
from hubspread.operators.ordering import sort_with_salted_ties
from hubspread.plans.forwards.factors import tenor_price_changes
from hubspread.plans.forwards.views import quote_listing
from hubspread.plans.nodes.backtest import node_walk_forward_backtest
from hubspread.sources import warehouse
from hubspread.sources.tables import read_table
from hubspread.streaming.base import read_stream
from hubspread.streaming.gaps import PriceGaps
from hubspread.streaming.prices import NodeDart
from hubspread.streaming.spikes import SpikeEpisodes
from tests.builders import at, deliver, make_df, collect_sorted_rows, tables
from tests.comparison import assert_same_rows, run_sql
from tests.execution import get_final_plan, get_shuffle_keys

TIMES = [at("2021-01-01") + timedelta(hours=12 * i) for i in range(65)]
PRICES = [
    (curve_id, time, 10.0 * curve_id, time) for curve_id in (1, 2) for time in TIMES
]
CURVES = [(1, "NODE", "RTM", 15), (2, "NODE", "DAM", 60)]
NUM_TASKS = 13


@pytest.fixture
def source(cautious, monkeypatch) -> dict:
    """Return price tables, with `ROWS_PER_TASK` patched so the prices need `NUM_TASKS` tasks."""
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", len(PRICES) // NUM_TASKS)
    return tables(cautious, prices=PRICES, price_curves=CURVES)


@pytest.fixture
def written(monkeypatch) -> list[list[int]]:
    """Record the shuffle partition counts of every DataFrame written as Parquet."""
    partition_counts = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        partition_counts.append(get_shuffle_partition_counts(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return partition_counts


def get_shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each shuffle, from last to first."""
    return [
        int(count)
        for count in re.findall(
            r"- Exchange \w+partitioning\(.*, (\d+)\), ", get_final_plan(df)
        )
    ]


def test_bucket_count_bounds_rows_per_bucket_for_large_table(spark):
    row_count = 1_500_000_000
    assert row_count / warehouse._compute_bucket_count(spark, row_count) <= 2_000_000


def test_price_version_history_shuffles_once(cautious, source, written, tmp_path):
    assert price_version_history(cautious, source, str(tmp_path)).count() == len(PRICES)
    assert written == [[NUM_TASKS]]


def test_filled_slots_are_written_with_one_shuffle_per_batch(
    cautious, source, written, tmp_path
):
    job = PriceGaps(cautious, str(tmp_path), source["price_curves"])
    job.apply(source["prices"], 0)
    assert job.result().count() == len(PRICES) - len(CURVES)
    _late, filled, _gaps = written
    assert filled == [NUM_TASKS]


@pytest.fixture
def futures(cautious, odd_tables, monkeypatch) -> str:
    """Return `odd_tables`, with `ROWS_PER_TASK` patched so its settlements need `NUM_TASKS` tasks."""
    row_count = read_table(cautious, odd_tables, "forward_prices").count()
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", (row_count + 1) / NUM_TASKS)
    return odd_tables


def test_quotes_are_repartitioned_before_averaging(cautious, futures):
    changes_df = tenor_price_changes(cautious, futures)
    assert get_shuffle_partition_counts(changes_df).count(NUM_TASKS) >= 3
    assert_same_rows(
        changes_df, run_sql(build_definition_sql("tenor_price_changes"), futures)
    )


@pytest.fixture
def cells(source):
    """Return two perfectly correlated features in long format, the second equal to twice the first."""
    value_expr = "curve_id * hour(start_time) AS value"
    return source["prices"].selectExpr(
        "'all' AS key", "start_time AS time", "curve_id AS feature", value_expr
    )


def test_principal_factors_partitions_by_block_including_null_block(cells):
    block = nullif(month("time"), lit(1))
    factors_df = principal_factors(
        cells, ["key"], "time", "feature", "value", block, 3, 1e-6
    )
    assert NUM_TASKS in get_shuffle_partition_counts(factors_df)
    expected = [
        (feature, len(TIMES), pytest.approx(feature / 5**0.5)) for feature in (1, 2)
    ]
    assert (
        collect_sorted_rows(factors_df, "feature", "observations", "loading")
        == expected
    )


def test_factor_scores_avoids_shuffling_one_row_per_cell_and_factor(cautious, cells):
    schema = "key string, feature long, factor int, variance double, loading double"
    factors_df = make_df(
        cautious,
        schema,
        [("all", 1, 1, 4.0, 1.0), ("all", 2, 1, 4.0, 0.5), ("all", 2, 2, 1.0, 1.0)],
    )
    scores_df = factor_scores(cells, factors_df, ["key"], "time", "feature", "value")
    assert not any(
        "time" in keys for keys in get_shuffle_keys(get_final_plan(scores_df))
    )
    mean = sum(time.hour for time in TIMES) / len(TIMES)
    expected = [
        (time, factor, pytest.approx(2 * (time.hour - mean)))
        for time in TIMES
        for factor in (1, 2)
    ]
    assert collect_sorted_rows(scores_df, "time", "factor", "score") == expected


def test_corrections_upsert_shuffles_once_per_batch(
    cautious, source, written, tmp_path
):
    assert (
        collect_sorted_rows(price_corrections_upsert(cautious, source, str(tmp_path)))
        == PRICES
    )
    assert written[-1] == [NUM_TASKS]


def test_streaming_spreads_shuffle_once_on_write_and_once_on_read(
    cautious, source, written, tmp_path
):
    job = NodeDart(cautious, str(tmp_path), source["price_curves"])
    for batch_id in range(2):
        job.apply(source["prices"], batch_id)
    assert (written, get_shuffle_partition_counts(job.result())) == (
        [[NUM_TASKS]] * 2,
        [2 * NUM_TASKS],
    )
    assert collect_sorted_rows(job.result()) == [
        ("NODE", time, 20.0, 10.0, 10.0) for time in TIMES
    ]


def test_backtest_shuffles_prices_once(cautious, source):
    backtest_df = node_walk_forward_backtest(cautious, source)
    assert get_shuffle_partition_counts(backtest_df)[-1] == NUM_TASKS
    assert not any(
        "start_time" in keys for keys in get_shuffle_keys(get_final_plan(backtest_df))
    )
    assert backtest_df.count() == len({time.date() for time in TIMES})


def test_spike_stream_filters_non_spike_prices_before_staging(
    cautious, source, tmp_path, monkeypatch
):
    job = SpikeEpisodes(cautious, str(tmp_path / "output"), source["price_curves"])
    staged_row_counts = []
    monkeypatch.setattr(
        job, "apply", lambda batch, batch_id: staged_row_counts.append(batch.count())
    )
    input_path = deliver(tmp_path, "prices", "calm", PRICES)
    job.catch_up(read_stream(cautious, str(input_path.parent), "prices"))
    assert sum(staged_row_counts) == 1


def test_sort_scales_range_partitions_with_row_count(source):
    sorted_df = sort_with_salted_ties(source["prices"], "start_time", desc("curve_id"))
    assert get_shuffle_partition_counts(sorted_df) == [NUM_TASKS]
    assert [row[:2] for row in sorted_df.collect()] == [
        (curve_id, time) for time in TIMES for curve_id in (2, 1)
    ]


def test_quote_listing_scales_partitions_with_settlement_count(cautious, futures):
    assert get_shuffle_partition_counts(quote_listing(cautious, futures)) == [NUM_TASKS]


def test_publish_warehouse_bounds_rows_per_bucket_for_every_fact_table(
    spark, tmp_path, monkeypatch
):
    source, row_count = tables(spark), 30_000_000
    # Mock the row count to avoid writing a large dataset.
    monkeypatch.setattr(type(source["prices"]), "count", lambda _: row_count)
    warehouse.publish_warehouse(
        spark, source, str(tmp_path), ["prices", "series", "forward_prices"]
    )
    bucket_counts = [
        json.loads(layout_file.read_text())["buckets"]
        for layout_file in tmp_path.glob("*/v000001/_LAYOUT")
    ]
    assert len(bucket_counts) == 3 and row_count / min(bucket_counts) <= 2_000_000
