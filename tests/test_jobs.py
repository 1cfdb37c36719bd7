"""Test job outputs, idempotency and crash recovery."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hubspread.definitions import build_definition_sql
from hubspread.jobs.corrections import current_prices, price_corrections_upsert
from hubspread.jobs.dart_refresh import dart_incremental_refresh, monthly_dart_table
from hubspread.jobs.exports import weekly_power_gas_report
from hubspread.jobs.input_audit import input_schema_audit
from hubspread.jobs.outage_reports import ingest_outage_reports
from hubspread.jobs.price_history import price_history_publish
from hubspread.jobs.price_versions import price_version_history, prices_as_of
from hubspread.jobs.research import STUDIES, research_run
from hubspread.sources import deliveries
from hubspread.sources.schemas import SCHEMAS, SchemaError
from hubspread.sources.stored_table import StoredTable
from tests.builders import (
    NAN,
    at,
    deliver,
    corrupt_file,
    parse_date,
    read_published_table,
    collect_sorted_rows,
    tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.stops import Stop, crash_before_publishing


def list_paths(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def test_research_run_reruns_only_unfinished_studies_after_crash(
    spark, odd_tables, tmp_path
):
    with pytest.raises(Stop), crash_before_publishing("/weekly_basis/"):
        research_run(spark, odd_tables, str(tmp_path))
    committed_paths = list_paths(tmp_path / "forward_basis")
    uncommitted_paths = list_paths(tmp_path / "weekly_basis")
    assert uncommitted_paths and not (tmp_path / "seasonal_basis_sum").exists()

    assert research_run(spark, odd_tables, str(tmp_path)).count() == 21
    assert list_paths(tmp_path / "forward_basis") == committed_paths
    published_files = {
        Path(file).name
        for file in read_published_table(spark, tmp_path, "weekly_basis").inputFiles()
    }
    assert published_files.isdisjoint(file.name for file in uncommitted_paths)
    for name in (study.__name__ for study in STUDIES):
        assert_same_rows(
            read_published_table(spark, tmp_path, name),
            run_sql(build_definition_sql(name), odd_tables),
        )


def test_research_run_fails_on_missing_column_before_writing(spark, tmp_path):
    source = tables(spark)
    with pytest.raises(SchemaError, match="series lacks the columns value"):
        research_run(
            spark, source | {"series": source["series"].drop("value")}, str(tmp_path)
        )
    assert not list_paths(tmp_path)


def test_prices_are_partitioned_by_market_and_month_or_quarantined_by_first_error(
    spark, tmp_path
):
    hour = at("2021-03-14 02:00")
    off_grid = hour + timedelta(microseconds=1)
    prices = [
        (1, hour, 5.0),
        (1, hour, 5.0),
        (1, hour, NAN),
        (1, off_grid, None),
        (2, off_grid, 1.0),
        (3, hour, 1.0),
    ]
    curves = [(1, "HB_NORTH", "DAM", 60), (2, "HB_NORTH", "RTM", 0)]
    source = tables(
        spark, prices=[(*price, hour) for price in prices], price_curves=curves
    )
    for _ in range(2):
        summary = price_history_publish(spark, source, str(tmp_path))
    expected_counts = {
        "bad_curve": 1,
        "null_value": 1,
        "off_grid": 1,
        "ok": 2,
        "unknown_curve": 1,
    }
    assert dict(collect_sorted_rows(summary, "status", "row_count")) == expected_counts
    history = spark.read.parquet(
        str(tmp_path / "history/v000002/market_type=DAM/month=2021-03-01")
    )
    assert (
        collect_sorted_rows(history, "settlement_point", "start_time")
        == [("HB_NORTH", hour)] * 2
    )


DECEMBER = at("2020-12-31 23:00")
JUNE = at("2021-06-01")
LOADED_PRICES = [
    (1, DECEMBER, 10.0, DECEMBER),
    (2, DECEMBER, 20.0, DECEMBER),
    (1, DECEMBER, None, JUNE),
    (1, JUNE, 30.0, JUNE),
    (1, JUNE, 31.0, JUNE),
    (2, DECEMBER, 5.0, at("2022-01-01")),
]
LATEST_PRICES = [LOADED_PRICES[2], LOADED_PRICES[4], LOADED_PRICES[5]]


def test_upsert_resumes_from_first_unapplied_batch_after_crash(spark, tmp_path):
    source = tables(spark, prices=LOADED_PRICES)
    table = current_prices(spark, str(tmp_path))
    with pytest.raises(Stop), crash_before_publishing("0002.json"):
        price_corrections_upsert(spark, source, str(tmp_path))
    assert (list(table.progress()), collect_sorted_rows(table.read())) == (
        ["loads of 2020"],
        LOADED_PRICES[:2],
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(price_corrections_upsert(spark, source, str(tmp_path)))
            == LATEST_PRICES
        )
        assert len(list(tmp_path.rglob("*.json"))) == 3


def test_batch_reads_only_files_containing_its_load_year(spark, tmp_path, monkeypatch):
    source = tmp_path / "the input"
    null_key_row = (None, JUNE, 7.0, JUNE)
    first_year_file = deliver(source, "prices", "old", LOADED_PRICES[:1])
    deliver(source, "prices", "100% mixed", [*LOADED_PRICES[1:4], null_key_row])
    deliver(source, "prices", "später/new", [*LOADED_PRICES[3:], null_key_row])
    deliver(source, "prices", "empty", [])
    original_append = StoredTable.append

    def append_and_corrupt_first_year_file(*args, **kwargs):
        original_append(*args, **kwargs)
        corrupt_file(first_year_file)

    monkeypatch.setattr(StoredTable, "append", append_and_corrupt_first_year_file)
    assert collect_sorted_rows(
        price_corrections_upsert(spark, source, str(tmp_path / "output"))
    ) == [null_key_row, *LATEST_PRICES]


def test_upsert_handles_out_of_order_batches_and_late_rows(spark, tmp_path):
    for batch in (
        LOADED_PRICES[5:],
        LOADED_PRICES[2:4],
        LOADED_PRICES[:2],
        LOADED_PRICES[2:5],
    ):
        current_df = price_corrections_upsert(
            spark, tables(spark, prices=batch), str(tmp_path)
        )
    assert collect_sorted_rows(current_df) == LATEST_PRICES


def test_upsert_applies_different_batch_with_same_size_and_load_time(spark, tmp_path):
    for batch in (LOADED_PRICES[:1], LOADED_PRICES[1:2]):
        current_df = price_corrections_upsert(
            spark, tables(spark, prices=batch), str(tmp_path)
        )
    assert collect_sorted_rows(current_df) == LOADED_PRICES[:2]


def test_refresh_recomputes_affected_months_and_later_running_totals(spark, tmp_path):
    january = at("2022-01-05")
    march = at("2022-03-05")
    late_load_time = at("2022-08-13")
    prices = [
        (1, january, 30.0, january),
        (2, january, 20.0, january),
        (1, march, 9.0, march),
        (2, march, 8.0, march),
    ]
    prices.append((2, january, 30.0, late_load_time))

    def refresh() -> list[tuple]:
        source = tables(
            spark,
            prices=prices,
            price_curves=[(1, "NODE", "DAM", 60), (2, "NODE", "RTM", 15)],
        )
        return collect_sorted_rows(
            dart_incremental_refresh(spark, source, str(tmp_path)).drop(
                "settlement_point"
            )
        )

    with pytest.raises(Stop), crash_before_publishing("0002.json"):
        refresh()
    initial_df = monthly_dart_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(initial_df, "cumulative_dart") == [
        (None,),
        (10.0,),
        (11.0,),
    ]
    expected = [
        (parse_date("2022-01-31"), 1, 5.0, 5.0),
        (parse_date("2022-02-28"), 0, None, None),
        (parse_date("2022-03-31"), 1, 1.0, 6.0),
    ]
    assert refresh() == expected
    paths_before = list_paths(tmp_path)
    assert (refresh(), list_paths(tmp_path)) == (expected, paths_before)

    # A late row arrives with the same load time as the last batch, followed by a newer batch.
    prices.append((2, march, 0.0, late_load_time))
    assert [total for *_, total in refresh()] == [5.0, None, 10.0]
    prices.append((1, january, 40.0, late_load_time + timedelta(days=1)))
    assert [total for *_, total in refresh()] == [10.0, None, 15.0]


LATE_LOAD_TIME = at("2022-08-13")
CURVES = [(1, "NODE", "DAM", 60), (2, "NODE", "RTM", 15)]
HISTORY = [
    (1, JUNE, 30.0, JUNE),
    (2, JUNE, 20.0, JUNE),
    (2, JUNE, 30.0, LATE_LOAD_TIME),
    (3, JUNE, 50.0, JUNE),
]
CORRECTION = [(2, JUNE, 100.0, LATE_LOAD_TIME)]
INCREMENTAL_JOBS = {
    price_corrections_upsert: [HISTORY[0], CORRECTION[0], HISTORY[3]],
    dart_incremental_refresh: [("NODE", parse_date("2021-06-30"), 1, -20.0, -20.0)],
}


@pytest.mark.parametrize("named", [0, deliveries.MAX_NAMED_PARTS])
@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_incremental_job_reads_only_new_files_and_rejects_invalid_ones(
    spark, tmp_path, monkeypatch, job, named
):
    monkeypatch.setattr(deliveries, "MAX_NAMED_PARTS", named)
    source = tmp_path / "the input"
    output = tmp_path / "output"
    deliver(source, "price_curves", "all", CURVES)
    old_files = [
        deliver(source, "prices", "a", HISTORY[:2]),
        deliver(source, "prices", "z", HISTORY[2:]),
    ]
    job(spark, source, str(output))
    paths_before = list_paths(output)
    for path in old_files:
        corrupt_file(path)
    job(spark, source, str(output))
    deliver(source, "prices", "new", CORRECTION, value="price")
    with pytest.raises(SchemaError, match="prices lacks the column value"):
        job(spark, source, str(output))
    assert list_paths(output) == paths_before

    deliver(source, "prices", "new", CORRECTION)
    assert collect_sorted_rows(job(spark, source, str(output))) == INCREMENTAL_JOBS[job]


def test_single_correction_writes_one_row_and_manifest_omits_input_files(
    spark, tmp_path
):
    table_dir = tmp_path / "output/current_prices"
    for curve_id in range(100):
        deliver(tmp_path, "prices", str(curve_id), [(curve_id, JUNE, 1.0, JUNE)])
    price_corrections_upsert(spark, tmp_path, str(table_dir.parent))
    deliver(tmp_path, "prices", "new", CORRECTION)
    current_rows = collect_sorted_rows(
        price_corrections_upsert(spark, tmp_path, str(table_dir.parent))
    )
    assert len(current_rows) == 100 and current_rows[2] == CORRECTION[0]
    assert [
        pq.read_metadata(file).num_rows
        for file in sorted(table_dir.glob("data/*/*/*.parquet"))
    ] == [100, 1]
    assert all(
        manifest.stat().st_size < 500 for manifest in table_dir.glob("manifests/*.json")
    )


def test_refresh_does_not_double_count_after_crash_or_input_rewrite(spark, tmp_path):
    def refresh_mean_dart() -> float:
        return (
            dart_incremental_refresh(spark, tmp_path, str(tmp_path / "output"))
            .first()
            .mean_dart
        )

    deliver(tmp_path, "price_curves", "all", CURVES)
    deliver(tmp_path, "prices", "year=2021/all", HISTORY)
    with pytest.raises(Stop), crash_before_publishing(
        "monthly_dart_sums/manifests/0000000003"
    ):
        refresh_mean_dart()
    assert refresh_mean_dart() == 5.0
    deliver(tmp_path, "prices", "year=2021/all", HISTORY + CORRECTION)
    assert refresh_mean_dart() == -20.0
    deliver(tmp_path, "price_curves", "added", [(3, "NODE", "DAM", 60)])
    assert refresh_mean_dart() == -10.0


def test_version_history_records_only_changes_and_supports_as_of_queries(
    spark, tmp_path
):
    days = [JUNE + timedelta(days=20 * index) for index in range(6)]
    prices = [
        (1, JUNE, value, day)
        for value, day in zip([10.0, 10.0, 12.0, 10.0, None, NAN], days)
    ]
    source = tables(
        spark,
        prices=[*prices, prices[0], (1, JUNE, 11.0, days[2]), (1, JUNE, None, days[2])],
    )
    for _ in range(2):
        versions = price_version_history(spark, source, str(tmp_path))
    assert [row[2:] for row in collect_sorted_rows(versions)] == [
        (1, 10.0, days[0], days[2]),
        (2, 12.0, days[2], days[3]),
        (3, 10.0, days[3], days[4]),
        (4, None, days[4], None),
    ]
    snapshots = [
        collect_sorted_rows(prices_as_of(spark, str(tmp_path), as_of))
        for as_of in (DECEMBER, days[1], days[2], LATE_LOAD_TIME)
    ]
    assert snapshots == [[], [prices[0]], [prices[2]], [prices[4]]]


def test_schema_audit_detects_single_invalid_file_and_writes_no_output(spark, tmp_path):
    for table in SCHEMAS:
        deliver(tmp_path, table, "a", [])
    for index in range(20):
        deliver(
            tmp_path,
            "series",
            f"b{index}",
            [],
            **({"value": "mw"} if index == 11 else {}),
        )
    with pytest.raises(SchemaError, match=r"series lacks the column value \(in .*b11"):
        input_schema_audit(spark, tmp_path, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_outage_ingestion_keeps_latest_postings_and_quarantines_invalid_lines(
    spark, tmp_path
):
    def make_line(hour_ending: object, mw: object, load_time: str = "09:00:00") -> str:
        return f"2021-11-07,{hour_ending},{mw},{'1,' * 11}2021-11-06 {load_time}"

    valid_lines = [
        make_line(25, 100, "08:59:59.999999"),
        make_line(25, 3),
        make_line(25, 5),
        make_line(25, "NaN"),
        make_line(1, ""),
    ]
    # Synthetic errors: an invalid hour, a negative value, a non-numeric value, a missing hour and a truncated line.
    invalid_lines = [
        make_line(26, 1),
        make_line(25, -1, "23:00:00"),
        make_line(2, "lots"),
        make_line("", 1),
        "2021-11-07,3,1",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/report.csv").write_text(
        "\n".join(
            [",".join(SCHEMAS["outage_capacity"].names), *valid_lines, *invalid_lines]
        )
    )
    for _ in range(2):
        postings = ingest_outage_reports(spark, str(tmp_path / "in"), str(tmp_path))
    assert collect_sorted_rows(postings.drop("report_date", "loaded_at")) == [
        (1, 1, None, 4.0, 4.0),
        (25, 4, 7.0, 4.0, 4.0),
    ]
    reasons = [
        reason
        for (reason,) in collect_sorted_rows(
            read_published_table(spark, tmp_path, "quarantine"), "reason"
        )
    ]
    assert reasons == [
        "bad_hour_ending",
        "malformed",
        "malformed",
        "missing_key",
        "negative_mw",
    ]


def test_outage_ingestion_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "report.csv").write_text(
        ",".join(sorted(SCHEMAS["outage_capacity"].names)) + "\n"
    )
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        ingest_outage_reports(spark, str(tmp_path))


def test_weekly_report_publishes_gas_storage_as_second_table(
    spark, odd_tables, tmp_path
):
    weekly_power_gas_report(spark, odd_tables, str(tmp_path))
    storage = read_published_table(spark, tmp_path, "storage_in_period")
    assert_same_rows(
        storage, run_sql(build_definition_sql("storage_in_period"), odd_tables)
    )
