import shutil

import pyarrow.parquet as pq
import pytest

from hubspread.cli import main
from hubspread.plans.studies.strategy import Strategy, forward_short_pnl
from hubspread.sources.schemas import SCHEMAS
from tests.builders import (
    make_arrow_table,
    at,
    parse_date,
    read_published_table,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows


def test_query_accepts_strategy_parameters_as_options(spark, odd_tables, tmp_path):
    options = "--start-date 2020-01-01 --lead-days 7 --futures-volume 50 --dart-volume -25 --include-storm"
    main(
        [
            "query",
            "forward_short_pnl",
            odd_tables,
            "--output",
            str(tmp_path),
            *options.split(),
        ]
    )
    strategy = Strategy(
        parse_date("2020-01-01"),
        lead_days=7,
        futures_volume=50,
        dart_volume=-25,
        include_storm=True,
    )
    published_df = read_published_table(spark, tmp_path, "forward_short_pnl")
    assert_same_rows(
        published_df, forward_short_pnl(spark, odd_tables, strategy=strategy)
    )


def test_query_without_output_path_prints_rows(spark, odd_tables, capsys):
    main(["query", "wind_actuals", odd_tables, "--show", "2"])
    assert "only showing top 2 rows" in capsys.readouterr().out


def test_query_accepts_optional_date_parameter(spark, odd_tables, tmp_path):
    main(
        [
            "query",
            "power_settlements",
            odd_tables,
            "--output",
            str(tmp_path),
            "--traded-after",
            "2021-01-01",
        ]
    )
    assert collect_sorted_rows(
        read_published_table(spark, tmp_path, "power_settlements"), "trade_date"
    )[0] > (parse_date("2021-01-01"),)


def test_job_writes_output_tables(spark, odd_tables, tmp_path):
    main(["job", "inventory_workbook_ingest", odd_tables, "--output", str(tmp_path)])
    assert sorted(table.name for table in tmp_path.glob("[!_]*")) == [
        "inventory",
        "rejected_workbooks",
    ]


def test_stream_processes_available_data_and_stops(spark, odd_tables, tmp_path):
    (tmp_path / "landing").mkdir()
    hour = at("2021-06-09 12:00")
    prices = make_arrow_table(
        SCHEMAS["prices"], [(1, hour, 30.0, hour), (2, hour, 20.0, hour)]
    )
    pq.write_table(prices, tmp_path / "landing/prices.parquet")
    options = [
        "--source",
        odd_tables,
        "--output",
        str(tmp_path),
        "--grain",
        "day",
        "--snapshot",
        "point_spreads",
    ]
    main(["stream", "node_dart", str(tmp_path / "landing"), *options])
    assert [
        partition_dir.name
        for partition_dir in tmp_path.glob("price_sums/data/*/part=*")
    ] == ["part=2021-06-09"]
    assert collect_sorted_rows(
        read_published_table(spark, tmp_path, "point_spreads")
    ) == [("HB_NORTH", hour, 30.0, 20.0, 10.0)]


def test_schema_mismatch_exits_with_clear_error(spark, odd_tables, tmp_path):
    shutil.copy(f"{odd_tables}/prices.parquet", tmp_path / "series.parquet")
    with pytest.raises(SystemExit, match="series lacks the column series_id"):
        main(["query", "load_actuals", str(tmp_path)])
