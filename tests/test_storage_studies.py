"""Tests for battery arbitrage (checked against brute force) and the workbook-based gas storage study."""

from datetime import timedelta
from itertools import accumulate, product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from hubspread.definitions import build_definition_sql
from hubspread.jobs.storage_study import workbook_storage_study
from hubspread.plans.nodes.battery import max_arbitrage_profit, node_battery_arbitrage
from hubspread.plans.studies.facilities import facility_reports, national_reports
from hubspread.sources.schemas import SCHEMAS
from tests.builders import (
    make_arrow_table,
    at,
    make_df,
    parse_date,
    read_published_table,
    collect_sorted_rows,
    tables,
)
from tests.comparison import assert_same_rows, run_sql

WEEK = timedelta(days=7)


@pytest.mark.parametrize(("capacity", "efficiency"), [(1, 1.0), (2, 0.5), (4, 0.85)])
def test_max_arbitrage_profit_matches_brute_force(spark, capacity, efficiency):
    def brute_force_max_profit(prices: list[float]) -> float:
        return max(
            sum(
                price * {1: -1 / efficiency, 0: 0, -1: 1}[action]
                for price, action in zip(prices, schedule)
            )
            for schedule in product((-1, 0, 1), repeat=len(prices))
            if sum(schedule) == 0
            and all(
                0 <= state_of_charge <= capacity
                for state_of_charge in accumulate(schedule)
            )
        )

    rng = Random(4)
    cases = [[float(rng.randint(-60, 90)) for _ in range(i % 9)] for i in range(45)]
    cases.append([1.0] * 5 + [50.0] * 5)
    prices_df = make_df(spark, "prices array<double>", zip(cases))
    for prices, profit in prices_df.select(
        "prices", max_arbitrage_profit(col("prices"), capacity, efficiency)
    ).collect():
        assert profit == pytest.approx(brute_force_max_profit(prices))


def test_battery_charge_persists_across_gaps_and_resets_each_month(spark):
    hourly_prices = {
        "2021-06-01": 17.0,
        "2021-06-20": 50.0,
        "2021-06-30 23:00": -9.0,
        "2021-07-01": 99.0,
    }
    prices = [(1, at(time), price, at(time)) for time, price in hourly_prices.items()]
    source = tables(spark, prices=prices, price_curves=[(1, "NODE", "RTM", 15)])
    assert collect_sorted_rows(node_battery_arbitrage(spark, source)) == [
        ("NODE", "RTM", parse_date("2021-06-01"), 3, 30.0),
        ("NODE", "RTM", parse_date("2021-07-01"), 1, 0.0),
    ]


def test_facility_inventory_is_forward_filled_only_between_first_and_last_week(spark):
    friday = parse_date("2021-01-08")
    daily_reports = [
        (1, -6, 1.0),
        (1, -1, 10.0),
        (1, -1, 20.0),
        (1, 0, None),
        (1, 15, 30.0),
        (2, 1, 100.0),
        (2, 40, None),
    ]
    rows = [
        (facility, friday + timedelta(offset), inventory)
        for facility, offset, inventory in daily_reports
    ]
    assert collect_sorted_rows(
        national_reports(
            make_df(spark, "workbook_id long, report_date date, inventory double", rows)
        )
    ) == [
        (friday, 15.0, 1),
        (friday + WEEK, 115.0, 2),
        (friday + 2 * WEEK, 15.0, 1),
        (friday + 3 * WEEK, 30.0, 1),
    ]


@pytest.mark.parametrize("dataset", ["sample_tables", "odd_tables"])
def test_workbook_study_matches_storage_study_on_summed_facility_inventories(
    request, spark, tmp_path, dataset
):
    source_dir = request.getfixturevalue(dataset)
    daily_reports = (
        facility_reports(spark, source_dir)
        .dropna(subset="inventory")
        .toArrow()
        .to_pandas()
    )
    inventories_by_week = {}
    for _, reports in daily_reports.groupby("workbook_id"):
        by_day = reports.groupby("report_date")["inventory"].mean()
        by_week = {
            day + timedelta((4 - day.weekday()) % 7): inventory
            for day, inventory in by_day.items()
        }
        friday, latest_inventory = min(by_week), None
        while friday <= max(by_week):
            latest_inventory = by_week.get(friday, latest_inventory)
            inventories_by_week.setdefault(friday, []).append(latest_inventory)
            friday += WEEK
    national_inventory = make_arrow_table(
        SCHEMAS["gas_inventory"],
        [
            (friday, sum(inventories))
            for friday, inventories in inventories_by_week.items()
        ],
    )
    pq.write_table(national_inventory, tmp_path / "gas_inventory.parquet")
    for table in SCHEMAS.keys() - {"gas_inventory"}:
        (tmp_path / f"{table}.parquet").symlink_to(
            Path(source_dir) / f"{table}.parquet"
        )

    study_df = workbook_storage_study(spark, source_dir, str(tmp_path / "output"))
    assert_same_rows(
        study_df.drop("facilities"),
        run_sql(build_definition_sql("storage_vs_normal"), tmp_path),
    )
    facility_counts = dict(collect_sorted_rows(study_df, "trade_date", "facilities"))
    assert any(facility_counts.values()) and facility_counts == {
        day: len(inventories_by_week.get(day, [])) for day in facility_counts
    }
    assert all(
        reason
        for (reason,) in collect_sorted_rows(
            read_published_table(spark, tmp_path / "output", "rejected_workbooks"),
            "reason",
        )
    )
