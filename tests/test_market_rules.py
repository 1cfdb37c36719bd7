"""Tests for market rules and query parameters, using hand-computed expected values."""

import math
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import weekday, when

from hubspread.jobs.exports import power_curve_extract
from hubspread.plans.forwards.contracts import (
    contract_value_at_risk,
    contract_volatility,
)
from hubspread.plans.forwards.gas import gas_forward_curve
from hubspread.plans.forwards.power import forward_at_lead, term_structure
from hubspread.plans.forwards.views import (
    expiry_calendar,
    heat_rate_curves,
    power_settlements,
    quote_listing,
)
from hubspread.plans.fundamentals.benchmarks import lake_benchmark_comparison
from hubspread.plans.fundamentals.views import series_by_month_and_year
from hubspread.plans.nodes.backtest import node_walk_forward_backtest
from hubspread.plans.nodes.capture import node_capture_prices
from hubspread.plans.nodes.spreads import node_cumulative_dart
from hubspread.plans.spot.curves import price_spike_episodes
from hubspread.plans.spot.hubs import dart_spread
from hubspread.plans.studies.basis import forward_ladder
from hubspread.plans.studies.generation import spark_spread_daily
from hubspread.plans.studies.strategy import (
    Strategy,
    custom_allocation_pnl,
    forward_short_pnl,
    strategy_lead_sweep,
    strategy_mark_to_market,
)
from tests.builders import (
    NAN,
    at,
    deliver,
    make_df,
    parse_date,
    collect_sorted_rows,
    tables,
)

LOADED_AT = at("2023-01-01")


def make_power_quotes(spark, quotes: list[tuple[str, date, int, float | None]]):
    """Build the forward source tables from (contract, strip, lead days, price) tuples."""
    contract_ids = {"END": 1, "NED": 2, "XPR": 3}
    return tables(
        spark,
        forward_lookups=[
            (lookup_id, "contract", name) for name, lookup_id in contract_ids.items()
        ],
        forward_curves=[
            (i, strip, strip, None, None, contract_ids[name])
            for i, (name, strip, _, _) in enumerate(quotes)
        ],
        forward_prices=[
            (i, strip - timedelta(lead), price, LOADED_AT)
            for i, (_, strip, lead, price) in enumerate(quotes)
        ],
    )


def test_dart_covers_day_ahead_hours_within_real_time_range(spark):
    real_time = {"00:00": [10, 30], "00:15": [50], "02:00": [30]}
    day_ahead = {
        "00:00": [25],
        "00:30": [999],
        "01:00": [25],
        "02:00": [25],
        "03:00": [25],
    }
    prices = [
        (curve_id, at(f"2021-06-01 {time}"), value, LOADED_AT)
        for curve_id, values_by_time in enumerate((real_time, day_ahead))
        for time, values in values_by_time.items()
        for value in values
    ]
    source = tables(
        spark,
        prices=prices,
        price_curves=[(0, "LZ_WEST", "RTM", 15), (1, "LZ_WEST", "DAM", 60)],
    )
    spread_df = dart_spread(spark, source, hubs={"LZ_WEST": "zone"})
    assert spread_df.columns == ["start_time", "zone_rt", "zone_da", "zone_dart"]
    assert [row[1:] for row in collect_sorted_rows(spread_df)] == [
        (35, 25, -10),
        (None, 25, None),
        (30, 25, -5),
    ]


def test_forward_at_lead_uses_weekend_lead_and_excludes_holidays(spark):
    friday, saturday, sunday, holiday, next_saturday = (
        parse_date("2023-02-03") + timedelta(n) for n in (0, 1, 2, 3, 8)
    )
    source = make_power_quotes(
        spark,
        [
            ("END", friday, 7, 10.0),
            ("END", friday, 0, None),
            ("NED", saturday, 4, 20.0),
            ("NED", saturday, 7, 99.0),
            ("NED", sunday, 4, 99.0),
            ("END", sunday, 0, 99.0),
            ("END", holiday, 7, 99.0),
            ("NED", next_saturday, 4, 99.0),
        ],
    )
    assert [
        tuple(row)
        for row in forward_at_lead(
            spark, source, lead_days=7, as_of=next_saturday
        ).collect()
    ] == [
        (friday, "END", parse_date("2023-01-27"), 10.0),
        (saturday, "NED", parse_date("2023-01-31"), 20.0),
    ]
    assert collect_sorted_rows(forward_at_lead(spark, source, weekend_lead_days=7)) == [
        (saturday, "NED", parse_date("2023-01-28"), 99.0)
    ]


def test_second_window_is_relative_to_first_snapshot(spark):
    strip = parse_date("2021-06-20")
    quotes = [("NED", strip, lead, float(lead)) for lead in range(12)] + [
        ("NED", strip + timedelta(1), 4, 0.0)
    ]
    windows = {"first_window": 2, "second_window": 5, "days_ahead": 3}
    curve_df = term_structure(
        spark,
        make_power_quotes(spark, quotes),
        contract="NED",
        entry_date=parse_date("2021-06-18"),
        **windows,
    )
    assert collect_sorted_rows(curve_df, "snapshot", "settlement_price") == [
        (0, 3.0),
        (1, 5.0),
        (2, 10.0),
    ]


def test_listings_return_sorted_rows(spark, odd_tables):
    gas_df = gas_forward_curve(spark, odd_tables).select(
        "commodity", "strip", "contract", "trade_date"
    )
    assert [tuple(row) for row in gas_df.collect()] == collect_sorted_rows(gas_df)
    sort_cols = (
        "exchange",
        "product",
        "hub",
        "commodity",
        "strip",
        "contract",
        "trade_date",
    )
    listing_df = quote_listing(spark, odd_tables).select(*sort_cols)
    assert [tuple(row) for row in listing_df.collect()] == collect_sorted_rows(
        listing_df
    )
    expiries = [
        row.expiration_date or date.max
        for row in expiry_calendar(spark, odd_tables).collect()
    ]
    assert expiries == sorted(expiries) and expiries[-1] == date.max


def test_views_return_full_history_unless_traded_after_is_set(spark):
    strip = parse_date("2015-06-15")
    source = make_power_quotes(
        spark,
        [*(("END", strip, lead, 1.0) for lead in (14, 7, 0)), ("XPR", strip, 20, 9.0)],
    )
    for view, expected_count in {
        forward_ladder: 1,
        heat_rate_curves: 1,
        power_settlements: 3,
        power_curve_extract: 3,
    }.items():
        assert (
            view(spark, source).count(),
            view(spark, source, traded_after=strip).count(),
        ) == (expected_count, 0)


def test_pivot_years_are_inferred_unless_specified(spark):
    source = tables(
        spark,
        series=[
            (1, at("2015-03-01"), 1.0, LOADED_AT),
            (2, at("2024-04-01"), 2.0, LOADED_AT),
        ],
    )
    pivoted_df = series_by_month_and_year(spark, source)
    assert (pivoted_df.columns[2:], collect_sorted_rows(pivoted_df)) == (
        ["y2015", "y2024"],
        [(1, 3, 1.0, None), (2, 4, None, 2.0)],
    )
    assert collect_sorted_rows(
        series_by_month_and_year(spark, source, years=[2024])
    ) == [(2, 4, 2.0)]
    assert collect_sorted_rows(series_by_month_and_year(spark, tables(spark))) == []


def test_spike_detection_ignores_nan(spark, tmp_path):
    deliver(tmp_path, "price_curves", "all", [(1, "A", "RTM", 15), (2, "B", "RTM", 15)])
    deliver(
        tmp_path,
        "prices",
        "all",
        [(1, LOADED_AT, NAN, LOADED_AT), (2, LOADED_AT, 200.0, LOADED_AT)],
    )
    assert collect_sorted_rows(
        price_spike_episodes(spark, tmp_path), "curve_id", "peak_price"
    ) == [(2, 200.0)]


def test_volatility_skips_returns_across_long_gaps(spark):
    prices = {20: 10.0, 19: 20.0, 15: 10.0, 10: 500.0}
    source = make_power_quotes(
        spark,
        [
            ("END", parse_date("2021-06-30"), lead, price)
            for lead, price in prices.items()
        ],
    )
    assert collect_sorted_rows(contract_volatility(spark, source)) == [
        ("END", 0, 2, pytest.approx(math.log(2) * math.sqrt(504)))
    ]


def test_capture_prices_are_generation_weighted(spark):
    night = at("2021-06-01 03:00")
    noon = at("2021-06-01 12:00")
    wind_id, solar_id = 22, 106
    generation = [
        (wind_id, night, 300.0),
        (wind_id, noon, 100.0),
        (solar_id, night, 0.0),
        (solar_id, noon, 80.0),
    ]
    source = tables(
        spark,
        price_curves=[(1, "NODE", "RTM", 15)],
        prices=[(1, night, 10.0, LOADED_AT), (1, noon, 50.0, LOADED_AT)],
        series=[(*row, LOADED_AT) for row in generation],
    )
    assert collect_sorted_rows(node_capture_prices(spark, source)) == [
        ("NODE", parse_date("2021-06-30"), 2, 30, 20, 50, 2 / 3, 5 / 3)
    ]


def test_spark_spread_is_power_price_minus_fuel_cost(spark):
    days = [parse_date(f"2021-06-0{day}") for day in (1, 2, 3)]
    on_peak_df = make_df(
        spark, "day date, north_da double", zip(days, [40.0, 10.0, None])
    )
    fuel_df = make_df(
        spark,
        "trade_date date, gas_price double, hr double",
        zip(days, [4.0, 0.0, 4.0], [9.0] * 3),
    )
    spreads_df = spark_spread_daily(
        spark, {}, plant_heat_rate=8.0, on_peak=on_peak_df, fuel=fuel_df
    )
    assert collect_sorted_rows(
        spreads_df, "spark_spread", "implied_hr", "hr_premium"
    ) == [(8.0, 10.0, 1.0), (10.0, None, None)]


def test_value_at_risk_compares_each_loss_with_historical_tail_losses(spark):
    prices = [10.0, 13.0, 12.0, 14.0, 19.0, 20.0]
    quotes = [
        ("END", parse_date("2021-06-30"), 20 - day, price)
        for day, price in enumerate(prices)
    ]
    quotes += [
        ("END", parse_date("2021-07-30"), 50, 1.0),
        ("END", parse_date("2021-07-30"), 48, 900.0),
    ]
    risk_df = contract_value_at_risk(
        spark,
        make_power_quotes(spark, quotes),
        confidence_percent=50,
        history=3,
        min_history=3,
    )
    assert [row[2:] for row in collect_sorted_rows(risk_df)] == [
        (3.0, 0, None, None, None),
        (-1.0, 1, None, None, None),
        (2.0, 2, None, None, None),
        (5.0, 3, 2.0, 2.5, True),
        (1.0, 3, 2.0, 3.5, False),
    ]


def test_backtest_trades_on_point_in_time_prices_and_settles_on_all_prices(spark):
    june_1, june_3, june_4 = (at(f"2021-06-0{day} 05:00") for day in (1, 3, 4))
    prices = [
        (1, june_1, 30.0, june_1),
        (2, june_1, 20.0, june_1),
        (2, june_1, 60.0, at("2021-06-02 10:00")),
    ]
    prices += [
        (curve_id, time, 10.0 - curve_id, LOADED_AT)
        for curve_id in (1, 2)
        for time in (june_3, june_4)
    ]
    source = tables(
        spark,
        prices=prices,
        price_curves=[(1, "NODE", "DAM", 60), (2, "NODE", "RTM", 15)],
    )

    def run_backtest(**options):
        return [
            row[2:]
            for row in collect_sorted_rows(
                node_walk_forward_backtest(spark, source, **options)
            )
        ]

    assert run_backtest() == [
        (0, None, 0, 0.0, 0.0),
        (1, 10.0, -1, 1.0, 1.0),
        (1, -10.0, 1, -1.0, 0.0),
    ]
    assert run_backtest(deadline_hours=13.0, lookback_days=2)[1:] == [
        (1, -10.0, 1, -1.0, -1.0),
        (0, None, 0, 0.0, -1.0),
    ]


def test_margin_flows_track_daily_marks_and_sum_to_pnl(spark):
    delivery_date = parse_date("2021-06-10")
    source = make_power_quotes(
        spark,
        [
            ("END", delivery_date, *quote)
            for quote in ((3, 40.0), (2, None), (1, 45.0), (0, 99.0))
        ],
    )
    on_peak_df = make_df(
        spark,
        "day date, north_da double, north_dart double",
        [(delivery_date, 30.0, 1.0)],
    )
    mtm_df = strategy_mark_to_market(
        spark,
        source,
        strategy=Strategy(lead_days=3, futures_volume=-1),
        on_peak=on_peak_df,
    )
    assert [row[1:] for row in mtm_df.collect()] == [
        (1, 0, 0, 0),
        (1, 0, 0, 0),
        (1, -80, 0, -80),
        (0, 0, 160, 240),
    ]


@pytest.fixture(scope="module")
def run_strategy(spark):
    """Return a strategy query runner over five days with a day-ahead price of 30, a DART of 1 and the spreads below."""
    spreads = {
        "2021-01-04": 3.0,
        "2021-01-18": -4.0,
        "2021-01-19": 2.0,
        "2021-02-10": 7.0,
        "2021-03-01": 501.0,
    }
    quotes = [
        ("END", parse_date(day), lead, 30 + spread)
        for day, spread in spreads.items()
        for lead in (0, 14)
    ]
    on_peak_df = make_df(
        spark,
        "day date, north_da double, north_dart double",
        [(parse_date(day), 30, 1) for day in spreads],
    )
    source = make_power_quotes(spark, quotes)
    return lambda query, **options: query(
        spark, source, on_peak=on_peak_df, **options
    ).toPandas()


def test_storm_days_and_outliers_are_excluded_unless_enabled(run_strategy):
    assert list(run_strategy(forward_short_pnl).cumulative_pnl) == [6400, 1600, 6400]
    strategy = Strategy(start_date=parse_date("2021-01-19"))
    assert list(
        run_strategy(
            forward_short_pnl, strategy=replace(strategy, include_storm=True)
        ).spread
    ) == [2, 7]
    assert list(
        run_strategy(
            forward_short_pnl, strategy=replace(strategy, include_outliers=True)
        ).spread
    ) == [2, 501]


def test_leg_pnl_scales_with_signed_volume(run_strategy):
    pnl_pdf = run_strategy(
        forward_short_pnl, strategy=Strategy(futures_volume=100, dart_volume=-10)
    )
    assert (list(pnl_pdf.futures_pnl), list(pnl_pdf.dart_pnl)) == (
        [-4800, 6400, -3200],
        [160] * 3,
    )


def test_lead_sweep_reports_hit_rate_and_drawdown(run_strategy):
    assert run_strategy(strategy_lead_sweep, leads=[13, 14]).to_numpy().tolist() == [
        [14, 3, 2, 6400, -4800, 4800]
    ]


def test_allocation_uses_only_days_settled_as_of_quote_date(run_strategy):
    pnl_pdf = run_strategy(custom_allocation_pnl)
    assert list(pnl_pdf.futures_share) == [0.5, 0.5, 0.75]
    assert list(pnl_pdf.total_pnl) == [6400, -4800, 16 * (150 * 2 + 50 * 1)]


def test_allocation_accepts_custom_futures_share(run_strategy):
    mondays_only = when(weekday("delivery_date") == 0, 1).otherwise(0)
    assert list(
        run_strategy(custom_allocation_pnl, futures_share=mondays_only).total_pnl
    ) == [9600, -12800, 3200]


def test_lake_benchmark_join_is_null_safe(spark):
    day = parse_date("2021-06-01")
    noon = at("2021-06-01 12:00")
    values_by_key = {
        ("settlement", "p2nor", None, noon): ["10", "30"],
        ("settlement", "p1hou", None, noon): ["25", "25", None],
        ("settlement", "p1hou", day, noon): ["99"],
        ("settlement", None, None, noon): ["99"],
        ("wind_actual", "w4tot", day, None): ["0.1", "0.2", "-0.3"],
        ("wind_actual", "p2nor", day, None): ["4"],
        ("wind_forecast", "site", day, None): ["99"],
    }
    rows = [
        (*key, value and Decimal(value))
        for key, values in values_by_key.items()
        for value in values
    ]
    assert collect_sorted_rows(
        lake_benchmark_comparison(spark, tables(spark, lake_curves=rows))
    ) == [
        ("settlement", "p1hou", None, noon, 25.0, 20.0, 5.0, 1.25),
        ("wind_actual", "p2nor", day, None, 4.0, 0.0, 4.0, None),
    ]


def test_cumulative_dart_averages_curves_and_accumulates_across_missing_days(spark):
    prices = {
        "2021-06-01 00:00": [(1, 30.0), (3, 50.0), (2, 10.0), (2, 30.0)],
        "2021-06-01 00:15": [(2, 50.0), (2, NAN)],
        "2021-06-01 23:00": [(1, 9.0), (2, 7.0)],
        "2021-06-02 12:00": [(1, 99.0)],
        "2021-06-04 12:00": [(1, 10.0), (2, 20.0)],
    }
    rows = [
        (curve_id, at(time), value, at(time))
        for time, curve_prices in prices.items()
        for curve_id, value in curve_prices
    ]
    curves = [(1, "NODE", "DAM", 60), (2, "NODE", "RTM", 15), (3, "NODE", "DAM", 60)]
    assert collect_sorted_rows(
        node_cumulative_dart(spark, tables(spark, prices=rows, price_curves=curves))
    ) == [
        ("NODE", parse_date("2021-06-01"), 2, (40 - 35) + (9 - 7), 7.0),
        ("NODE", parse_date("2021-06-04"), 1, -10.0, -3.0),
    ]
