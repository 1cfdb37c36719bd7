from datetime import timedelta

import pytest

from hubspread.functions import market_time
from hubspread.functions.columns import lookup_label, lookup_label_or_key
from hubspread.functions.statistics import pearson
from tests.builders import at, make_df, parse_date, collect_sorted_rows


def test_hour_functions_preserve_wall_clock_time_across_dst(spark):
    times = [
        at("2021-03-14 02:30"),
        at("2021-11-07 01:59:59.999999"),
        at("1969-12-31 23:45"),
    ]
    hours = make_df(spark, "time timestamp_ntz", zip(times)).select(
        market_time.hour_start("time"),
        market_time.hour_ending("time"),
        market_time.day_of("time"),
    )
    expected = [
        (time.replace(minute=0, second=0, microsecond=0), time.hour + 1, time.date())
        for time in times
    ]
    assert collect_sorted_rows(hours) == sorted(expected)


def test_seconds_between_ignores_dst_and_fractional_seconds(spark):
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(at("2021-03-14 01:00"), at("2021-03-14 03:00:00.9"))],
    )
    assert df.select(market_time.seconds_between("a", "b")).first()[0] == 7200


def test_out_of_range_hour_endings_roll_over_to_adjacent_days(spark):
    df = make_df(
        spark,
        "day date, ending int",
        [(parse_date("2021-11-07"), ending) for ending in (0, 1, 24, 25)],
    )
    starts = collect_sorted_rows(
        df.select(market_time.start_of_hour_ending("day", "ending"))
    )
    assert [start - at("2021-11-07") for (start,) in starts] == [
        timedelta(hours=n) for n in (-1, 0, 23, 24)
    ]


def test_on_peak_is_6am_inclusive_to_10pm_exclusive(spark):
    times = [
        at(f"2023-02-04 {time_of_day}")
        for time_of_day in ("05:59", "06:00", "21:59", "22:00")
    ]
    on_peak = make_df(spark, "time timestamp_ntz", zip(times)).filter(
        market_time.is_on_peak("time")
    )
    assert collect_sorted_rows(on_peak) == [(times[1],), (times[2],)]


def test_calendar_labels(spark):
    days = make_df(
        spark, "day date", [(parse_date("2023-12-31"),), (parse_date("2024-01-01"),)]
    )
    labels = days.select(
        market_time.week_end("day"),
        market_time.month_end("day"),
        market_time.delivery_month("day", 2),
        market_time.weekday_name("day"),
        market_time.is_weekend("day"),
    )
    assert collect_sorted_rows(labels) == [
        (
            parse_date("2023-12-31"),
            parse_date("2023-12-31"),
            parse_date("2024-02-01"),
            "Sunday",
            True,
        ),
        (
            parse_date("2024-01-07"),
            parse_date("2024-01-31"),
            parse_date("2024-03-01"),
            "Monday",
            False,
        ),
    ]


def test_explode_date_range_is_inclusive_and_skips_reversed_ranges(spark):
    date_ranges = [
        (parse_date("2024-02-28"), parse_date("2024-03-01")),
        (parse_date("2020-01-02"), parse_date("2020-01-01")),
        (None, None),
    ]
    days = make_df(spark, "first date, last date", date_ranges).select(
        market_time.explode_date_range("first", "last")
    )
    assert collect_sorted_rows(days) == [
        (parse_date("2024-02-28"),),
        (parse_date("2024-02-29"),),
        (parse_date("2024-03-01"),),
    ]


def test_unmapped_lookup_falls_back_to_null_or_key(spark):
    ids = make_df(spark, "id bigint", [(1,), (2**40,), (None,)])
    labelled = ids.select(
        "id", lookup_label("id", {1: "north"}), lookup_label_or_key("id", {1: "north"})
    )
    assert collect_sorted_rows(labelled) == [
        (None, None, None),
        (1, "north", "north"),
        (2**40, None, str(2**40)),
    ]


def test_correlation_uses_complete_pairs_and_is_null_for_constant_input(spark):
    rows = [
        (1.0, 1.0, 0.3),
        (2.0, 5.0, 0.1 + 0.2),
        (3.0, 4.0, 0.3),
        (None, 9.0, 8.0),
        (7.0, None, 0.3),
    ]
    df = make_df(spark, "a double, b double, c double", rows)
    varying_corr, constant_corr = df.agg(pearson("a", "b"), pearson("a", "c")).first()
    assert varying_corr == pytest.approx(0.720577, abs=1e-6)
    assert constant_corr is None
