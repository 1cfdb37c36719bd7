"""Tests comparing time-series operators with pandas and plain Python on generated data with gaps, nulls and duplicates."""

from datetime import timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hubspread.operators.correlation import correlation_matrix
from hubspread.operators.episodes import find_episodes
from hubspread.operators.hourly import fill_missing_hours, hourly_mean
from hubspread.operators.resample import DAY, MONTH, WEEK, resample_mean, resample_sum
from hubspread.operators.windows import (
    backfill,
    lead_value,
    running_total,
    seasonal_normal,
    with_trailing_stats,
)
from tests.builders import at, make_df, parse_date, collect_sorted_rows

SCHEMA = "key int, time timestamp_ntz, value double"
SEEDS = st.integers(0, 2**32)


def make_readings(seed: int, repeats: bool) -> list[tuple]:
    """Generate three series starting just before a month end, with time steps ranging from zero to 45 days."""
    rng = np.random.default_rng(seed)
    step_seconds = [
        0.5,
        420,
        *[900] * 12,
        3600,
        86_400,
        86_400 * 45,
        *[0] * 4 * repeats,
    ]
    rows = []
    for key, length in enumerate((1, 25, 200)):
        times = at("2021-02-28 22:00") + np.cumsum(
            [timedelta(seconds=s) for s in rng.choice(step_seconds, length)]
        )
        for time in times:
            floored_time = time.replace(
                minute=time.minute // 15 * 15, second=0, microsecond=0
            )
            value = None if rng.random() < 0.05 else float(rng.integers(-50, 50))
            rows.append(
                (key, floored_time if repeats and rng.random() < 0.8 else time, value)
            )
    return rows


def as_pandas(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["key", "time", "value"])


def assert_matches(result_df, expected: pd.DataFrame) -> None:
    actual = pd.DataFrame(
        collect_sorted_rows(result_df), columns=expected.columns
    ).astype(expected.dtypes)
    pd.testing.assert_frame_equal(actual, expected.reset_index(drop=True))


@given(SEEDS)
def test_hourly_mean_averages_per_timestamp_first_and_missing_hours_are_filled(
    spark, seed
):
    rows = make_readings(seed, repeats=True)
    timestamp_means = (
        as_pandas(rows).dropna().groupby(["key", "time"], as_index=False).mean()
    )
    expected = (
        timestamp_means.set_index("time")
        .groupby("key")["value"]
        .resample("h")
        .agg(["mean", "count"])
    )
    hourly_df = fill_missing_hours(
        hourly_mean(make_df(spark, SCHEMA, rows), ["key"], "time", "value"), ["key"]
    )
    assert_matches(hourly_df.fillna({"time_count": 0}), expected.reset_index())


@pytest.mark.parametrize(
    ("grain", "rule"),
    [(DAY, "D"), (WEEK, "W"), (MONTH, "ME")],
    ids=["day", "week", "month"],
)
@given(seed=SEEDS)
def test_resampling_labels_and_fills_periods_like_pandas(spark, grain, rule, seed):
    rows = make_readings(seed, repeats=True)
    readings_df = make_df(spark, SCHEMA, [*rows, (0, None, 1.0)])
    resampler = as_pandas(rows).set_index("time").groupby("key")["value"].resample(rule)
    assert_matches(
        resample_mean(readings_df, "time", grain, ["value"], ["key"]),
        resampler.mean().reset_index(),
    )
    assert_matches(
        resample_sum(readings_df, "time", grain, ["value"], ["key"]),
        resampler.sum().reset_index(),
    )


@pytest.mark.parametrize("size", [1, 3, 15])
@given(seed=SEEDS)
def test_trailing_stats_match_pandas_across_sparse_and_missing_months(
    spark, size, seed
):
    rows = make_readings(seed, repeats=False)
    expected = as_pandas(rows)
    values = expected.groupby("key")["value"]
    expected = expected.assign(
        mean=values.rolling(size).mean().droplevel(0), total=values.cumsum()
    )
    assert_matches(
        with_trailing_stats(
            make_df(spark, SCHEMA, rows), ["key"], "time", "value", size
        ),
        expected,
    )


@given(SEEDS)
def test_window_functions_are_partitioned_by_series(spark, seed):
    rows = make_readings(seed, repeats=False)
    expected = as_pandas(rows)
    values = expected.groupby("key")["value"]
    result_df = make_df(spark, SCHEMA, rows).select(
        "*",
        lead_value("value", 14, "time", ["key"]),
        backfill("value", "time", ["key"]),
        running_total("value", "time", ["key"]),
    )
    assert_matches(
        result_df,
        expected.assign(
            ahead=values.shift(-14), filled=values.bfill(), total=values.cumsum()
        ),
    )


@given(SEEDS)
def test_find_episodes_matches_sequential_scan(spark, seed):
    rows = [row for row in make_readings(seed, repeats=False) if row[2] is not None]
    # Add an episode that spans a full month and extends into both adjacent months.
    rows += [
        (9, at("2021-01-31 23:00") + step * timedelta(minutes=15), 1.0)
        for step in range(2700)
    ]
    expected = []
    for key, events in groupby(rows, lambda row: row[0]):
        episodes: list[list[tuple]] = []
        for _, time, value in events:
            if not episodes or time - episodes[-1][-1][0] > timedelta(minutes=15):
                episodes.append([])
            episodes[-1].append((time, value))
        for times, values in (zip(*episode) for episode in episodes):
            expected.append(
                (key, times[0], times[-1], len(values), max(values), sum(values))
            )
    episodes_df = find_episodes(
        make_df(spark, SCHEMA, rows), ["key"], "time", "value", timedelta(minutes=15)
    )
    assert collect_sorted_rows(episodes_df) == expected


def test_seasonal_normal_does_not_substitute_earlier_year_for_missing_year(spark):
    mean_by_year = {
        2010: 10.0,
        2011: 20.0,
        2012: 30.0,
        2013: 40.0,
        2014: 50.0,
        2016: 70.0,
    }
    monthly_df = make_df(
        spark,
        "month date, value double",
        [(parse_date(f"{year}-01-31"), mean) for year, mean in mean_by_year.items()],
    )
    normals = collect_sorted_rows(
        monthly_df.select("month", seasonal_normal("value", "month", 5))
    )
    assert [normal for _, normal in normals] == [None, None, None, None, 30.0, None]


@given(SEEDS)
def test_correlation_matrix_matches_pandas(spark, seed):
    rng = np.random.default_rng(seed)
    input_pdf = pd.DataFrame(rng.normal(size=(30, 3)), columns=list("abc")).mask(
        rng.random((30, 3)) < 0.3
    )
    input_pdf = input_pdf.assign(constant=2.0, empty=np.nan)
    rows = input_pdf.astype(object).where(input_pdf.notna(), None).to_numpy()
    matrix_df = correlation_matrix(
        make_df(spark, " double, ".join(input_pdf) + " double", rows), list(input_pdf)
    )
    assert_matches(matrix_df, input_pdf.corr().stack(future_stack=True).reset_index())
