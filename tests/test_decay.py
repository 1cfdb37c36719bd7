"""Tests for exponentially weighted means, using pandas as the reference."""

import re
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from hubspread.functions.market_time import month_start
from hubspread.operators.decay import (
    span_to_half_life,
    with_decayed_sums,
    with_ewm_regression,
    with_ewm_means,
)
from hubspread.operators.windows import average_duplicates, with_previous
from hubspread.plans.spot.dynamics import price_ewm_volatility
from tests.builders import NAN, at, make_df, collect_sorted_rows, tables
from tests.execution import get_final_plan, get_shuffle_keys

START = at("2021-02-28 02:30")
WEEK = timedelta(days=7)


def series(spark, rows) -> DataFrame:
    return make_df(spark, "key int, time timestamp_ntz, value double", rows).withColumn(
        "month", month_start("time")
    )


@pytest.fixture(scope="module")
def irregular(spark) -> DataFrame:
    """Build two time series with gaps from a microsecond to years, and nulls shortly after non-null values."""
    rng, rows = Random(3), []
    for key in (1, 2):
        time = at("1969-06-01")
        rows.append((key, time, None))
        for _ in range(700):
            time += timedelta(
                hours=rng.choices([0.01, 1, 20, 900, 40_000], [30, 300, 20, 2, 1])[0]
            )
            rows.append((key, time, rng.choice([rng.uniform(-50, 50), 9000.0])))
            if rng.random() < 0.1:
                rows.append((key, time + timedelta(microseconds=1), None))
    return series(spark, rows)


@pytest.mark.parametrize(
    "half_life",
    [
        timedelta(minutes=10),
        WEEK,
        timedelta(days=90_000),
        0.3,
        span_to_half_life(15),
        1e9,
    ],
    ids=str,
)
def test_ewm_means_match_pandas(irregular, half_life):
    result = with_ewm_means(
        irregular, ["key"], "month", "time", {"mean": "value"}, half_life
    )
    assert result.count() == irregular.count()
    for _, group in result.toArrow().to_pandas().sort_values("time").groupby("key"):
        ewm_kwargs = (
            {"times": group["time"]} if isinstance(half_life, timedelta) else {}
        )
        np.testing.assert_allclose(
            group["mean"],
            group["value"].ewm(halflife=half_life, **ewm_kwargs).mean(),
            rtol=1e-7,
        )


def test_ewm_regression_matches_pandas(spark):
    rng = np.random.default_rng(4)
    xs = pd.Series(rng.normal(5, 20, 300))
    ys = (xs * np.linspace(2, -1, 300) + rng.normal(0, 5, 300)).mask(xs.index % 7 == 6)
    rows = [
        (1, START + timedelta(day), None if np.isnan(y) else y, x)
        for day, (x, y) in enumerate(zip(xs, ys))
    ]
    df = make_df(spark, "key int, time timestamp_ntz, y double, x double", rows)
    result = with_ewm_regression(
        df.withColumn("month", month_start("time")),
        ["key"],
        "month",
        "time",
        "x",
        "y",
        20,
    )
    result = result.toArrow().to_pandas().sort_values("time")
    x_ewm = xs.mask(ys.isna()).ewm(halflife=20)
    slopes = x_ewm.cov(ys) / x_ewm.var()
    np.testing.assert_allclose(result["slope"], slopes)
    np.testing.assert_allclose(
        result["intercept"], ys.ewm(halflife=20).mean() - slopes * x_ewm.mean()
    )
    np.testing.assert_allclose(result["correlation"], x_ewm.corr(ys))


def test_constant_series_returns_null_coefficients_or_correlation(spark):
    df = series(
        spark, [(1, START + weeks * WEEK, float(weeks)) for weeks in range(3)]
    ).selectExpr("*", "0.1 AS flat")
    constant_x_fit = with_ewm_regression(
        df, ["key"], "month", "time", "flat", "value", WEEK
    )
    assert (
        collect_sorted_rows(constant_x_fit, "slope", "intercept", "correlation")
        == [(None, None, None)] * 3
    )
    constant_y_fit = with_ewm_regression(
        df, ["key"], "month", "time", "value", "flat", WEEK
    )
    assert (
        collect_sorted_rows(constant_y_fit, "slope", "intercept", "correlation")[1:]
        == [pytest.approx((0, 0.1, None))] * 2
    )


def test_span_to_half_life_matches_pandas():
    values = pd.Series([1.0, 5.0, 2.0, 9.0])
    np.testing.assert_allclose(
        values.ewm(halflife=span_to_half_life(15)).mean(), values.ewm(span=15).mean()
    )


def test_decayed_sums_do_not_truncate_history(spark):
    df = series(
        spark,
        [
            (1, START, 1.0),
            (1, START + 1000 * WEEK, None),
            (None, START, 1.0),
            (1, None, 1.0),
        ],
    )
    sums = with_decayed_sums(df, ["key"], "month", "time", {"total": "value"}, WEEK)
    assert collect_sorted_rows(sums, "total") == [(0.5**1000,), (1.0,)]
    with pytest.raises(ValueError, match="positive"):
        with_decayed_sums(df, ["key"], "month", "time", {"total": "value"}, 0)


def test_with_previous_lags_across_blocks_including_nulls(irregular):
    result = (
        with_previous(irregular, ["key"], "month", "time", "value")
        .toArrow()
        .to_pandas()
        .sort_values("time")
    )
    np.testing.assert_array_equal(
        result["previous"], result.groupby("key")["value"].shift()
    )


def test_average_duplicates_matches_group_by_with_nulls(spark):
    rng = Random(6)
    choices = (
        [1, 2, None],
        [START, START + timedelta(microseconds=1), START + WEEK, None],
        [-3.0, 1.0, 8.0, None],
    )
    df = series(
        spark, [(3, START, None), *[tuple(map(rng.choice, choices)) for _ in range(60)]]
    )
    means = average_duplicates(df, ["key", "month"], ["time"], ["value"])
    assert collect_sorted_rows(means, "key", "time", "value") == collect_sorted_rows(
        df.groupBy("key", "time").avg("value")
    )
    assert average_duplicates(
        df.limit(0), ["key", "month"], ["time"], ["value"]
    ).isEmpty()


def test_level_and_volatility_match_hand_computed_values(spark):
    values = [(0, 0.0), (0, 20.0), (1, 40.0), (2, NAN), (3, 30.0)]
    source = tables(
        spark,
        prices=[(9, START + weeks * WEEK, value, START) for weeks, value in values],
    )
    assert [
        row[2:] for row in collect_sorted_rows(price_ewm_volatility(spark, source))
    ] == [
        (10.0, 10.0, None),
        pytest.approx((40.0, (10 / 2 + 40) / 1.5, 30.0)),
        pytest.approx(
            (30.0, (10 / 8 + 40 / 4 + 30) / 1.375, ((900 / 4 + 100) / 1.25) ** 0.5)
        ),
    ]


def test_prices_are_scanned_once_and_only_monthly_aggregates_are_shuffled_by_curve(
    cautious, odd_tables
):
    plan = get_final_plan(price_ewm_volatility(cautious, odd_tables))
    assert plan.count("FileScan") == 1 and "Python" not in plan
    assert {keys for keys in get_shuffle_keys(plan) if "month" not in keys} == {
        ("curve_id",)
    }
    shuffle_inputs = re.findall(
        r"- Exchange hashpartitioning\(curve_id#\w+, \d+\).*\n(.*)", plan
    )
    assert len(shuffle_inputs) == 2 and all(
        "HashAggregate(keys=[curve_id" in node for node in shuffle_inputs
    )


def test_prices_are_averaged_and_weighted_after_one_shuffle(cautious, odd_tables):
    plan = get_final_plan(price_ewm_volatility(cautious, odd_tables))
    # Price rows are shuffled once. The other four shuffles contain only one row per curve and month.
    assert get_shuffle_keys(plan) == [("curve_id",)] * 2 + [("curve_id", "month")] * 3
