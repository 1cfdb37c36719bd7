import numpy as np
import pytest
from pyspark.errors import PythonException

from hubspread.definitions import build_definition_sql
from hubspread.operators import regression
from hubspread.operators.regression import least_squares, fit_robust_lines
from hubspread.plans.nodes.hedging import node_robust_hedge_ratio
from hubspread.plans.studies.panel import spread_driver_regression
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import run_sql


def huber_loss(residuals: np.ndarray) -> float:
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= 5, abs_error * abs_error / 2, 5 * (abs_error - 2.5)
    ).mean()


def min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Find the minimum Huber loss by nested bisection on slope and intercept; the loss is convex in both."""

    def find_root(decreasing_fn) -> float:
        low, high = -1e6, 1e6
        for _ in range(50):
            mid = (low + high) / 2
            low, high = (mid, high) if decreasing_fn(mid) > 0 else (low, mid)
        return low

    def compute_residuals(slope: float) -> np.ndarray:
        detrended = y - slope * (x - np.median(x)) / x.std()
        return detrended - find_root(
            lambda intercept: (detrended - intercept).clip(-5, 5).sum()
        )

    return huber_loss(
        compute_residuals(
            find_root(
                lambda slope: compute_residuals(slope).clip(-5, 5) @ (x - x.mean())
            )
        )
    )


def assert_optimal_fit(fit: tuple, x: np.ndarray, y: np.ndarray) -> None:
    row_count, intercept, slope, mean_loss = fit
    assert row_count == len(x)
    assert mean_loss == pytest.approx(
        huber_loss(y - intercept - slope * x), rel=1e-9, abs=1e-9
    )
    assert mean_loss == pytest.approx(min_huber_loss(x, y), rel=1e-5, abs=1e-9)


def test_robust_fit_minimizes_huber_loss_on_edge_cases(spark):
    rng = np.random.default_rng(3)
    x = rng.gamma(2, 15, 60)
    valid_series = {
        "exact": (x, 3 - 2 * x),
        "flat": (x, np.full(60, 7.0)),
        "spiky": (np.append(x[:-1], 9000), x + rng.standard_cauchy(60) * 4),
        "two_levels": (np.repeat([20.0, 20.01], [59, 1]), rng.normal(20, 30, 60)),
        "wild": (x, rng.normal(0, 5000, 60)),
    }
    invalid_series = {"short": (x[:47], x[:47]), "constant": (np.full(60, 0.1), x)}
    rows = [
        (name, *pair)
        for name, columns in (valid_series | invalid_series).items()
        for pair in zip(*columns)
    ]
    df = make_df(
        spark, "name string, x double, y double", [*rows, ("short", None, 1.0)]
    )
    fits = {
        name: fit
        for name, *fit in collect_sorted_rows(
            fit_robust_lines(df, "name", "x", "y", 5.0, 48)
        )
    }
    assert fits.keys() == valid_series.keys()
    for name, fit in fits.items():
        assert_optimal_fit(fit, *valid_series[name])


def test_robust_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(regression, "MAX_ITERATIONS", 1)
    df = make_df(
        spark,
        "point string, x double, y double",
        [("A", x, 900 if x == 3 else x) for x in range(9)],
    )
    with pytest.raises(PythonException, match="did not converge"):
        fit_robust_lines(df, "point", "x", "y", 5.0, 2).collect()


def test_hedge_ratios(spark, odd_tables):
    hourly_pdf = (
        run_sql(build_definition_sql("point_hours"), odd_tables)
        .to_pandas()
        .query("market_type == 'RTM'")
    )
    prices_pdf = hourly_pdf.pivot(
        index="hour_start", columns="settlement_point", values="price"
    )
    fits = {
        point: fit
        for point, *fit in collect_sorted_rows(
            node_robust_hedge_ratio(spark, odd_tables)
        )
    }
    assert fits.keys() == set(prices_pdf) - {"HB_NORTH"}
    for point, fit in fits.items():
        assert_optimal_fit(fit, *prices_pdf[["HB_NORTH", point]].dropna().to_numpy().T)


def test_spread_regression_matches_numpy(spark, sample_tables):
    panel_pdf = (
        run_sql(build_definition_sql("driver_panel"), sample_tables)
        .to_pandas()
        .dropna()
    )
    design_matrix = np.column_stack(
        [
            np.ones(len(panel_pdf)),
            panel_pdf.wind_rt / 1000,
            panel_pdf.solar_rt / 1000,
            panel_pdf.gas_price,
            panel_pdf.hr,
        ]
    )
    coefficients, [ss_residual], *_ = np.linalg.lstsq(design_matrix, panel_pdf.spread)
    fit_pdf = spread_driver_regression(spark, sample_tables).toPandas()
    assert list(fit_pdf.term) == ["intercept", "wind_gw", "solar_gw", "gas_price", "hr"]
    assert list(fit_pdf.coefficient) == pytest.approx(coefficients)
    assert list(fit_pdf.days) == [len(panel_pdf)] * 5
    assert list(fit_pdf.r_squared) == pytest.approx(
        [1 - ss_residual / len(panel_pdf) / panel_pdf.spread.var(ddof=0)] * 5
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(1, 1, 5), (2, 3, 4)], id="too few rows"),
        pytest.param(
            [(y, a, 0.1 * a + 7) for y, a in ((1, 1), (5, 2), (2, 3), (9, 7))],
            id="collinear",
        ),
        pytest.param(
            [(y, a, 0.1) for y, a in ((1, 1), (5, 2), (2, 3), (9, 7))],
            id="constant term",
        ),
    ],
)
def test_rank_deficient_fit_returns_nulls(spark, rows):
    fit_df = least_squares(
        make_df(spark, "y double, a double, b double", [*rows, (1, None, 1)]),
        "y",
        ["a", "b"],
    )
    assert collect_sorted_rows(fit_df) == [
        (term, None, len(rows), None) for term in ("a", "b", "intercept")
    ]


def test_constant_target_has_coefficients_and_null_r_squared(spark):
    fit_df = least_squares(
        make_df(spark, "y double, a double", [(4, 1), (4, 2), (4, 5)]), "y", ["a"]
    )
    assert collect_sorted_rows(fit_df) == [
        ("a", 0.0, 3, None),
        ("intercept", 4.0, 3, None),
    ]
