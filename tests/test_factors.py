"""Test principal component analysis (PCA) against NumPy reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from hubspread.definitions import build_definition_sql
from hubspread.operators.factors import factor_scores, principal_factors
from hubspread.plans.forwards.factors import forward_curve_factors, forward_factor_moves
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import run_sql

CONTRACT_COLUMNS = ["contract", "contract_type"]


def compute_factors(spark, rows, num_blocks: int = 3):
    changes_df = make_df(spark, "curve string, day int, tenor int, change double", rows)
    return principal_factors(
        changes_df,
        ["curve"],
        "day",
        "tenor",
        "change",
        col("day") % num_blocks,
        3,
        1e-6,
    )


@pytest.mark.parametrize("dataset", ["sample_tables", "odd_tables"])
def test_loadings_are_covariance_eigenvectors_for_each_contract(
    request, spark, dataset
):
    input_dir = request.getfixturevalue(dataset)
    factors_by_contract = dict(
        iter(
            forward_curve_factors(spark, input_dir)
            .toArrow()
            .to_pandas()
            .groupby(CONTRACT_COLUMNS)
        )
    )
    assert len(factors_by_contract) > 3
    for contract, rows in (
        run_sql(build_definition_sql("tenor_price_changes"), input_dir)
        .to_pandas()
        .groupby(CONTRACT_COLUMNS)
    ):
        changes = rows.pivot(index="trade_date", columns="tenor", values="change")
        centred = (changes - changes.mean()).fillna(0).to_numpy()
        covariance = centred.T @ centred / max(len(changes) - 1, 1)
        variances = [
            variance
            for variance in np.linalg.eigvalsh(covariance)[::-1][:3]
            if variance >= 1e-6
        ]
        if not variances:
            continue
        result: pd.DataFrame = factors_by_contract.pop(contract)
        loadings = result.pivot(index="tenor", columns="factor", values="loading")
        assert list(loadings.index) == list(changes.columns) and set(
            result["days"]
        ) == {len(changes)}
        np.testing.assert_allclose(
            result.groupby("factor")["variance"].first(), variances
        )
        np.testing.assert_allclose(
            result["explained_share"], result["variance"] / covariance.trace()
        )
        np.testing.assert_allclose(
            covariance @ loadings.to_numpy(),
            loadings * variances,
            atol=1e-9 * variances[0],
        )
        np.testing.assert_allclose(
            loadings.T @ loadings, np.eye(len(variances)), atol=1e-9
        )
    assert not factors_by_contract


@pytest.mark.parametrize("blocks", [1, 4])
def test_recovers_synthetic_level_slope_and_curvature_in_order(spark, blocks):
    expected_loadings = np.array([[1, 1, 1], [-1, 0, 1], [-1, 2, -1]]) / np.sqrt(
        [[3], [2], [6]]
    )
    scores = np.array([[1, 1, 1], [1, -1, -1], [-1, 1, -1], [-1, -1, 1]]) * [9, 3, 1.5]
    rows = [
        ("a", day, tenor, 100 * tenor + change)
        for (day, tenor), change in np.ndenumerate(scores @ expected_loadings)
    ]
    actual = np.array(
        collect_sorted_rows(
            compute_factors(spark, rows, blocks),
            "factor",
            "tenor",
            "variance",
            "loading",
        )
    )
    np.testing.assert_allclose(actual[::3, 2], [108, 12, 3])
    np.testing.assert_allclose(actual[:, 3].reshape(3, 3)[::2], expected_loadings[::2])
    np.testing.assert_allclose(abs(actual[3:6, 3] @ expected_loadings[1]), 1)


def test_degenerate_groups_produce_no_factors(spark):
    rows = [
        ("one day", 1, 1, 5.0),
        ("one day", 1, 2, 6.0),
        ("still", 1, 1, 0.1),
        ("still", 2, 1, 0.1),
    ]
    rows += [
        ("infinite", 1, 1, float("inf")),
        ("infinite", 2, 1, 1.0),
        (None, 1, 1, 1.0),
        (None, 2, 1, 2.0),
    ]
    rows += [
        ("one tenor", 1, -7, 1.0),
        ("one tenor", 2, -7, 3.0),
        ("one tenor", 3, -7, None),
    ]
    assert collect_sorted_rows(compute_factors(spark, rows)) == [
        ("one tenor", 1, -7, 2, 2.0, 1.0, 1.0)
    ]


def test_daily_factor_scores_match_svd(spark, sample_tables):
    scores_by_contract = (
        forward_factor_moves(spark, sample_tables)
        .toArrow()
        .to_pandas()
        .groupby(CONTRACT_COLUMNS)
    )
    changes_by_contract = (
        run_sql(build_definition_sql("tenor_price_changes"), sample_tables)
        .to_pandas()
        .groupby(CONTRACT_COLUMNS)
    )
    assert len(scores_by_contract) > 3
    for contract, rows in scores_by_contract:
        changes = changes_by_contract.get_group(contract).pivot(
            index="trade_date", columns="tenor", values="change"
        )
        left_vectors, singular_values, _ = np.linalg.svd(
            (changes - changes.mean()).fillna(0), full_matrices=False
        )
        scores = rows.pivot(index="trade_date", columns="factor")
        num_factors = rows["factor"].max()
        assert list(scores.index) == list(changes.index)
        np.testing.assert_allclose(
            abs(scores["score"]),
            abs(left_vectors * singular_values)[:, :num_factors],
            atol=1e-6,
        )
        np.testing.assert_allclose(scores["z_score"].std(), 1)


def test_scores_match_hand_computed_values(spark):
    daily_changes = [(3.0, 1.0), (3.0, -1.0), (-3.0, 1.0), (-3.0, -1.0), (0.0, None)]
    rows = [
        ("a", day, tenor, change)
        for day, changes in enumerate(daily_changes)
        for tenor, change in enumerate(changes)
    ]
    changes_df = make_df(
        spark,
        "curve string, day int, tenor int, change double",
        [*rows, ("without factors", 0, 0, 1.0)],
    )
    scores = factor_scores(
        changes_df, compute_factors(spark, rows), ["curve"], "day", "tenor", "change"
    ).drop("curve")
    assert scores.count() == 10
    assert collect_sorted_rows(scores.where("day IN (1, 4)")) == [
        pytest.approx((1, 1, 3.0, 1.0, 0.9)),
        pytest.approx((1, 2, -1.0, -1.0, 0.1)),
        (4, 1, 0.0, 0.0, None),
        (4, 2, 0.0, 0.0, None),
    ]
