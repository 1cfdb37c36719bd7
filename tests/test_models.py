"""Tests for model accuracy on holdout data and for target leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from hubspread.definitions import build_definition_sql
from hubspread.functions.market_time import timestamp_ntz_lit
from hubspread.models.dart_sign import dart_sign_model
from hubspread.models.load import load_temperature_model
from hubspread.plans.spot.prices import read_price_tables
from hubspread.sources.tables import read_table
from tests.builders import at, collect_sorted_rows, tables
from tests.comparison import assert_same_rows, run_sql

CUTOFF = at("2022-07-01")


@pytest.fixture(scope="module")
def predicted_loads(spark, sample_tables):
    return load_temperature_model(spark, sample_tables)


@pytest.fixture(scope="module")
def scored_hours(spark, sample_tables):
    return dart_sign_model(spark, sample_tables)


def test_load_model_beats_training_mean_baseline_per_zone(
    predicted_loads, sample_tables
):
    examples_sql = build_definition_sql("zone_examples")
    holdout = run_sql(f"{examples_sql} WHERE start_time >= '{CUTOFF}'", sample_tables)
    assert_same_rows(predicted_loads.drop("predicted_load"), holdout)
    train_pdf = run_sql(
        f"{examples_sql} WHERE start_time < '{CUTOFF}'", sample_tables
    ).to_pandas()
    for zone, zone_pdf in predicted_loads.toPandas().groupby("zone"):
        baseline_mae = (
            (
                zone_pdf.actual_load
                - train_pdf.actual_load[train_pdf.zone == zone].mean()
            )
            .abs()
            .mean()
        )
        assert (
            zone_pdf.actual_load - zone_pdf.predicted_load
        ).abs().mean() < 0.7 * baseline_mae


def test_holdout_loads_do_not_affect_predictions(spark, predicted_loads, sample_tables):
    is_holdout_load = (col("start_time") >= timestamp_ntz_lit(CUTOFF)) & (
        col("series_id") > 100
    )
    perturbed_value = when(is_holdout_load, col("value") * -3).otherwise(col("value"))
    series_df = read_table(spark, sample_tables, "series").withColumn(
        "value", perturbed_value
    )
    rerun_df = load_temperature_model(spark, {"series": series_df})
    assert_same_rows(rerun_df.drop("actual_load"), predicted_loads.drop("actual_load"))


def test_load_model_handles_outliers_and_sparse_zones(spark):
    rng = np.random.default_rng(4)
    rows = []
    for hour in range(-400, 24):
        time, temperature = CUTOFF + timedelta(hours=hour), rng.uniform(30, 100)
        load = 1e7 if hour == -50 else 5000 + 90 * abs(temperature - 65)
        readings = {1: 8000.0 if hour in (-9, 23) else temperature, 110: load}
        readings |= {2: 70.0, 111: 900.0} if hour >= -48 else {}
        readings |= {3: temperature, 112: load} if hour >= -47 else {}
        rows += [
            (series_id, time, value, time) for series_id, value in readings.items()
        ]
    predictions_by_zone = dict(
        list(
            load_temperature_model(spark, tables(spark, series=rows))
            .toPandas()
            .groupby("zone")
        )
    )
    assert predictions_by_zone.keys() == {"coast", "east"}
    assert list(predictions_by_zone["east"].predicted_load) == [900.0] * 24
    assert predictions_by_zone["coast"].predicted_load.between(4900, 8300).all()
    inliers_pdf = predictions_by_zone["coast"].query("temperature < 200")
    assert list(inliers_pdf.predicted_load) == pytest.approx(
        list(inliers_pdf.actual_load), rel=0.01
    )


@pytest.mark.parametrize("noise", [10, 0])
def test_load_model_fits_rare_heat_waves(spark, noise):
    rng = np.random.default_rng(5)
    rows, training_loads = [], []
    for hour in range(-2000, 300):
        is_hot = rng.random() < (0.04 if hour < 0 else 0.3)
        time = CUTOFF + timedelta(hours=hour)
        temperature = rng.uniform(*((95, 105) if is_hot else (60, 75)))
        load = 1000 + 60 * max(temperature - 85, 0) + rng.normal(0, noise)
        rows += [(1, time, temperature, time), (110, time, load, time)]
        training_loads += [load] * (hour < 0)
    predictions_pdf = load_temperature_model(
        spark, tables(spark, series=rows)
    ).toPandas()
    baseline_mae = (predictions_pdf.actual_load - np.mean(training_loads)).abs().mean()
    assert (
        predictions_pdf.actual_load - predictions_pdf.predicted_load
    ).abs().mean() < 0.05 * baseline_mae


def test_dart_sign_model_auc_exceeds_threshold(scored_hours, sample_tables):
    expected_sql = f"""
        SELECT settlement_point, hour_start, da_price, round(dart, 6) > 0 AS da_above
        FROM ({build_definition_sql("point_spreads")}) WHERE hour_start >= '{CUTOFF}'
    """
    assert_same_rows(
        scored_hours.drop("probability"), run_sql(expected_sql, sample_tables)
    )
    scored_pdf: pd.DataFrame = scored_hours.toPandas()
    assert scored_pdf.probability.between(0, 1).all()
    pos_scores = scored_pdf.probability[scored_pdf.da_above]
    neg_scores = scored_pdf.probability[~scored_pdf.da_above]
    assert (
        np.sign(pos_scores.to_numpy()[:, None] - neg_scores.to_numpy()).mean() + 1
    ) / 2 > 0.65


def test_holdout_real_time_prices_do_not_affect_probabilities(
    spark, scored_hours, sample_tables
):
    prices_df, curves_df = read_price_tables(spark, sample_tables)
    is_holdout_rt = (col("start_time") >= timestamp_ntz_lit(CUTOFF)) & (
        col("market_type") == "RTM"
    )
    perturbed_value = when(is_holdout_rt, -col("value")).otherwise(col("value"))
    perturbed_df = prices_df.join(curves_df, "curve_id").withColumn(
        "value", perturbed_value
    )
    rerun_df = dart_sign_model(
        spark, {"prices": perturbed_df, "price_curves": curves_df}
    )
    assert_same_rows(rerun_df.drop("da_above"), scored_hours.drop("da_above"))


def test_probability_defaults_to_half_without_training_data(spark):
    source = tables(
        spark,
        price_curves=[(1, "NODE", "DAM", 60), (2, "NODE", "RTM", 15)],
        prices=[(1, CUTOFF, 9000.0, CUTOFF), (2, CUTOFF, -5.0, CUTOFF)],
    )
    assert collect_sorted_rows(dart_sign_model(spark, source)) == [
        ("NODE", CUTOFF, 9000.0, True, 0.5)
    ]
