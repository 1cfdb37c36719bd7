"""Predict weather-zone load from forecast temperature and calendar features."""

import math
from datetime import date

from pyspark.ml.feature import Interaction, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    datediff,
    greatest,
    hour,
    least,
    lit,
    percentile,
    rint,
    sin,
    try_divide,
    when,
)

from hubspread.functions.columns import lookup_label
from hubspread.functions.market_time import day_of, is_weekend, timestamp_ntz_lit
from hubspread.market import LOAD_ACTUALS, TEMPERATURE_FORECASTS
from hubspread.operators.joins import join_catalogue
from hubspread.operators.reshape import pivot_mean
from hubspread.sources.tables import Source, read_table
from hubspread.sources.workspace import materialize, staged

# Knots, in degrees Fahrenheit, of the piecewise-linear heating (below the knot) and cooling (above it) terms.
HEATING_KNOTS = (45, 55, 65)
COOLING_KNOTS = (65, 75, 85)

# Temperatures outside this range, in degrees Fahrenheit, are treated as feed errors.
VALID_TEMPERATURE_RANGE = (-80.0, 140.0)

# Residuals beyond this fraction of a zone's typical load range are penalised linearly instead of quadratically.
_HUBER_THRESHOLD = 0.1
# An outlier's magnitude does not affect a Huber fit, so labels are clipped to this bound to keep all sums finite.
_MAX_ABS_LABEL = 1e6
_TOLERANCE = 1e-3
MAX_ITERATIONS = 1000

# Just enough ridge penalty to stabilise coefficients that a zone's training data leaves undetermined.
_REG_PARAM = 1e-5


def load_temperature_model(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2022, 7, 1),
    min_examples: int = 48,
    possible_temperatures: tuple[float, float] = VALID_TEMPERATURE_RANGE,
) -> DataFrame:
    """Train on each weather zone's load before `cutoff`, and predict it for the remaining hours.

    Every zone with at least `min_examples` gets its own coefficients in one linear model, fitted on all examples.
    Huber loss limits the influence of load outliers, while a heat wave, which temperature explains, keeps full weight.
    Temperatures outside `possible_temperatures` are clipped to the zone's training range.
    """
    examples = materialize(zone_examples(spark, source), "load-examples")
    is_training = col("start_time") < timestamp_ntz_lit(cutoff)
    valid_temperature = when(
        col("temperature").between(*possible_temperatures), col("temperature")
    )
    zone_stats = materialize(
        _compute_zone_stats(
            examples.filter(is_training), valid_temperature, min_examples
        ),
        "load-ranges",
    )
    zone_flags = {
        f"in_{zone}": col("zone") == zone for zone in TEMPERATURE_FORECASTS.values()
    }
    terms = _build_feature_terms(
        coalesce(
            valid_temperature, least(greatest("temperature", "coldest"), "hottest")
        )
    )
    # Scale load by its zone's typical range so that large and small zones carry equal weight.
    scaled_load = coalesce(
        try_divide(col("actual_load") - col("low"), "width"), lit(0.0)
    )
    label = least(greatest(scaled_load, lit(-_MAX_ABS_LABEL)), lit(_MAX_ABS_LABEL))
    df = join_catalogue(examples, zone_stats, "zone").withColumns(
        {**zone_flags, **terms, "label": label}
    )
    df = _with_features(df, list(zone_flags), list(terms))

    holdout = df.filter(~is_training)
    if zone_stats.isEmpty():
        scored = holdout.withColumn("prediction", lit(0.5))
    else:
        with staged(
            df.filter(is_training).select("features", "label"), "load-training"
        ) as training:
            scored = _fit_huber_regression(training).transform(holdout)
    predicted_load = col("low") + col("prediction") * col("width")
    return scored.select(
        "zone",
        "start_time",
        "temperature",
        "actual_load",
        predicted_load.alias("predicted_load"),
    )


def zone_examples(spark: SparkSession, source: Source) -> DataFrame:
    """Return the forecast `temperature` and `actual_load` for every weather `zone` and time that has both."""
    load_zones = {
        series_id: name.removeprefix("wz_")
        for series_id, name in LOAD_ACTUALS.items()
        if name.startswith("wz_")
    }
    measures = dict.fromkeys(TEMPERATURE_FORECASTS, "temperature") | dict.fromkeys(
        load_zones, "actual_load"
    )
    series = read_table(spark, source, "series")
    with_zone = series.withColumn(
        "zone", lookup_label("series_id", TEMPERATURE_FORECASTS | load_zones)
    )
    return pivot_mean(
        with_zone, ["zone", "start_time"], "series_id", "value", measures
    ).dropna()


def _compute_zone_stats(
    training: DataFrame, temperature: Column, min_examples: int
) -> DataFrame:
    """Compute each zone's 5th-95th percentile load range (`low`, `width`), temperature extremes and `last_day`."""
    # Round to whole megawatts to keep the exact percentile's histogram small.
    low, high = (percentile(rint("actual_load"), quantile) for quantile in (0.05, 0.95))
    zone_stats = training.groupBy("zone").agg(
        count("*").alias("examples"),
        F.max(day_of("start_time")).alias("last_day"),
        low.alias("low"),
        greatest(
            high - low, least(F.max("actual_load") - F.min("actual_load"), lit(1.0))
        ).alias("width"),
        F.min(temperature).alias("coldest"),
        F.max(temperature).alias("hottest"),
    )
    return zone_stats.filter(col("examples") >= min_examples)


def _build_feature_terms(temperature: Column) -> dict[str, Column]:
    hour_angle = hour("start_time") * (2 * math.pi / 24)
    day = day_of("start_time")
    return {
        "level": lit(1.0),
        **{
            f"heating_{knot}": greatest(knot - temperature, lit(0.0)) / 10
            for knot in HEATING_KNOTS
        },
        **{
            f"cooling_{knot}": greatest(temperature - knot, lit(0.0)) / 10
            for knot in COOLING_KNOTS
        },
        **{
            f"{trig_fn.__name__}_{harmonic}": trig_fn(harmonic * hour_angle)
            for harmonic in (1, 2)
            for trig_fn in (sin, cos)
        },
        "weekend": is_weekend(day),
        # The growth trend is capped at the last training day rather than extrapolated.
        "years": least(datediff(day, "last_day"), lit(0)) / 365.25,
    }


def _with_features(df: DataFrame, zone_cols: list[str], terms: list[str]) -> DataFrame:
    """Add a `features` vector with the interaction of every zone indicator and term."""
    for output_col, input_cols in (("zones", zone_cols), ("terms", terms)):
        df = VectorAssembler(inputCols=input_cols, outputCol=output_col).transform(df)
    return Interaction(inputCols=["zones", "terms"], outputCol="features").transform(df)


def _fit_huber_regression(training: DataFrame) -> LinearRegressionModel:
    """Fit by iteratively reweighted least squares, one pass per iteration, until the coefficients converge."""
    estimator = LinearRegression(
        solver="normal", regParam=_REG_PARAM, standardization=False, weightCol="weight"
    )
    weight = _HUBER_THRESHOLD / greatest(
        F.abs(col("label") - col("prediction")), lit(_HUBER_THRESHOLD)
    )
    predictions = training.withColumn("prediction", lit(0.5))
    prev_coefficients = math.inf
    for _ in range(MAX_ITERATIONS):
        model = estimator.fit(
            predictions.select("features", "label", weight.alias("weight"))
        )
        coefficients = model.coefficients.toArray()
        if abs(coefficients - prev_coefficients).max() <= _TOLERANCE * (
            1 + abs(coefficients).max()
        ):
            return model
        predictions = model.transform(training)
        prev_coefficients = coefficients
    raise ArithmeticError(f"The load model did not converge in {MAX_ITERATIONS} steps")
