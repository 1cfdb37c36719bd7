"""Hub correlations and hedge ratios for each settlement point's real-time price."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, max_by, struct

from hubspread.functions.market_time import day_of, month_start
from hubspread.functions.statistics import pearson
from hubspread.market import HUBS, NORTH_HUB, REAL_TIME
from hubspread.operators.decay import with_ewm_regression
from hubspread.operators.regression import fit_robust_lines
from hubspread.plans.spot.prices import (
    hourly_hub_prices,
    point_hours,
    read_price_tables,
)
from hubspread.sources.tables import Source


def node_hub_correlation(
    spark: SparkSession, source: Source, *, hubs: Sequence[str] = tuple(HUBS)
) -> DataFrame:
    """Correlate each point's hourly price with each hub's over their overlapping hours.

    Hub prices are pivoted to one row per hour to avoid join fan-out.
    """
    hub_columns = {hub: f"hub_{index}" for index, hub in enumerate(hubs)}
    hub_stats = [
        struct(
            lit(hub).alias("hub"),
            count(column).alias("hours"),
            pearson("rt_price", column).alias("correlation"),
        )
        for hub, column in hub_columns.items()
    ]
    return (
        _join_hub_prices(spark, source, hub_columns)
        .groupBy("settlement_point")
        .agg(array(*hub_stats).alias("hubs"))
        .select("settlement_point", inline("hubs"))
        .filter(col("hours") > 0)
    )


def node_robust_hedge_ratio(
    spark: SparkSession,
    source: Source,
    *,
    hub: str = NORTH_HUB,
    threshold: float = 5.0,
    min_hours: int = 48,
) -> DataFrame:
    """Estimate each point's hedge ratio (`slope`) against the hub with a regression robust to congestion spikes.

    Uses Huber loss: quadratic for residuals up to `threshold` $/MWh and linear beyond.
    """
    hourly = _join_hub_prices(spark, source, {hub: "hub_price"}).filter(
        col("settlement_point") != hub
    )
    fits = fit_robust_lines(
        hourly, "settlement_point", "hub_price", "rt_price", threshold, min_hours
    )
    return fits.withColumnRenamed("rows", "hours")


def node_ewm_hedge_ratio(
    spark: SparkSession,
    source: Source,
    *,
    hub: str = NORTH_HUB,
    half_life_days: float = 30.0,
) -> DataFrame:
    """Estimate each point's end-of-day hedge ratio against the hub, for hedges that track changing congestion.

    The ratio is the slope of an exponentially weighted regression (half-life `half_life_days`) over all hours to date
    with both prices. Later hours never change a row. See `with_ewm_regression` for when results are null.
    """
    hourly = _join_hub_prices(spark, source, {hub: "hub_price"}).filter(
        col("settlement_point") != hub
    )
    hourly = hourly.withColumn("month", month_start("hour_start"))
    half_life = timedelta(half_life_days)
    fits = with_ewm_regression(
        hourly,
        ["settlement_point"],
        "month",
        "hour_start",
        "hub_price",
        "rt_price",
        half_life,
    )
    fit_struct = struct(col("slope").alias("hedge_ratio"), "intercept", "correlation")
    by_day = fits.groupBy(
        "settlement_point", "month", day_of("hour_start").alias("day")
    )
    return by_day.agg(max_by(fit_struct, "hour_start").alias("line")).select(
        "settlement_point", "day", "line.*"
    )


def _join_hub_prices(
    spark: SparkSession, source: Source, hub_columns: dict[str, str]
) -> DataFrame:
    point_prices = point_hours(*read_price_tables(spark, source), [REAL_TIME])
    return point_prices.join(
        hourly_hub_prices(spark, source, REAL_TIME, hub_columns), "hour_start"
    )
