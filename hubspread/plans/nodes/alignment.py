"""As-of joins of real-time prices to day-ahead and gas prices."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, date_add, isnotnull, try_divide

from hubspread.functions.market_time import explode_date_range, day_of
from hubspread.market import DAY_AHEAD, REAL_TIME, SpotMarket
from hubspread.operators.asof import MAX_BUCKET_WIDTH, asof_join
from hubspread.operators.joins import broadcast_if_few_rows
from hubspread.plans.forwards.gas import gas_nearby_months
from hubspread.plans.spot.prices import curve_prices
from hubspread.sources.tables import Source
from hubspread.sources.workspace import materialize

# With one row per series and interval, a four-week bucket holds a few thousand rows, so no size estimate is needed.
_latest = partial(asof_join, bucket=MAX_BUCKET_WIDTH)


def gas_price_calendar(
    spark: SparkSession, source: Source, *, max_days: int = 7
) -> DataFrame:
    """Return the latest prompt gas price settled before each `day`, looking back at most `max_days`."""
    settlements = gas_nearby_months(spark, source).dropna(subset="prompt_price")
    settlements = settlements.select(
        col("trade_date").alias("gas_date"), col("prompt_price").alias("gas_price")
    )
    settlements = materialize(settlements, "gas-settlements")
    days = settlements.select(
        explode_date_range(
            date_add("gas_date", 1), date_add("gas_date", max_days)
        ).alias("day")
    )
    return _latest(
        days.distinct(),
        settlements,
        "day",
        "gas_date",
        tolerance=timedelta(max_days),
        exact_matches=False,
    )


def node_asof_alignment(
    spark: SparkSession,
    source: Source,
    *,
    max_day_ahead_hours: int = 3,
    max_gas_days: int = 7,
) -> DataFrame:
    """As-of join each point's real-time prices to day-ahead and gas prices, adding DART and heat rate.

    Curves of any interval are included and timestamps are not rounded, so this covers prices an hourly join would
    miss. Prices older than the tolerance yield nulls. Gas is matched once per calendar day, not once per price.
    """
    real_time = _point_prices(spark, source, REAL_TIME, "start_time")
    day_ahead = _point_prices(spark, source, DAY_AHEAD, "da_time")
    tolerance = timedelta(hours=max_day_ahead_hours)
    power = _latest(
        real_time,
        day_ahead,
        "start_time",
        "da_time",
        ["settlement_point"],
        tolerance=tolerance,
    )
    gas = broadcast_if_few_rows(
        gas_price_calendar(spark, source, max_days=max_gas_days)
    )
    return power.join(gas, day_of("start_time") == col("day"), "left").select(
        *power.columns,
        "gas_date",
        "gas_price",
        (col("da_price") - col("rt_price")).alias("dart"),
        try_divide("rt_price", "gas_price").alias("heat_rate"),
    )


def _point_prices(
    spark: SparkSession, source: Source, market: SpotMarket, time_col: str
) -> DataFrame:
    curve_filter = (col("market_type") == market.market_type) & isnotnull(
        "settlement_point"
    )
    grouped = curve_prices(spark, source, curve_filter).groupBy(
        "settlement_point", col("start_time").alias(time_col)
    )
    return grouped.agg(avg("value").alias(f"{market.short_name}_price"))
