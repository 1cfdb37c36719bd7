"""Reports across all futures contracts. Each contract's listings and corrections are aggregated together."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    ceil,
    col,
    collect_list,
    count,
    date_format,
    datediff,
    explode,
    isnull,
    lag,
    lit,
    log,
    months_between,
    size,
    sort_array,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
)

from hubspread.functions.market_time import is_weekend, month_start, weekday_name
from hubspread.operators.resample import DAY, fill_missing_periods
from hubspread.operators.reshape import pivot_by_conditions, latest
from hubspread.plans.forwards.gas import nearby_month_conditions
from hubspread.plans.forwards.quotes import get_decoded_quotes
from hubspread.sources.tables import Source

# A sketch keeps 2 ** 14 hashes: exact up to that many curves, with a standard error of 0.8% above that.
_SKETCH_LOG_SIZE = 14

_LONG_WEEKEND_DAYS = 4
_TRADING_DAYS_PER_YEAR = 252
_PRICE_TOLERANCE = 1e-6


def contract_calendar_spreads(spark: SparkSession, source: Source) -> DataFrame:
    """Return prices of the three nearby months and their spreads over the prompt month, per monthly contract."""
    quotes = get_decoded_quotes(
        spark, source, ["contract"], contract_type="Monthly"
    ).dropna(subset="settlement_price")
    return pivot_by_conditions(
        quotes,
        ["contract", "trade_date"],
        "settlement_price",
        nearby_month_conditions(),
    ).withColumns(
        {
            "spread_2": col("second_nearest") - col("prompt_price"),
            "spread_3": col("third_nearest") - col("prompt_price"),
        }
    )


def contract_lead_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the premium over the delivery-day price for each daily contract and lead time."""
    lead_days = datediff("strip", "trade_date")
    prices = (
        get_decoded_quotes(spark, source, ["contract"], contract_type="Daily")
        .filter(lead_days >= 0)
        .groupBy("contract", "strip", lead_days.alias("lead_days"))
        .agg(avg("settlement_price").alias("price"))
    )
    delivery_price = F.max(when(col("lead_days") == 0, col("price")))
    return (
        prices.withColumn(
            "premium",
            col("price") - delivery_price.over(Window.partitionBy("contract", "strip")),
        )
        .filter((col("lead_days") > 0) & col("premium").isNotNull())
        .groupBy("contract", "lead_days")
        .agg(
            count("*").alias("strips"),
            avg("premium").alias("mean_premium"),
            stddev_samp("premium").alias("sd_premium"),
            F.min("premium").alias("min_premium"),
            F.max("premium").alias("max_premium"),
        )
    )


def contract_volatility(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the annualised volatility of daily log returns, by contract and months to delivery.

    Returns use a strip's positive prices on consecutive trade dates that are at most a long weekend apart.
    """
    prices = (
        get_decoded_quotes(spark, source, ["contract"])
        .filter(col("strip") >= col("trade_date"))
        .groupBy("contract", "strip", "trade_date")
        .agg(avg("settlement_price").alias("price"))
        .filter(col("price") > 0)
    )
    strip_window = Window.partitionBy("contract", "strip").orderBy("trade_date")
    is_consecutive = (
        datediff("trade_date", lag("trade_date").over(strip_window))
        <= _LONG_WEEKEND_DAYS
    )
    log_return = when(
        is_consecutive, log(col("price") / lag("price").over(strip_window))
    )
    months_to_delivery = months_between(
        month_start("strip"), month_start("trade_date")
    ).cast("int")
    return (
        prices.withColumn("log_return", log_return)
        .dropna(subset="log_return")
        .groupBy("contract", months_to_delivery.alias("months_left"))
        .agg(
            count("*").alias("returns"),
            (stddev_samp("log_return") * math.sqrt(_TRADING_DAYS_PER_YEAR)).alias(
                "volatility"
            ),
        )
    )


def contract_value_at_risk(
    spark: SparkSession,
    source: Source,
    *,
    confidence_percent: int = 95,
    history: int = 250,
    min_history: int = 20
) -> DataFrame:
    """Backtest historical value at risk against the daily loss on a short position in each contract.

    The loss is the mean price change since the contract's previous priced date, over strips priced on both dates.
    `value_at_risk` is the minimum and `expected_shortfall` the mean of the upper tail of the last `history` losses.
    Both, along with `breach`, are null until `min_history` prior losses are available.
    """
    prices = (
        get_decoded_quotes(spark, source, ["contract"])
        .dropna(subset=["strip", "settlement_price"])
        .groupBy("contract", "strip", "trade_date")
        .agg(avg("settlement_price").alias("price"))
    )
    strip_window = Window.partitionBy("contract", "strip").orderBy("trade_date")
    price_changes = prices.withColumns(
        {
            "since": lag("trade_date").over(strip_window),
            "rise": col("price") - lag("price").over(strip_window),
        }
    )
    # Strips may have different previous priced dates; only the latest can match the contract's previous date.
    mean_changes = price_changes.groupBy("contract", "trade_date", "since").agg(
        avg("rise").alias("loss")
    )
    contract_window = Window.partitionBy("contract").orderBy("trade_date")
    losses = (
        latest(mean_changes, ["contract", "trade_date"], ["since", "loss"])
        .withColumn("previous", lag("trade_date").over(contract_window))
        .filter(col("since") == col("previous"))
        .withColumn(
            "past",
            sort_array(
                collect_list("loss").over(contract_window.rowsBetween(-history, -1)),
                asc=False,
            ),
        )
    )
    tail_size = ceil(size("past") * (100 - confidence_percent) / 100).cast("int")
    tail_losses = when(size("past") >= min_history, F.slice("past", 1, tail_size))
    return losses.select(
        "contract",
        "trade_date",
        "loss",
        size("past").cast("long").alias("history_days"),
        array_min(tail_losses).alias("value_at_risk"),
        try_divide(
            aggregate(tail_losses, lit(0.0), lambda acc, x: acc + x), tail_size
        ).alias("expected_shortfall"),
        (col("loss") - array_min(tail_losses) > _PRICE_TOLERANCE).alias("breach"),
    )


def contract_missing_trade_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the days with no quote within each contract's date range, flagging weekends."""
    daily_counts = (
        get_decoded_quotes(spark, source, ["contract"])
        .groupBy("contract", col("trade_date").alias("day"))
        .count()
    )
    missing = fill_missing_periods(daily_counts, DAY, ["contract"]).filter(
        isnull("count")
    )
    return missing.select(
        "contract",
        "day",
        weekday_name("day").alias("weekday_name"),
        is_weekend("day").alias("is_weekend"),
    )


def quoted_curves_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Return quote counts and approximate distinct curve counts per commodity, by month, by year and overall.

    Monthly theta sketches are merged into the longer periods. Their estimates depend only on the set of
    curves, not on duplicates or row order.
    """
    monthly = (
        get_decoded_quotes(spark, source, ["commodity"])
        .dropna(subset="settlement_price")
        .groupBy("commodity", month_start("trade_date").alias("month"))
        .agg(
            count("*").alias("quotes"),
            theta_sketch_agg("curve_id", _SKETCH_LOG_SIZE).alias("curves"),
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly.withColumn("period", explode(periods))
        .groupBy("commodity", "period")
        .agg(
            F.sum("quotes").alias("quote_count"),
            theta_sketch_estimate(theta_union_agg("curves", _SKETCH_LOG_SIZE)).alias(
                "approx_curves"
            ),
        )
    )
