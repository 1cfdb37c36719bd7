"""P&L of selling north on-peak power forward, combined with a DART position.

The forward leg sells a delivery day `lead_days` ahead and settles against the day-ahead price; its margin is
`spread`. The DART leg sells day-ahead and settles against the real-time price; its margin is `north_dart`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    greatest,
    lit,
    try_divide,
    unix_date,
    when,
)

from hubspread.functions.market_time import ON_PEAK_HOURS, explode_date_range
from hubspread.market import WEEKDAY_POWER, WEEKEND_POWER
from hubspread.operators.resample import DAY, fill_missing_periods
from hubspread.operators.windows import lead_value, running_total, expanding_window
from hubspread.plans.forwards.power import (
    STUDY_DATE,
    WEEKEND_LEAD_DAYS,
    forwards_at_leads,
)
from hubspread.plans.forwards.quotes import get_decoded_quotes
from hubspread.plans.spot.hubs import on_peak_daily
from hubspread.sources.tables import Source

_MARGIN_COLUMNS = ("delivery_date", "forward_price", "north_da", "north_dart", "spread")
_PROFIT_COLUMNS = ("futures_pnl", "dart_pnl", "total_pnl", "cumulative_pnl")


@dataclass(frozen=True)
class Strategy:
    """Trading strategy parameters. Volumes are in MW and negative for a short position.

    By default, the February 2021 winter storm and days whose absolute spread exceeds `outlier_spread` $/MWh
    are excluded, since a few such days would dominate every total. The lead times and `as_of` determine
    which forward prices are used; see `forward_at_lead`.
    """

    start_date: date = date(2019, 1, 1)
    lead_days: int = 14
    futures_volume: float = -100.0
    dart_volume: float = -100.0
    include_storm: bool = False
    include_outliers: bool = False
    storm_start: date = date(2021, 2, 10)
    storm_end: date = date(2021, 2, 20)
    outlier_spread: float = 500.0
    weekend_lead_days: int = WEEKEND_LEAD_DAYS
    as_of: date = STUDY_DATE


DEFAULT_STRATEGY = Strategy()


def forward_short_pnl(
    spark: SparkSession,
    source: Source,
    *,
    strategy: Strategy = DEFAULT_STRATEGY,
    on_peak: DataFrame | None = None,
) -> DataFrame:
    """Compute daily margins and P&L for both legs, with cumulative P&L, ordered by delivery date.

    Pass a precomputed `on_peak_daily` table as `on_peak` to avoid scanning the spot prices.
    """
    margins = _compute_margins(spark, source, strategy, [strategy.lead_days], on_peak)
    pnl = _with_profits(
        margins, lit(strategy.futures_volume), lit(strategy.dart_volume)
    )
    return pnl.select(*_MARGIN_COLUMNS, *_PROFIT_COLUMNS).orderBy("delivery_date")


def custom_allocation_pnl(
    spark: SparkSession,
    source: Source,
    *,
    strategy: Strategy = DEFAULT_STRATEGY,
    futures_share: Column | float | None = None,
    lookback_days: int = 60,
    on_peak: DataFrame | None = None,
) -> DataFrame:
    """Compute daily P&L with the strategy's total volume rebalanced between its legs each day.

    `futures_share` is the forward leg's weight: a constant, or an expression over daily columns such as
    `delivery_date`. By default, weights are based on trailing performance. Each leg is weighted in proportion
    to its mean margin, floored at zero, over the last `lookback_days` days that had settled when the forward
    was quoted. If neither leg was profitable, or there is no history, the legs are weighted equally.
    """
    weight = (
        _trailing_performance_weight(strategy, lookback_days)
        if futures_share is None
        else lit(futures_share)
    )
    total_volume = strategy.futures_volume + strategy.dart_volume
    allocation = {
        "futures_volume": total_volume * col("futures_share"),
        "dart_volume": total_volume * (1 - col("futures_share")),
    }
    margins = _compute_margins(spark, source, strategy, [strategy.lead_days], on_peak)
    allocated = margins.withColumn("futures_share", weight.cast("double")).withColumns(
        allocation
    )
    pnl = _with_profits(allocated, col("futures_volume"), col("dart_volume"))
    return pnl.select(
        *_MARGIN_COLUMNS, "futures_share", *allocation, *_PROFIT_COLUMNS
    ).orderBy("delivery_date")


def strategy_lead_sweep(
    spark: SparkSession,
    source: Source,
    *,
    strategy: Strategy = DEFAULT_STRATEGY,
    leads: Sequence[int] = range(1, 29),
    on_peak: DataFrame | None = None,
) -> DataFrame:
    """Compute the strategy's P&L, hit rate and drawdown for each lead time in `leads`, reading the inputs once."""
    margins = _compute_margins(spark, source, strategy, sorted(set(leads)), on_peak)
    pnl = _with_profits(
        margins, lit(strategy.futures_volume), lit(strategy.dart_volume)
    )
    peak_pnl = greatest(
        F.max("cumulative_pnl").over(expanding_window("delivery_date", ["lead_days"])),
        lit(0.0),
    )
    return (
        pnl.withColumn("drawdown", peak_pnl - col("cumulative_pnl"))
        .groupBy("lead_days")
        .agg(
            count("*").alias("days"),
            count_if(F.round("total_pnl", 2) > 0).alias("winning_days"),
            F.sum("total_pnl").alias("total_pnl"),
            F.min("total_pnl").alias("worst_day"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def strategy_mark_to_market(
    spark: SparkSession,
    source: Source,
    *,
    strategy: Strategy = DEFAULT_STRATEGY,
    on_peak: DataFrame | None = None,
) -> DataFrame:
    """Compute the forward leg's daily open positions, unrealised and realised P&L, and margin cash flow.

    A position is open from its quote date until the day before delivery, and is marked at its strip's latest price.
    Cash flows are positive when received and negative when paid, and they sum to the leg's total P&L.
    """
    positions = _compute_margins(spark, source, strategy, [strategy.lead_days], on_peak)
    marks = (
        get_decoded_quotes(
            spark, source, ["contract"], contract=[WEEKDAY_POWER, WEEKEND_POWER]
        )
        .filter(
            datediff("strip", "trade_date").between(
                0, max(strategy.lead_days, strategy.weekend_lead_days)
            )
        )
        .dropna(subset="settlement_price")
        .groupBy("contract", col("strip").alias("delivery_date"), "trade_date")
        .agg(avg("settlement_price").alias("mark"))
    )
    next_mark_date = lead_value(
        "trade_date", 1, "trade_date", ["contract", "delivery_date"]
    )
    marked_positions = (
        positions.join(marks, ["contract", "delivery_date"])
        .filter(col("trade_date") >= col("quote_date"))
        .withColumn(
            "marked_until", coalesce(date_sub(next_mark_date, 1), "delivery_date")
        )
        .withColumn("day", explode_date_range("trade_date", "marked_until"))
    )
    sold_mwh = -strategy.futures_volume * len(ON_PEAK_HOURS)
    is_open = col("day") < col("delivery_date")
    daily_pnl = marked_positions.groupBy("day").agg(
        count_if(is_open).alias("open_positions"),
        F.sum(when(is_open, sold_mwh * (col("forward_price") - col("mark")))).alias(
            "unrealised_pnl"
        ),
        F.sum(when(~is_open, sold_mwh * col("spread"))).alias("delivered_pnl"),
    )
    revaluation = coalesce(
        col("unrealised_pnl") - lead_value("unrealised_pnl", -1, "day"), lit(0.0)
    )
    flows = {
        "realised_pnl": running_total("delivered_pnl", "day"),
        "margin_flow": revaluation + col("delivered_pnl"),
    }
    return (
        fill_missing_periods(daily_pnl, DAY)
        .fillna(0)
        .withColumns(flows)
        .drop("delivered_pnl")
        .orderBy("day")
    )


def _compute_margins(
    spark: SparkSession,
    source: Source,
    strategy: Strategy,
    leads: Sequence[int],
    on_peak: DataFrame | None,
) -> DataFrame:
    """Compute both legs' margins in $/MWh for each lead time and each delivery day that the strategy trades."""
    on_peak = on_peak or on_peak_daily(spark, source, empty_days=False)
    margins = (
        forwards_at_leads(
            spark, source, leads, strategy.weekend_lead_days, strategy.as_of
        )
        .withColumnRenamed("settlement_price", "forward_price")
        .join(on_peak.withColumnRenamed("day", "delivery_date"), "delivery_date")
        .withColumn("spread", col("forward_price") - col("north_da"))
        .filter(col("delivery_date") >= strategy.start_date)
        .dropna(subset=["spread", "north_dart"])
    )
    if not strategy.include_storm:
        margins = margins.filter(
            ~col("delivery_date").between(strategy.storm_start, strategy.storm_end)
        )
    if not strategy.include_outliers:
        margins = margins.filter(F.abs("spread") <= strategy.outlier_spread)
    return margins


def _with_profits(
    margins: DataFrame, futures_volume: Column, dart_volume: Column
) -> DataFrame:
    num_peak_hours = len(ON_PEAK_HOURS)
    leg_pnl = {
        "futures_pnl": -futures_volume * num_peak_hours * col("spread"),
        "dart_pnl": -dart_volume * num_peak_hours * col("north_dart"),
    }
    return (
        margins.withColumns(leg_pnl)
        .withColumn("total_pnl", col("futures_pnl") + col("dart_pnl"))
        .withColumn(
            "cumulative_pnl", running_total("total_pnl", "delivery_date", ["lead_days"])
        )
    )


def _trailing_performance_weight(strategy: Strategy, lookback_days: int) -> Column:
    last_settled_offset = -max(strategy.lead_days, strategy.weekend_lead_days) - 1
    window = (
        Window.partitionBy("lead_days")
        .orderBy(unix_date("delivery_date"))
        .rangeBetween(last_settled_offset - lookback_days + 1, last_settled_offset)
    )
    # A short position profits from a positive margin, and a long position from a negative one.
    sign = -1 if strategy.futures_volume + strategy.dart_volume > 0 else 1
    futures_margin, dart_margin = (
        greatest(sign * avg(leg).over(window), lit(0.0))
        for leg in ("spread", "north_dart")
    )
    return coalesce(try_divide(futures_margin, futures_margin + dart_margin), lit(0.5))
