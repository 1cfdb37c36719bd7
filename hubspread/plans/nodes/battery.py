"""Potential battery storage profit from hourly energy arbitrage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from hubspread.functions.market_time import month_start
from hubspread.plans.spot.prices import BOTH_MARKETS, point_hours, read_price_tables
from hubspread.sources.tables import Source


def max_arbitrage_profit(prices: Column, capacity: int, efficiency: float) -> Column:
    """Compute the maximum profit over an array of hourly prices for a battery that starts and ends empty.

    Each hour it idles, charges 1 MWh at `price / efficiency`, or discharges 1 MWh at `price`. Dynamic programming
    tracks the best profit per state of charge, so the cost scales with the number of hours, not possible schedules.
    """
    if capacity < 1 or not 0 < efficiency <= 1:
        raise ValueError(
            "A battery holds at least 1 MWh, at an efficiency above 0 and up to 1"
        )

    def update_profits(profits: Column, price: Column) -> Column:
        def max_profit_at(level: int) -> Column:
            charge = [profits[level - 1] - price / efficiency] if level > 0 else []
            discharge = [profits[level + 1] + price] if level < capacity else []
            return greatest(profits[level], *charge, *discharge)

        return array(*map(max_profit_at, range(capacity + 1)))

    initial_profits = array(lit(0.0), *[lit(float("-inf"))] * capacity)
    return aggregate(
        prices, initial_profits, update_profits, lambda profits: profits[0]
    )


def node_battery_arbitrage(
    spark: SparkSession, source: Source, *, capacity: int = 4, efficiency: float = 0.85
) -> DataFrame:
    """Compute the maximum monthly `profit` of a 1 MW, `capacity` MWh battery per point and market.

    Assumes perfect foresight, so this is an upper bound for site valuation. The battery holds its charge through
    unpriced hours and is empty at month boundaries, so months are independent and have at most 744 prices.
    """
    hourly = point_hours(*read_price_tables(spark, source), BOTH_MARKETS)

    def collect_ordered_prices(price_col: str) -> Column:
        timestamped_price = when(isnotnull(price_col), struct("hour_start", price_col))
        return sort_array(collect_list(timestamped_price))[price_col].alias("prices")

    market_structs = [
        struct(
            lit(market.market_type).alias("market_type"),
            collect_ordered_prices(f"{market.short_name}_price"),
        )
        for market in BOTH_MARKETS
    ]
    return (
        hourly.groupBy("settlement_point", month_start("hour_start").alias("month"))
        .agg(array(*market_structs).alias("markets"))
        .select("*", inline("markets"))
        .filter(size("prices") > 0)
        .select(
            "settlement_point",
            "market_type",
            "month",
            size("prices").cast("long").alias("hours"),
            max_arbitrage_profit(col("prices"), capacity, efficiency).alias("profit"),
        )
    )
