"""Benchmark gas futures and the heat rates that link them to power."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hubspread.functions.market_time import delivery_month
from hubspread.market import (
    BENCHMARK_GAS,
    GAS_CURVE_TAGS,
    NORTH_HEAT_RATE,
    WEST_HEAT_RATE,
)
from hubspread.operators.ordering import sort_with_salted_ties
from hubspread.operators.reshape import pivot_by_conditions
from hubspread.plans.forwards.quotes import (
    QUOTE_COLUMNS,
    get_curve_quotes,
    select_curves,
)
from hubspread.sources.schemas import CURVE_NAME_COLUMNS
from hubspread.sources.tables import Source

GAS_HISTORY_AFTER = date(2019, 1, 1)
HEAT_RATE_HISTORY_AFTER = date(2017, 1, 1)

# Price column for each nearby delivery month, keyed by its offset from the trade month.
NEARBY_MONTHS = {1: "prompt_price", 2: "second_nearest", 3: "third_nearest"}


def nearby_month_conditions() -> dict[str, Column]:
    """Map each nearby month's price column to a predicate matching that month's quotes. Expiry is ignored."""
    return {
        name: col("strip") == delivery_month("trade_date", n)
        for n, name in NEARBY_MONTHS.items()
    }


def gas_forward_curve(
    spark: SparkSession, source: Source, *, traded_after: date = GAS_HISTORY_AFTER
) -> DataFrame:
    """Return benchmark gas quotes, decoded, tagged and sorted by commodity, strip, contract and trade date."""
    quotes = get_curve_quotes(
        spark,
        source,
        select_curves(spark, source, **BENCHMARK_GAS),
        CURVE_NAME_COLUMNS,
        traded_after,
    )
    tags = [lit(value).alias(name) for name, value in GAS_CURVE_TAGS.items()]
    tagged_quotes = quotes.select(*tags, *QUOTE_COLUMNS)
    return sort_with_salted_ties(
        tagged_quotes, "commodity", "strip", "contract", "trade_date"
    )


def gas_nearby_months(
    spark: SparkSession, source: Source, *, traded_after: date = GAS_HISTORY_AFTER
) -> DataFrame:
    """Return the strip and mean gas price of the next three delivery months, for trade dates that have all three."""
    quotes = get_curve_quotes(
        spark,
        source,
        select_curves(spark, source, **BENCHMARK_GAS),
        traded_after=traded_after,
    )
    columns = []
    for months_ahead, price_col in NEARBY_MONTHS.items():
        columns += [
            delivery_month("trade_date", months_ahead).alias(f"strip_{months_ahead}"),
            price_col,
        ]
    return pivot_by_conditions(
        quotes, ["trade_date"], "settlement_price", nearby_month_conditions()
    ).select("trade_date", *columns)


def gas_calendar_spreads(
    spark: SparkSession, source: Source, *, nearby: DataFrame | None = None
) -> DataFrame:
    """Compute daily spreads of the second and third months in `gas_nearby_months` over the prompt month."""
    nearby = nearby or gas_nearby_months(spark, source)
    return nearby.select(
        "trade_date",
        *NEARBY_MONTHS.values(),
        (col("second_nearest") - col("prompt_price")).alias("nat_gas_basis"),
        (col("third_nearest") - col("prompt_price")).alias("nat_gas_basis_2"),
    )


def prompt_quotes(
    spark: SparkSession,
    source: Source,
    *,
    contract: str,
    traded_after: date = HEAT_RATE_HISTORY_AFTER,
) -> DataFrame:
    """Return a monthly contract's decoded quotes for the prompt month (the month after the trade month)."""
    quotes = get_curve_quotes(
        spark,
        source,
        select_curves(spark, source, contract=contract),
        CURVE_NAME_COLUMNS,
        traded_after,
    )
    prompt_month_quotes = quotes.filter(col("strip") == delivery_month("trade_date", 1))
    return prompt_month_quotes.select(
        lit(GAS_CURVE_TAGS["lbl"]).alias("lbl"), *QUOTE_COLUMNS
    )


def heat_rate_north(spark: SparkSession, source: Source) -> DataFrame:
    """Return prompt-month quotes for the north heat rate contract."""
    return prompt_quotes(spark, source, contract=NORTH_HEAT_RATE)


def heat_rate_west(spark: SparkSession, source: Source) -> DataFrame:
    """Return prompt-month quotes for the west heat rate contract."""
    return prompt_quotes(spark, source, contract=WEST_HEAT_RATE)


def gas_heat_rate(
    spark: SparkSession,
    source: Source,
    *,
    contract: str = NORTH_HEAT_RATE,
    traded_after: date = GAS_HISTORY_AFTER,
) -> DataFrame:
    """Return the prompt-month gas price and heat rate for the dates in `gas_nearby_months` that have both.

    The heat rate is pivoted together with the three nearby gas months, so the settlements are scanned only once.
    """
    gas_curves = select_curves(spark, source, **BENCHMARK_GAS).withColumn(
        "is_gas", lit(True)
    )
    heat_rate_curves = select_curves(spark, source, contract=contract).withColumn(
        "is_gas", lit(False)
    )
    quotes = get_curve_quotes(
        spark,
        source,
        gas_curves.unionByName(heat_rate_curves),
        traded_after=traded_after,
    )
    month_conditions = nearby_month_conditions()
    pivot_conditions = {
        name: col("is_gas") & condition for name, condition in month_conditions.items()
    }
    pivot_conditions["hr"] = ~col("is_gas") & month_conditions["prompt_price"]
    return pivot_by_conditions(
        quotes, ["trade_date"], "settlement_price", pivot_conditions
    ).select(
        "trade_date",
        delivery_month("trade_date", 1).alias("strip"),
        col("prompt_price").alias("gas_price"),
        "hr",
    )
