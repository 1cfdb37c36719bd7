"""Common views of the futures tables, used as starting points for ad hoc analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, date_add, when

from hubspread.functions.market_time import (
    explode_date_range,
    delivery_month,
    is_weekend,
    month_start,
    seconds_between,
)
from hubspread.market import NORTH_HEAT_RATE, WEEKDAY_POWER, WEST_HEAT_RATE
from hubspread.operators.joins import join_catalogue
from hubspread.operators.ordering import sort_with_salted_ties
from hubspread.operators.resample import WEEK, resample_mean
from hubspread.plans.forwards.curves import curve_days
from hubspread.plans.forwards.power import power_forward_curve
from hubspread.plans.forwards.quotes import (
    IMPORT_NAMES,
    forward_quotes_decoded,
    get_decoded_curves,
    get_decoded_quotes,
)
from hubspread.sources.tables import Source, read_table


def power_settlements(
    spark: SparkSession, source: Source, *, traded_after: date | None = None
) -> DataFrame:
    """Return the trade date, strip, settlement price and contract of each north power quote."""
    quotes = power_forward_curve(spark, source, traded_after=traded_after)
    return quotes.select("trade_date", "strip", "settlement_price", "contract")


def heat_rate_curves(
    spark: SparkSession, source: Source, *, traded_after: date | None = None
) -> DataFrame:
    """Return quotes for both heat rate contracts across all delivery months, with the power curve tags."""
    return power_forward_curve(
        spark,
        source,
        contracts=[NORTH_HEAT_RATE, WEST_HEAT_RATE],
        traded_after=traded_after,
    )


def quote_listing(spark: SparkSession, source: Source) -> DataFrame:
    """Return all decoded quotes, sorted in settlement report order."""
    sort_keys = (
        "exchange",
        "product",
        "hub",
        "commodity",
        "strip",
        "contract",
        "trade_date",
    )
    settlements = read_table(spark, source, "forward_prices")
    return sort_with_salted_ties(
        forward_quotes_decoded(spark, source), *sort_keys, sized_like=settlements
    )


def expiry_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return all curves sorted by expiration date, nulls last."""
    curves = get_decoded_curves(spark, source, kinds=["contract"])
    return curves.orderBy(asc_nulls_last("expiration_date"), "curve_id")


def delivery_days(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each curve into its delivery dates: the strip date, through month end for monthly contracts."""
    last_day = when(col("contract_type") == "Monthly", F.last_day("strip")).otherwise(
        col("strip")
    )
    curves = get_decoded_curves(spark, source, kinds=["contract_type"])
    return curves.select(
        "curve_id", explode_date_range("strip", last_day).alias("delivery_date")
    )


def trading_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct trade dates for each contract."""
    return (
        get_decoded_quotes(spark, source, ["contract"])
        .select("contract", "trade_date")
        .distinct()
    )


def market_holidays(
    spark: SparkSession, source: Source, *, contract: str = WEEKDAY_POWER
) -> DataFrame:
    """Return the weekdays with no quotes between a benchmark contract's first and last trade dates."""
    trade_dates = (
        get_decoded_quotes(spark, source, [], contract=contract)
        .select(col("trade_date").alias("day"))
        .distinct()
    )
    date_bounds = trade_dates.agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    calendar = date_bounds.select(explode_date_range("first", "last").alias("day"))
    return calendar.filter(~is_weekend("day")).join(trade_dates, "day", "left_anti")


def import_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count quotes and import list entries for each quoted commodity, contract and exchange."""
    quote_counts = (
        get_decoded_quotes(spark, source, IMPORT_NAMES)
        .groupBy(*IMPORT_NAMES)
        .agg(count("*").alias("quotes"))
    )
    import_counts = (
        read_table(spark, source, "contract_imports")
        .groupBy(*IMPORT_NAMES)
        .agg(count("*").alias("entries"))
    )
    return join_catalogue(
        quote_counts, import_counts, list(IMPORT_NAMES), "left"
    ).fillna({"entries": 0})


def contract_monthly_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count quotes by contract and trade month."""
    quotes = get_decoded_quotes(spark, source, ["contract"])
    return quotes.groupBy("contract", month_start("trade_date").alias("month")).agg(
        count("*").alias("quotes")
    )


def continuous_prices(
    spark: SparkSession, source: Source, *, months_ahead: int = 1
) -> DataFrame:
    """Build a continuous daily price series for each monthly contract, rolling on the first of each month."""
    quotes = get_decoded_quotes(spark, source, ["contract"], contract_type="Monthly")
    nearby = quotes.filter(col("strip") == delivery_month("trade_date", months_ahead))
    return nearby.groupBy("contract", "trade_date", "strip").agg(
        avg("settlement_price").alias("price")
    )


def expiring_quotes(spark: SparkSession, source: Source, *, days: int = 7) -> DataFrame:
    """Return quotes in the roll period, from `days` days before their curve's expiration date through that date."""
    is_near_expiry = col("trade_date").between(
        date_add("expiration_date", -days), col("expiration_date")
    )
    quotes = get_decoded_quotes(spark, source, ["contract"]).filter(is_near_expiry)
    return quotes.select(
        "contract", "curve_id", "trade_date", "expiration_date", "settlement_price"
    )


def forward_weekly_change(
    spark: SparkSession, source: Source, *, days: int = 7
) -> DataFrame:
    """Compute each curve's price change over exactly `days` calendar days, where both dates have a price."""
    prices = curve_days(spark, source)
    lagged_prices = prices.select(
        "curve_id",
        date_add("trade_date", days).alias("trade_date"),
        col("price").alias("earlier_price"),
    )
    joined = prices.join(lagged_prices, ["curve_id", "trade_date"])
    return joined.withColumn("price_change", col("price") - col("earlier_price"))


def forward_weekly_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Resample each curve's daily prices to weekly means (Monday to Sunday), including empty weeks."""
    return resample_mean(
        curve_days(spark, source), "trade_date", WEEK, ["price"], ["curve_id"]
    )


def settlement_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the delay in seconds from the start of each trade date to its first and last settlement loads."""
    day_start = col("trade_date").cast("timestamp_ntz").alias("day_start")
    by_day = read_table(spark, source, "forward_prices").groupBy(day_start)
    load_times = by_day.agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")
    )
    delays = [
        seconds_between("day_start", column).alias(f"{column}_delay_seconds")
        for column in ("first", "last")
    ]
    return load_times.select("day_start", *delays)
