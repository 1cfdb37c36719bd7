"""North hub power futures."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    col,
    datediff,
    explode,
    lit,
    posexplode,
    when,
)

from hubspread.functions.market_time import is_weekend
from hubspread.market import (
    NORTH_POWER_CONTRACTS,
    POWER_CURVE_TAGS,
    WEEKDAY_POWER,
    WEEKEND_POWER,
)
from hubspread.plans.forwards.quotes import (
    QUOTE_COLUMNS,
    get_curve_quotes,
    select_curves,
)
from hubspread.sources.schemas import CURVE_NAME_COLUMNS
from hubspread.sources.tables import Source

# Exclusive lower bound on the trade date of daily power quotes, and the default as-of date for the studies.
DAILY_HISTORY_AFTER = date(2018, 1, 1)
STUDY_DATE = date(2023, 2, 8)

# Days between the quote date and delivery for the weekend contract, independent of the weekday lead time.
WEEKEND_LEAD_DAYS = 4


def power_forward_curve(
    spark: SparkSession,
    source: Source,
    *,
    contracts: Sequence[str] = NORTH_POWER_CONTRACTS,
    traded_after: date | None = date(2017, 1, 1),
) -> DataFrame:
    """Return decoded, tagged north power quotes after `traded_after`, or the full history if it is None."""
    curves = select_curves(spark, source, contract=contracts)
    tags = [lit(value).alias(name) for name, value in POWER_CURVE_TAGS.items()]
    return get_curve_quotes(
        spark, source, curves, CURVE_NAME_COLUMNS, traded_after
    ).select(*tags, *QUOTE_COLUMNS)


def term_structure(
    spark: SparkSession,
    source: Source,
    *,
    contract: str = WEEKDAY_POWER,
    entry_date: date = STUDY_DATE,
    first_window: int = 4,
    second_window: int = 10,
    days_ahead: int = 28,
) -> DataFrame:
    """Return three trade date snapshots of a contract's forward curve over the next `days_ahead` days.

    Snapshot 0 is the day before `entry_date`, snapshot 1 is `first_window` days earlier, and snapshot 2 is
    another `second_window` days earlier. A snapshot date without trades has no rows.
    """
    latest_date = entry_date - timedelta(days=1)
    trade_dates = [
        latest_date - timedelta(days=offset)
        for offset in (0, first_window, first_window + second_window)
    ]
    curves = select_curves(spark, source, contract=contract).filter(
        col("strip").between(latest_date, latest_date + timedelta(days=days_ahead))
    )
    return (
        get_curve_quotes(spark, source, curves)
        .filter(col("trade_date").isin(trade_dates))
        .select("*", posexplode(lit(trade_dates)).alias("snapshot", "snapshot_date"))
        .filter(col("trade_date") == col("snapshot_date"))
        .select("snapshot", "trade_date", "strip", "settlement_price")
    )


def forward_at_lead(
    spark: SparkSession,
    source: Source,
    *,
    lead_days: int = 14,
    weekend_lead_days: int = WEEKEND_LEAD_DAYS,
    as_of: date = STUDY_DATE,
) -> DataFrame:
    """Return each delivery day's forward price as quoted `lead_days` earlier, sorted by delivery date.

    Trading days use the weekday contract. Non-trading Saturdays and Sundays before `as_of` use the weekend
    contract, quoted `weekend_lead_days` earlier. Weekday holidays are omitted.
    """
    forwards = forwards_at_leads(spark, source, [lead_days], weekend_lead_days, as_of)
    return forwards.drop("lead_days").orderBy("delivery_date")


def forwards_at_leads(
    spark: SparkSession,
    source: Source,
    lead_times: Sequence[int],
    weekend_lead_days: int,
    as_of: date,
) -> DataFrame:
    """Return the `forward_at_lead` rows for multiple lead times, identified by the `lead_days` column."""
    curves = select_curves(spark, source, contract=[WEEKDAY_POWER, WEEKEND_POWER])
    quotes = get_curve_quotes(spark, source, curves, ["contract"], DAILY_HISTORY_AFTER)
    is_weekday_contract = col("contract") == WEEKDAY_POWER
    lead_time = datediff("strip", "trade_date")
    is_weekend_quote = (
        (lead_time == weekend_lead_days) & is_weekend("strip") & (col("strip") < as_of)
    )
    matches_lead = when(
        is_weekday_contract, lead_time.isin(list(lead_times))
    ).otherwise(is_weekend_quote)

    # Quotes at other lead times only identify trading days, so aggregate them to one row per contract and day.
    daily_quotes = quotes.groupBy(
        "contract",
        col("trade_date").alias("quote_date"),
        when(matches_lead, col("strip")).alias("strip"),
    ).agg(avg("settlement_price").alias("settlement_price"))

    # Explode by quote and delivery date so a delivery day shares a window partition with that day's trades.
    exploded = daily_quotes.select(
        "*", explode(array_distinct(array("quote_date", "strip"))).alias("day")
    )
    is_traded = is_weekday_contract & (col("quote_date") == col("day"))
    delivery_prices = (
        exploded.filter(col("day").isNotNull())
        .withColumn("trading_day", bool_or(is_traded).over(Window.partitionBy("day")))
        .filter(
            (col("strip") == col("day")) & (col("trading_day") == is_weekday_contract)
        )
    )
    applicable_leads = when(
        is_weekday_contract, array(datediff("strip", "quote_date"))
    ).otherwise(lit(list(lead_times)))
    return delivery_prices.select(
        explode(applicable_leads).alias("lead_days"),
        col("day").alias("delivery_date"),
        "contract",
        "quote_date",
        "settlement_price",
    )
