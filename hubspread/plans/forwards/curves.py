"""Price history per futures curve. Each curve is aggregated to one row per day or month before windowing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    date_add,
    datediff,
    explode,
    expr,
    last_day,
    least,
    sequence,
    when,
)

from hubspread.functions.market_time import month_start
from hubspread.operators.joins import broadcast_if_few_rows
from hubspread.operators.resample import DAY, resample_mean
from hubspread.operators.reshape import latest
from hubspread.operators.windows import backfill, lead_value
from hubspread.sources.tables import Source, read_table

# A curve's mark is the settlement with the latest trade date, then the latest load time, then the highest price.
MARK_ORDER = ("trade_date", "loaded_at", "settlement_price")


def curve_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return one `price` per curve and trade date, averaging duplicates and corrections."""
    grouped = read_table(spark, source, "forward_prices").groupBy(
        "curve_id", "trade_date"
    )
    return grouped.agg(avg("settlement_price").alias("price"))


def forward_daily_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Resample each curve to calendar days, backfilling gaps from the next known price."""
    settlements = read_table(spark, source, "forward_prices").withColumnRenamed(
        "settlement_price", "price"
    )
    priced_day = when(col("price").isNotNull(), col("day"))
    return resample_mean(
        settlements, "trade_date", DAY, ["price"], ["curve_id"]
    ).withColumns(
        {
            "filled_price": backfill("price", "day", ["curve_id"]),
            "filled_from": backfill(priced_day, "day", ["curve_id"]),
        }
    )


def forward_price_lead(
    spark: SparkSession, source: Source, *, rows: int = 14
) -> DataFrame:
    """Return each curve's daily price, its price `rows` trade dates later, and the change between them."""
    return (
        curve_days(spark, source)
        .withColumns(
            {
                "lead_date": lead_value("trade_date", rows, "trade_date", ["curve_id"]),
                "lead_price": lead_value("price", rows, "trade_date", ["curve_id"]),
            }
        )
        .withColumn("price_change", col("lead_price") - col("price"))
    )


def forward_month_end_marks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each active curve's latest settlement as of each month end, and its staleness in days.

    A curve is active from its first trade until it expires or the data ends. Each month's last quote is
    forward-filled to every month end until the next quote, which gives an as-of lookup without a range join.
    """
    curves = read_table(spark, source, "forward_curves").select(
        "curve_id", "expiration_date"
    )
    settlements = read_table(spark, source, "forward_prices").filter(
        col("settlement_price").isNotNull()
    )
    monthly = latest(
        settlements.withColumn("month", month_start("trade_date")),
        ["curve_id", "month"],
        MARK_ORDER,
    )
    quotes = monthly.join(broadcast_if_few_rows(curves), "curve_id")

    last_active_day = least("expiration_date", quotes.agg(F.max("trade_date")).scalar())
    cutoff_month = least(
        lead_value("month", 1, "month", ["curve_id"]),
        month_start(date_add(last_active_day, 1)),
    )
    months = sequence("month", "last_month", expr("INTERVAL 1 MONTH"))
    return (
        quotes.withColumn("last_month", add_months(cutoff_month, -1))
        .filter(col("month") <= col("last_month"))
        .withColumn("marked_month", explode(months))
        .select(
            "curve_id",
            last_day("marked_month").alias("month_end"),
            col("trade_date").alias("quote_date"),
            col("settlement_price").alias("mark"),
        )
        .withColumn("stale_days", datediff("month_end", "quote_date"))
    )
