"""Wind and solar capture prices by settlement point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from hubspread.functions.market_time import month_end
from hubspread.market import REAL_TIME, RENEWABLE_FUELS
from hubspread.plans.fundamentals.load import system_hours
from hubspread.plans.spot.prices import point_hours, read_price_tables
from hubspread.sources.tables import Source


def node_capture_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each point's monthly mean real-time price, both flat and weighted by system wind and solar output.

    The capture rate is the weighted price divided by the flat price; below 1, the fuel tends to generate when local
    prices are low. All metrics use the same hours: those with a price and both wind and solar output.
    """
    fuels = list(RENEWABLE_FUELS.values())
    generation = system_hours(spark, source).dropna(
        subset=[f"{fuel}_mw" for fuel in fuels]
    )
    capture_prices = [
        try_divide(
            F.sum(col("rt_price") * col(f"{fuel}_mw")), F.sum(f"{fuel}_mw")
        ).alias(f"{fuel}_price")
        for fuel in fuels
    ]
    return (
        point_hours(*read_price_tables(spark, source), [REAL_TIME])
        .join(generation, "hour_start")
        .groupBy("settlement_point", month_end("hour_start").alias("month_end"))
        .agg(
            count("*").alias("hours"),
            avg("rt_price").alias("flat_price"),
            *capture_prices,
        )
        .withColumns(
            {
                f"{fuel}_capture_rate": try_divide(f"{fuel}_price", "flat_price")
                for fuel in fuels
            }
        )
    )
