"""Point-in-time gas storage data, as available on each trade date.

`storage_vs_normal` is retrospective: it joins reports on their exact date and backfills from later months. To avoid
look-ahead bias, a price model needs the latest published report, whether or not report and trade dates align.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, date_add

from hubspread.market import BENCHMARK_GAS
from hubspread.operators.asof import MAX_BUCKET_WIDTH, asof_join
from hubspread.plans.forwards.gas import GAS_HISTORY_AFTER
from hubspread.plans.forwards.quotes import get_curve_quotes, select_curves
from hubspread.sources.tables import Source, read_table

# A 52-week offset preserves the weekday, and a tolerance of one week either way allows for a missing report.
_YEAR_DAYS, _WEEK = 364, timedelta(days=7)


def storage_yearly_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean national `inventory` and its year-over-year `yearly_change` for each report date.

    The baseline is the report nearest to 52 weeks before, with ties going to the earlier report. The change is null
    if no report falls within a week of that date.
    """
    reports = read_table(spark, source, "gas_inventory").dropna().groupBy("report_date")
    reports = reports.agg(avg("inventory").alias("inventory"))
    prior_year = reports.select(
        date_add("report_date", _YEAR_DAYS).alias("due"),
        col("inventory").alias("year_ago"),
    )
    joined = asof_join(
        reports,
        prior_year,
        "report_date",
        "due",
        direction="nearest",
        tolerance=_WEEK,
        bucket=MAX_BUCKET_WIDTH,
    )
    return joined.select(
        *reports.columns, (col("inventory") - col("year_ago")).alias("yearly_change")
    )


def gas_quotes_with_storage(
    spark: SparkSession,
    source: Source,
    *,
    release_days: int = 6,
    max_age_days: int = 14
) -> DataFrame:
    """As-of join each `gas_forward_curve` quote to the latest `storage_yearly_change` published by its trade date.

    A report is published `release_days` after its date and becomes stale `max_age_days` later. Quotes without a
    current report are kept with nulls. Reports have no load timestamp, so a restated week uses the mean of its values.
    """
    quotes = get_curve_quotes(
        spark,
        source,
        select_curves(spark, source, **BENCHMARK_GAS),
        traded_after=GAS_HISTORY_AFTER,
    )
    quotes = quotes.select("curve_id", "trade_date", "strip", "settlement_price")
    reports = storage_yearly_change(spark, source).withColumn(
        "released", date_add("report_date", release_days)
    )
    return asof_join(
        quotes, reports, "trade_date", "released", tolerance=timedelta(max_age_days)
    ).drop("released")
