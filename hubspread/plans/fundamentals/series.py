"""Reports that cover every load, weather and renewable series."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, hour, isnotnull, lit, month

from hubspread.functions.market_time import day_of
from hubspread.market import NORMAL_YEARS
from hubspread.operators.decay import span_to_half_life, with_ewm_means
from hubspread.operators.joins import join_catalogue
from hubspread.operators.resample import (
    GRAINS,
    MONTH,
    Grain,
    fill_missing_periods,
    period_means,
)
from hubspread.operators.windows import seasonal_normal, with_trailing_stats
from hubspread.sources.tables import Source, read_table
from hubspread.sources.warehouse import read_with_month


def catalogued_series(spark: SparkSession, source: Source) -> DataFrame:
    """Join series values to the catalogue to add `series_type`, dropping unmatched series."""
    series = read_table(spark, source, "series")
    return join_catalogue(
        series, read_table(spark, source, "series_curves"), "series_id"
    )


def readings(
    spark: SparkSession, source: Source, *, keep_null: bool = False
) -> DataFrame:
    """Return one `reading` per series and timestamp, averaging duplicates and revisions."""
    series = read_table(spark, source, "series")
    if not keep_null:
        series = series.filter(col("value").isNotNull())
    return series.groupBy("series_id", "start_time").agg(avg("value").alias("reading"))


def series_calendar_resample(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, mean and sum of each series by day, week and month, including empty periods.

    All three grains are rolled up from one daily aggregation.
    """
    daily_totals = (
        readings(spark, source)
        .groupBy("series_id", day_of("start_time").alias("date"))
        .agg(count("*").alias("readings"), F.sum("reading").alias("total"))
    )

    def resample_to_grain(grain: Grain) -> DataFrame:
        period_totals = daily_totals.groupBy(
            "series_id", grain.end_of("date").alias(grain.label)
        ).agg(F.sum("readings").alias("readings"), F.sum("total").alias("total"))
        return fill_missing_periods(period_totals, grain, ["series_id"]).select(
            "series_id",
            lit(grain.name).alias("grain"),
            col(grain.label).alias("period_end"),
            "readings",
            (col("total") / col("readings")).alias("mean_value"),
            "total",
        )

    return reduce(DataFrame.unionByName, map(resample_to_grain, GRAINS)).fillna(
        {"readings": 0, "total": 0.0}
    )


def series_rolling_mean(
    spark: SparkSession, source: Source, *, rows: int = 15
) -> DataFrame:
    """Return each reading with its series' trailing mean over `rows` rows and running total."""
    series = readings(spark, source, keep_null=True)
    trailing_stats = with_trailing_stats(
        series, ["series_id"], "start_time", "reading", rows
    )
    return trailing_stats.withColumnRenamed("trailing_mean", f"mean_{rows}")


def series_ewm_mean(
    spark: SparkSession, source: Source, *, span: int = 15
) -> DataFrame:
    """Return each reading with its series' exponentially weighted mean, comparable to a `span`-row rolling mean.

    Unlike `series_rolling_mean`, the mean is defined from the first row and responds to changes immediately.
    """
    series = read_with_month(spark, source, "series").filter(isnotnull("value"))
    series = series.groupBy("series_id", "month", "start_time").agg(
        avg("value").alias("reading")
    )
    ewm_cols = {"ewm_mean": "reading"}
    half_life = span_to_half_life(span)
    return with_ewm_means(
        series, ["series_id"], "month", "start_time", ewm_cols, half_life
    ).drop("month")


def series_seasonal_normal(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each series' monthly mean with its five-year mean for the same calendar month."""
    series = readings(spark, source).withColumnRenamed("reading", "monthly_mean")
    return (
        period_means(series, "start_time", MONTH, ["monthly_mean"], ["series_id"])
        .withColumn(
            "five_year_mean",
            seasonal_normal("monthly_mean", "month_end", NORMAL_YEARS, ["series_id"]),
        )
        .withColumn("delta", col("monthly_mean") - col("five_year_mean"))
    )


def series_hourly_anomaly(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each reading's deviation from its series' mean for the same month and hour of day, across all years.

    Partitioning by month and hour splits even the longest series into 288 window partitions.
    """
    month_hour_window = Window.partitionBy(
        "series_id", month("start_time"), hour("start_time")
    )
    return (
        readings(spark, source)
        .withColumns(
            {
                "usual": avg("reading").over(month_hour_window),
                "peers": count("*").over(month_hour_window),
            }
        )
        .withColumn("anomaly", col("reading") - col("usual"))
    )
