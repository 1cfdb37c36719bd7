"""Compare lake curves with the benchmark curve of each feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from hubspread.functions.columns import any_of
from hubspread.market import LAKE_BENCHMARKS
from hubspread.operators.joins import align
from hubspread.sources.tables import Source, read_table

_TIME_KEYS = ("reference_date", "target_time")


def lake_benchmark_comparison(
    spark: SparkSession,
    source: Source,
    *,
    benchmarks: Mapping[str, str] = LAKE_BENCHMARKS
) -> DataFrame:
    """Compare each non-benchmark curve's mean reading with its feed's benchmark (price basis or system output share).

    The join is null-safe on date and time, so settlements, which have no reference date, still match their benchmark.
    """
    curves = read_table(spark, source, "lake_curves").filter(
        col("feed").isin(list(benchmarks))
    )
    # Sum as decimals before casting, so values that cancel out give a benchmark of exactly 0.
    grouped = curves.dropna(subset=["curve_key", "value"]).groupBy(
        "feed", "curve_key", *_TIME_KEYS
    )
    readings = grouped.agg(
        (F.sum("value").cast("double") / count("*")).alias("reading")
    )
    is_benchmark = any_of(
        (col("feed") == feed) & (col("curve_key") == key)
        for feed, key in benchmarks.items()
    )
    benchmark_readings = readings.filter(is_benchmark).select(
        "feed", *_TIME_KEYS, col("reading").alias("benchmark")
    )
    return align(
        readings.filter(~is_benchmark),
        benchmark_readings,
        ["feed", *_TIME_KEYS],
        match_nulls=True,
    ).select(
        "feed",
        "curve_key",
        *_TIME_KEYS,
        "reading",
        "benchmark",
        (col("reading") - col("benchmark")).alias("difference"),
        try_divide("reading", "benchmark").alias("ratio"),
    )
