"""Price version history (SCD Type 2) for point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, row_number

from hubspread.functions.market_time import month_start, timestamp_ntz_lit
from hubspread.operators.tasks import repartition_by_range
from hubspread.sources.sinks import current_version_dir, write_table
from hubspread.sources.tables import Source, validate_table_schemas, read_table
from hubspread.sources.workspace import new_scratch_path

_TABLE = "price_versions"
_SCHEMA = (
    "curve_id bigint, start_time timestamp_ntz, version int, value double,"
    " valid_from timestamp_ntz, valid_to timestamp_ntz, opened_in date"
)


def price_version_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each price with its validity interval (SCD Type 2).

    A load creates a version if it changes the value, including to or from null; ties on `loaded_at` go to the
    highest value. `valid_to` is exclusive, and null for the current version. The table is partitioned by the month
    of `valid_from`.
    """
    validate_table_schemas(spark, source, ["prices"])
    # `loaded_at` is close to `start_time`, so this single shuffle also clusters rows by output partition.
    prices = repartition_by_range(
        read_table(spark, source, "prices"), "start_time", "curve_id"
    )
    prices_by_load = prices.groupBy("curve_id", "start_time", "loaded_at")
    window = Window.partitionBy("curve_id", "start_time").orderBy("loaded_at")
    is_new_version = (row_number().over(window) == 1) | ~col("value").eqNullSafe(
        lag("value").over(window)
    )
    changes = (
        prices_by_load.agg(F.max("value").alias("value"))
        .withColumn("opens", is_new_version)
        .filter("opens")
    )
    versions = changes.select(
        "curve_id",
        "start_time",
        row_number().over(window).alias("version"),
        "value",
        col("loaded_at").alias("valid_from"),
        lead("loaded_at").over(window).alias("valid_to"),
        month_start("loaded_at").alias("opened_in"),
    )
    output_dir = output_dir or new_scratch_path(spark, "price-versions")
    return write_table(versions, output_dir, _TABLE, ["opened_in"], gathered=True).drop(
        "opened_in"
    )


def prices_as_of(spark: SparkSession, output_dir: str, as_of: datetime) -> DataFrame:
    """Return the price versions valid at `as_of`, using the `prices` schema so that any query can run on them."""
    as_of_ts = timestamp_ntz_lit(as_of)
    versions = spark.read.schema(_SCHEMA).parquet(
        current_version_dir(spark, output_dir, _TABLE)
    )
    candidates = versions.filter(
        (col("opened_in") <= month_start(as_of_ts)) & (col("valid_from") <= as_of_ts)
    )
    snapshot = candidates.filter(isnull("valid_to") | (col("valid_to") > as_of_ts))
    return snapshot.select(
        "curve_id", "start_time", "value", col("valid_from").alias("loaded_at")
    )
