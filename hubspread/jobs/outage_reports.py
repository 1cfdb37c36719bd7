"""Ingest outage postings from CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull, least, struct, when
from pyspark.sql.types import StructType

from hubspread.plans.fundamentals.outages import category_totals
from hubspread.sources.schemas import OUTAGE_COLUMNS, SCHEMAS, nans_to_null
from hubspread.sources.sinks import write_table
from hubspread.sources.workspace import new_scratch_path, staged

# Hour ending 25 is the repeated hour when daylight saving time ends.
LAST_HOUR_ENDING = 25
_HOUR_KEYS = ["report_date", "hour_ending"]


def ingest_outage_reports(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write each hour's latest posting to `latest_postings` and invalid rows to `quarantine`.

    `folder` contains CSV files with the header and columns of the outage table. Both tables are rebuilt from
    all its files, so reruns are idempotent. Returns the `latest_postings` table.
    """
    output_dir = output_dir or new_scratch_path(spark, "outage-reports")
    with staged(
        read_postings(spark, folder).withColumn("reason", _rejection_reason()),
        "postings",
    ) as postings:
        write_table(
            postings.filter(col("reason").isNotNull()), output_dir, "quarantine"
        )
        return write_table(
            latest_postings(postings.filter(isnull("reason"))),
            output_dir,
            "latest_postings",
        )


def read_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Read postings with the declared schema, capturing corrupt records in `malformed_line`.

    The read fails if a file's header does not match the schema, since its columns would be misaligned.
    """
    schema = StructType(list(SCHEMAS["outage_capacity"])).add(
        "malformed_line", "string"
    )
    postings = spark.read.csv(
        folder,
        schema,
        header=True,
        enforceSchema=False,
        columnNameOfCorruptRecord="malformed_line",
    )
    return nans_to_null(postings)


def latest_postings(postings: DataFrame) -> DataFrame:
    """Return each hour's posting count and the category totals of its latest load, averaged across zones."""
    per_load = postings.groupBy(*_HOUR_KEYS, "loaded_at").agg(
        count("*").alias("postings"),
        *[avg(name).alias(name) for name in OUTAGE_COLUMNS]
    )
    last_load = F.max(struct("loaded_at", *category_totals()))
    per_hour = per_load.groupBy(*_HOUR_KEYS).agg(
        F.sum("postings").alias("postings"), last_load.alias("last_load")
    )
    return per_hour.select(*_HOUR_KEYS, "postings", "last_load.*")


def _rejection_reason() -> Column:
    return (
        when(col("malformed_line").isNotNull(), "malformed")
        .when(
            isnull("report_date") | isnull("hour_ending") | isnull("loaded_at"),
            "missing_key",
        )
        .when(~col("hour_ending").between(1, LAST_HOUR_ENDING), "bad_hour_ending")
        .when(least(*OUTAGE_COLUMNS) < 0, "negative_mw")
    )
