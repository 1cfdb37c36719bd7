"""Upsert new and corrected prices into the current prices table."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    lit,
    make_date,
    pmod,
    xxhash64,
)

from hubspread.operators.resample import MONTH, Grain
from hubspread.operators.reshape import latest
from hubspread.operators.tasks import repartition_by_range
from hubspread.sources.deliveries import Deliveries, checksum
from hubspread.sources.stored_table import StoredTable, partition_by_period
from hubspread.sources.tables import Source
from hubspread.sources.workspace import new_scratch_path

# File paths are hashed into this many tags to bound each batch's tag list. Collisions only cause extra file reads.
_NUM_FILE_TAGS = 65_536


class _Batch(NamedTuple):
    """Metadata for one `loaded_at` year: the checksum of its rows and the tags of its source files."""

    year: int
    checksum: str
    file_tags: list[int]

    @property
    def name(self) -> str:
        return f"loads of {self.year}"

    def holds(self, time_col: str) -> Column:
        """Return whether `time_col` is in this year. Spark does not prune Parquet row groups on `timestamp_ntz`."""
        start = make_date(lit(self.year), lit(1), lit(1))
        start, end = (
            day.cast("timestamp_ntz") for day in (start, add_months(start, 12))
        )
        return (col(time_col) >= start) & (col(time_col) < end)


def current_prices(
    spark: SparkSession, output_dir: str, grain: Grain = MONTH
) -> StoredTable:
    """Return the stored table of the latest price per curve and start time, partitioned by `grain`."""
    schema = "curve_id bigint, start_time timestamp_ntz, value double, loaded_at timestamp_ntz"
    return StoredTable(
        spark,
        f"{output_dir}/current_prices",
        schema,
        partition_by_period("start_time", grain),
        last_loaded,
    )


def price_corrections_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    grain: Grain = MONTH,
) -> DataFrame:
    """Upsert new price deliveries into `current_prices`, one batch per `loaded_at` year, and return the table.

    Deliveries fully processed by an earlier run are skipped. Each batch's checksum is recorded, so an interrupted
    run resumes at the first unapplied batch. The table is merge-on-read: a batch appends only its own latest rows,
    which supersede older ones at read time and replace them permanently when the partition is next compacted.
    """
    table = current_prices(
        spark, output_dir or new_scratch_path(spark, "current-prices"), grain
    )
    deliveries = Deliveries(spark, source, "prices", f"{table.path}/ledgers")
    saved_progress = table.progress()
    if saved_progress.get("ledger") == deliveries.digest:
        return table.read()

    prices = deliveries.read_since(saved_progress.get("ledger")).withColumn(
        "year", F.year("loaded_at")
    )
    file_tag = lit(0) if isinstance(source, Mapping) else _file_tag(prices)
    batch_metadata = prices.groupBy("year").agg(checksum(prices), collect_set(file_tag))
    batches = sorted(_Batch(*row) for row in batch_metadata.collect())
    pending_batches = [
        batch for batch in batches if saved_progress.get(batch.name) != batch.checksum
    ]
    deliveries.record()
    final_progress = {"ledger": deliveries.digest}
    if not pending_batches:
        table.record(final_progress)
        return table.read()

    for batch in pending_batches:
        progress = {batch.name: batch.checksum} | (
            final_progress if batch is pending_batches[-1] else {}
        )
        batch_prices = prices.filter(
            file_tag.isin(batch.file_tags) & batch.holds("loaded_at")
        )
        table.append(last_loaded(batch_prices), progress, gathered=True)
    return table.read()


def last_loaded(prices: DataFrame) -> DataFrame:
    """Deduplicate to the last loaded price per curve and start time, even if null; ties go to the highest value."""
    return latest(
        repartition_by_range(prices, "start_time", "curve_id"),
        ["curve_id", "start_time"],
        ["loaded_at", "value"],
    )


def _file_tag(df: DataFrame) -> Column:
    """Hash each row's source file path to a tag for file pruning; return 0 if file metadata is unavailable."""
    try:
        path = df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return lit(0)
    return pmod(xxhash64(path), lit(_NUM_FILE_TAGS))
