"""Track the deliveries of an input table so that jobs can read it incrementally.

Each run stores its delivery IDs in a Parquet ledger keyed by a digest of those IDs. A job's checkpoint holds only the
digest, and the next run finds new deliveries with an anti-join, so neither grows with the number of files.
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from hubspread.functions.market_time import day_of
from hubspread.operators.joins import broadcast_if_few_rows
from hubspread.sources import files, footers
from hubspread.sources.schemas import SCHEMAS, conform_to_schema
from hubspread.sources.sinks import (
    current_version_dir,
    has_committed_version,
    write_table,
)
from hubspread.sources.tables import Source, read_table, table_path

# Maximum number of file paths passed directly to the reader. Above this, scan the table and filter with a semi-join.
MAX_NAMED_PARTS = 10_000


def checksum(rows: DataFrame) -> Column:
    """Return an aggregate expression that computes an order-independent checksum of `rows`."""
    hash_sum = F.sum(xxhash64(*rows.columns).cast("decimal(20, 0)"))
    return concat_ws(":", count("*").cast("string"), hash_sum.cast("string"))


class Deliveries:
    """A snapshot of the deliveries of a table with a `loaded_at` column. A modified delivery gets a new ID.

    For a directory source, each file is a delivery, identified by path, size and modification time without being
    opened. A DataFrame has no file metadata, so it is scanned: each load date is a delivery, identified by its
    checksum. `digest` identifies the current snapshot, and `ledgers` is the directory that `record` writes it to.
    """

    def __init__(
        self, spark: SparkSession, source: Source, table: str, ledgers: str
    ) -> None:
        self._spark = spark
        self._source = source
        self._table = table
        self._ledgers = ledgers
        if isinstance(source, Mapping):
            df = read_table(spark, source, table)
            checksums_df = df.groupBy(day_of("loaded_at").alias("day")).agg(
                checksum(df).alias("id")
            )
            # One row per day is small enough to collect, which avoids rescanning the table on every use.
            self._parts = spark.createDataFrame(
                checksums_df.toArrow(), checksums_df.schema
            )
        else:
            files_df = footers.list_file_metadata(spark, table_path(source, table))
            delivery_id = F.hex(xxhash64("path", "length", "modificationTime"))
            self._parts = files_df.withColumns(
                {"id": delivery_id, "file": _source_file_id()}
            )
        ids_df = self._parts.select("id")
        self.digest = hashlib.sha256(
            ids_df.agg(checksum(ids_df)).first()[0].encode()
        ).hexdigest()

    def record(self) -> None:
        """Write the ledger of current deliveries. Call this before saving `digest` to a checkpoint."""
        if not has_committed_version(self._spark, self._ledgers, self.digest):
            write_table(
                self._parts.select("id").hint("rebalance"), self._ledgers, self.digest
            )

    def include(self, digest: str) -> bool:
        """Return whether every delivery in the given ledger is still present and unchanged."""
        return (
            digest == self.digest
            or self._ledger(digest).join(self._parts, "id", "left_anti").isEmpty()
        )

    def read(self, digest: str | None = None) -> DataFrame:
        """Read the deliveries in the given ledger, or all by default. Raise `SchemaError` for an invalid file."""
        return self._rows_of(
            self._parts
            if digest in (None, self.digest)
            else self._against(digest, "left_semi")
        )

    def read_since(self, digest: str | None) -> DataFrame:
        """Like `read`, but for deliveries not in the given ledger. Read all of them if `digest` is None."""
        return self._rows_of(
            self._parts if digest is None else self._against(digest, "left_anti")
        )

    def _ledger(self, digest: str) -> DataFrame:
        return self._spark.read.schema("id string").parquet(
            current_version_dir(self._spark, self._ledgers, digest)
        )

    def _against(self, digest: str, join_type: str) -> DataFrame:
        return self._parts.join(
            broadcast_if_few_rows(self._ledger(digest)), "id", join_type
        )

    def _rows_of(self, deliveries_df: DataFrame) -> DataFrame:
        if isinstance(self._source, Mapping):
            load_dates = [day for (day,) in deliveries_df.select("day").collect()]
            return read_table(self._spark, self._source, self._table).filter(
                day_of("loaded_at").isin(load_dates)
            )
        table_dir = table_path(self._source, self._table)
        reader = self._spark.read.schema(SCHEMAS[self._table])
        paths = [
            path for (path,) in deliveries_df.select("path").take(MAX_NAMED_PARTS + 1)
        ]
        is_partitioned = paths and footers.get_partition_columns(paths[0], self._table)
        reader = (
            reader.option("basePath", table_dir)
            if is_partitioned
            else reader.option("recursiveFileLookup", True)
        )
        if len(paths) <= MAX_NAMED_PARTS:
            footers.check_files(self._spark, paths, self._table)
            return conform_to_schema(
                reader.parquet(*map(files.escaped, paths)), self._table
            )

        footers.check_listing(deliveries_df, self._table)
        # Filtering on modification time lets Spark prune older files without opening them.
        min_mtime = timestamp_micros(
            lit(deliveries_df.agg(unix_micros(F.min("modificationTime"))).first()[0])
        )
        df = reader.parquet(table_dir).filter(
            col("_metadata.file_modification_time") >= min_mtime
        )
        ids_df = broadcast_if_few_rows(deliveries_df.select("file"))
        return conform_to_schema(
            df.withColumn("file", _source_file_id()).join(ids_df, "file", "left_semi"),
            self._table,
        )


def _source_file_id() -> Column:
    return xxhash64("_metadata.file_path")
