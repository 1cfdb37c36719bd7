"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from urllib.parse import unquote

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hubspread.operators.resample import Grain
from hubspread.sources import files
from hubspread.sources.footers import check_files
from hubspread.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from hubspread.sources.stored_table import StoredTable, partition_by_period

FILES_PER_BATCH = 1000
SOURCE_FILE_COLUMN = "landed_file"
FILE_START_COLUMN = "opens_file"


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land in `folder` with the declared schema of `table`, plus source file metadata."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    metadata = {
        SOURCE_FILE_COLUMN: col("_metadata.file_path"),
        FILE_START_COLUMN: col("_metadata.row_index") == 0,
    }
    return reader.parquet(folder).withColumns(metadata)


def is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, since Spark may replay it after a restart."""
    return table.progress().get("batch", -1) >= batch_id


def create_side_output(
    spark: SparkSession, path: str, grain: Grain, extra_ddl: str = ""
) -> StoredTable:
    """Create a side output table for the prices that a stream rejects, partitioned by load time."""
    return StoredTable(
        spark,
        path,
        SCHEMAS["prices"].toDDL() + extra_ddl,
        partition_by_period("loaded_at", grain),
    )


def is_late(max_delay: timedelta) -> Column:
    """Return whether a row was loaded more than `max_delay` after its start time, regardless of its batch."""
    return col("loaded_at") > col("start_time") + max_delay


class StreamJob(ABC):
    """Base class for jobs that incrementally update `table` from a stream of `input_table`.

    The checkpoint is stored in the table's directory, because batch IDs are meaningless without it. An input file
    that does not match the declared schema fails the stream before any of its batch is written.
    """

    input_table: str
    table: StoredTable
    _refusal: SchemaError | None = None

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the stream's progress and state."""
        return f"{self.table.path}/checkpoint"

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Update `table` last, since it commits the batch ID; earlier steps may be retried."""

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job on any stream of its input table, e.g. with `processingTime="5 minutes"`."""
        if self.table.progress() and not files.exists(
            stream_df.sparkSession, self.checkpoint
        ):
            raise FileNotFoundError(
                f"The checkpoint {self.checkpoint} is gone; replay the stream into a new folder"
            )
        self._refusal = None
        writer = self._writer(stream_df)
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        query = self.start(stream_df, availableNow=True)
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            if self._refusal:
                raise self._refusal from error
            raise
        return self.result()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply_once)

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(self.table, batch_id):
            return
        with self._noting_refusal():
            conformed_df = conform_to_schema(batch_df, self.input_table)
            self._check_landed_files(batch_df)
        self.apply(conformed_df, batch_id)

    def _check_landed_files(self, batch_df: DataFrame) -> None:
        if SOURCE_FILE_COLUMN in batch_df.columns:
            paths = [
                unquote(uri)
                for (uri,) in batch_df.select(SOURCE_FILE_COLUMN)
                .dropna()
                .distinct()
                .collect()
            ]
            check_files(batch_df.sparkSession, paths, self.input_table)

    @contextmanager
    def _noting_refusal(self) -> Iterator[None]:
        try:
            yield
        except SchemaError as error:
            # Spark propagates only the error message, so save the exception for `catch_up` to re-raise.
            self._refusal = error
            raise
