"""Incremental replication of a lake query to Parquet, without refetching its history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hubspread.sources.flight import Connect, read_query_stream


class LakeMirror:
    """Replicates a growing Flight query to `output_dir` exactly once. See `read_query_stream` for the arguments.

    Spark's checkpoint stores the offset and its file sink logs the committed files, so a failure at any point neither
    loses nor duplicates rows. Read the replica through Spark, because other readers ignore the sink's metadata log.
    """

    def __init__(
        self,
        spark: SparkSession,
        connect: Connect,
        query: str,
        output_dir: str,
        *,
        cursor: str,
        slices: int = 8,
        strict: bool = True,
    ) -> None:
        self._rows = read_query_stream(
            spark, connect, query, cursor, slices=slices, strict=strict
        )
        self._table = f"{output_dir}/rows"
        self._checkpoint = f"{output_dir}/checkpoint"

    def start(self, interval: str) -> StreamingQuery:
        """Poll for new rows at an `interval` such as "5 minutes", until the returned query is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process one batch (the interrupted batch if there is one, otherwise all new rows) and return the `result`."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            self._table
        )

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self._rows.writeStream.trigger(**trigger)
        return writer.start(self._table, "parquet", checkpointLocation=self._checkpoint)
