"""Streaming detection of price spike episodes, using Spark's state store and a watermark.

The query chains two stateful operators. The first tracks each spike's maximum price until the watermark passes its
event time, so duplicates and corrections count once. The second groups the finalized spikes into session windows and
emits an episode once it can no longer be extended. Both keep a few aggregates per key and evict the key afterwards,
so state size depends on the last few days of spikes rather than on the full history.
"""

import json
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    session_window,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hubspread.functions.columns import any_of
from hubspread.functions.market_time import MICROSECOND, epoch_micros
from hubspread.market import REAL_TIME
from hubspread.operators.episodes import merge_episodes
from hubspread.operators.joins import join_catalogue
from hubspread.operators.resample import MONTH, Grain
from hubspread.plans.spot.curves import SPIKE_GAP, SPIKE_PRICE, format_spike_episodes
from hubspread.plans.spot.prices import in_market
from hubspread.sources import files
from hubspread.sources.schemas import SCHEMAS, conform_to_schema
from hubspread.sources.stored_table import StoredTable, partition_by_period
from hubspread.sources.workspace import staged
from hubspread.streaming.base import (
    SOURCE_FILE_COLUMN,
    FILE_START_COLUMN,
    StreamJob,
    is_batch_applied,
    is_late,
    create_side_output,
)

_RUN_SCHEMA = "first_time timestamp_ntz, last_time timestamp_ntz, events bigint, peak double, total double"
# Spark assigns stateful operator IDs starting from the end of the query.
_SESSION_STEP, _SPIKE_STEP = 0, 1


class SpikeEpisodes(StreamJob):
    """Detects contiguous runs of real-time prices at or above `threshold`, matching `price_spike_episodes`.

    Finalized episodes are appended to `table`; `open_episodes` returns those that may still change. Rejected spikes
    are written to `rejected_spikes` with a `reason`:

    - `overdue`: loaded more than `max_delay` after its event time.
    - `premature`: loaded more than `max_lead` before its event time. One bad date would otherwise advance the
      watermark and close every earlier window.
    - `behind_watermark`: the watermark had already reached its event time on arrival. This never happens for
      timestamps since 1970, provided rows arrive in load order.

    `curves` is the static price catalogue.
    """

    input_table = "prices"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        curves: DataFrame,
        *,
        threshold: float = SPIKE_PRICE,
        grain: Grain = MONTH,
        max_delay: timedelta = timedelta(days=7),
        max_lead: timedelta = timedelta(hours=1),
    ):
        self.curves = curves.filter(in_market(REAL_TIME)).select("curve_id")
        self.threshold = threshold
        self.max_delay = max_delay
        self.max_lead = max_lead
        partitioning = partition_by_period("first_time", grain)
        self.table = StoredTable(
            spark,
            f"{output_dir}/spike_episodes",
            f"curve_id bigint, {_RUN_SCHEMA}",
            partitioning,
        )
        self.rejected_spikes = create_side_output(
            spark, f"{output_dir}/rejected_spikes", grain, ", reason string"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(self.rejected_spikes, batch_id):
            is_behind_watermark = epoch_micros("start_time") <= self._closed_until(
                batch_id
            )
            reason = coalesce(
                self._untimeliness(), when(is_behind_watermark, "behind_watermark")
            )
            spikes = batch.select("spike.*").withColumn("reason", reason)
            self.rejected_spikes.append(
                spikes.dropna(subset="reason"), {"batch": batch_id}
            )
        self.table.append(
            batch.filter(isnotnull("episode")).select("episode.*"), {"batch": batch_id}
        )

    def result(self) -> DataFrame:
        """Return finalized and open episodes. Call between runs, when both reflect the same batch."""
        return format_spike_episodes(self.table.read()).unionByName(
            self.open_episodes()
        )

    def open_episodes(self) -> DataFrame:
        """Return the episodes still in the state store as of the last committed batch."""
        if "batch" not in (progress := self.table.progress()):
            return format_spike_episodes(self.table.read())
        read_state = partial(
            _read_state, self.table.spark, self.checkpoint, progress["batch"]
        )
        # The state store names session fields after their aggregate functions, so map them by position.
        session_schema = StructType.fromDDL(
            f"curve_id bigint, session string, {_RUN_SCHEMA}"
        )
        sessions = read_state(_SESSION_STEP).select(
            col("value").cast(session_schema).alias("run")
        )
        pending_spikes = read_state(_SPIKE_STEP).select(
            "key.curve_id",
            *[
                col("key.start_time").alias(name)
                for name in ("first_time", "last_time")
            ],
            lit(1).alias("events"),
            *[col("value.max").alias(name) for name in ("peak", "total")],
        )
        runs = sessions.select("run.*").drop("session").unionByName(pending_spikes)
        return format_spike_episodes(merge_episodes(runs, ["curve_id"], SPIKE_GAP))

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Union finalized episodes, all spikes and source file names in one query so they share micro-batches."""
        prices = join_catalogue(
            conform_to_schema(stream, self.input_table), self.curves, "curve_id"
        )
        spikes = prices.filter(col("value") >= self.threshold).select(
            struct("*").alias("spike")
        )
        episodes = self._episodes(prices.filter(isnull(self._untimeliness())))
        output = episodes.unionByName(spikes, allowMissingColumns=True)
        if SOURCE_FILE_COLUMN in stream.columns:
            output = output.unionByName(
                self._landed_files(stream), allowMissingColumns=True
            )
        return output.writeStream.foreachBatch(self._apply_once)

    def _landed_files(self, stream: DataFrame) -> DataFrame:
        """Select each file's name from its first row and, in case the caller filtered that out, rows with nulls."""
        if FILE_START_COLUMN in stream.columns:
            stream = stream.filter(
                any_of(
                    [FILE_START_COLUMN, *map(isnull, SCHEMAS[self.input_table].names)]
                )
            )
        return stream.select(SOURCE_FILE_COLUMN)

    def _episodes(self, prices: DataFrame) -> DataFrame:
        # Watermarks require a timezone-aware timestamp, so interpret the wall-clock time as UTC.
        events = prices.withColumn(
            "event_time", timestamp_micros(epoch_micros("start_time"))
        )
        # Spark drops rows exactly at the watermark, so add a millisecond to the delay.
        events = events.withWatermark(
            "event_time",
            _format_interval(self.max_delay + self.max_lead + 1000 * MICROSECOND),
        )
        # Referencing event_time prevents filter pushdown past the watermark, which non-spike prices must also advance.
        is_spike = (col("value") >= self.threshold) | isnull("event_time")
        versions = events.filter(is_spike).groupBy(
            "curve_id", "start_time", "event_time"
        )
        spikes = versions.agg(F.max("value").alias("price"))
        sessions = spikes.groupBy(
            "curve_id", session_window("event_time", _format_interval(SPIKE_GAP))
        ).agg(
            F.min("start_time").alias("first_time"),
            F.max("start_time").alias("last_time"),
            count("*").alias("events"),
            F.max("price").alias("peak"),
            F.sum("price").alias("total"),
        )
        return sessions.drop("session_window").select(struct("*").alias("episode"))

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        # The state store advances only when the batch is evaluated, which must happen exactly once, even on replay.
        with staged(batch, "spike-batch") as staged_batch:
            if not is_batch_applied(self.table, batch_id):
                with self._noting_refusal():
                    self._check_landed_files(staged_batch)
                self.apply(staged_batch, batch_id)

    def _untimeliness(self) -> Column:
        is_premature = col("start_time") > col("loaded_at") + self.max_lead
        return when(is_late(self.max_delay), "overdue").when(is_premature, "premature")

    def _closed_until(self, batch_id: int) -> int:
        """Return the batch's late-row cutoff in wall-clock microseconds, which is the previous batch's watermark."""
        if batch_id == 0:
            return 0
        offsets = files.read_text(
            self.table.spark, f"{self.checkpoint}/offsets/{batch_id - 1}"
        )
        return 1000 * json.loads(offsets.splitlines()[1])["batchWatermarkMs"]


def _read_state(
    spark: SparkSession, checkpoint: str, batch_id: int, step: int
) -> DataFrame:
    # The state store reader needs the session's StreamingQueryManager, which is initialized on first access.
    _ = spark.streams
    return spark.read.load(checkpoint, "statestore", operatorId=step, batchId=batch_id)


def _format_interval(duration: timedelta) -> str:
    return f"{duration // MICROSECOND} microseconds"
