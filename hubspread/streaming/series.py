"""Streaming jobs for load, weather and renewable time series."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit

from hubspread.functions.market_time import day_of
from hubspread.operators.joins import broadcast_if_few_rows
from hubspread.operators.resample import MONTH, Grain
from hubspread.operators.reshape import latest, pivot_mean
from hubspread.plans.fundamentals.load import zone_loads
from hubspread.sources.stored_table import StoredTable, partition_by_period
from hubspread.sources.workspace import staged
from hubspread.streaming.base import StreamJob, is_batch_applied


class SeriesObservations(StreamJob):
    """Appends deduplicated series values. Duplicates are dropped however late they arrive; revisions are kept."""

    input_table = "series"

    def __init__(self, spark: SparkSession, output_dir: str, *, grain: Grain = MONTH):
        schema = "series_id bigint, start_time timestamp_ntz, value double"
        self.table = StoredTable(
            spark,
            f"{output_dir}/series_values",
            schema,
            partition_by_period("start_time", grain),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        observations = batch.filter(col("value").isNotNull()).drop("loaded_at")
        series_days = observations.select(
            "series_id", day_of("start_time").alias("start_time")
        ).distinct()
        with staged(series_days, "series-days") as days:
            # Only stored rows for the batch's series and days can match a duplicate, so shuffle only those.
            batch_keys = broadcast_if_few_rows(
                days.withColumnRenamed("start_time", "day")
            )
            stored = self.table.read(self.table.partitions_of(days)).withColumn(
                "day", day_of("start_time")
            )
            existing = stored.join(batch_keys, ["series_id", "day"], "left_semi").drop(
                "day"
            )
            self.table.append(self._unseen(observations, existing), {"batch": batch_id})

    @staticmethod
    def _unseen(batch: DataFrame, existing: DataFrame) -> DataFrame:
        # Group instead of joining so that partial aggregation collapses duplicates before the shuffle.
        combined = batch.withColumn("new", lit(True)).unionByName(
            existing.withColumn("new", lit(False))
        )
        deduplicated = combined.groupBy(*batch.columns).agg(
            bool_and("new").alias("new")
        )
        return deduplicated.filter("new").drop("new")


class LoadErrorAlerts(StreamJob):
    """Flags hours in which a zone's latest actual load deviates from its latest forecast by more than `percent`.

    Alerts are recomputed from `latest_loads`, so a revision that brings the error within tolerance clears its alert.
    """

    input_table = "series"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        *,
        grain: Grain = MONTH,
        percent: float = 5.0,
    ):
        self.loads = StoredTable(
            spark,
            f"{output_dir}/latest_loads",
            "zone string, is_actual boolean, start_time timestamp_ntz, value double, loaded_at timestamp_ntz",
            partition_by_period("start_time", grain),
            partial(
                latest,
                keys=["zone", "is_actual", "start_time"],
                order=["loaded_at", "value"],
            ),
        )
        self.table = StoredTable(
            spark,
            f"{output_dir}/open_alerts",
            "zone string, start_time timestamp_ntz, actual double, forecast double, diff double",
            partition_by_period("start_time", grain),
        )
        self.percent = percent

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        loads = zone_loads(batch)
        partitions = self.loads.partitions_of(loads)
        if not is_batch_applied(self.loads, batch_id):
            self.loads.merge(loads, partitions, {"batch": batch_id})
        self.table.replace(
            self._misses(self.loads.read(partitions)), partitions, {"batch": batch_id}
        )

    def _misses(self, loads: DataFrame) -> DataFrame:
        hourly = pivot_mean(
            loads,
            ["zone", "start_time"],
            "is_actual",
            "value",
            {True: "actual", False: "forecast"},
        )
        errors = hourly.withColumn("diff", col("actual") - col("forecast"))
        return errors.filter(100 / self.percent * F.abs("diff") > F.abs("actual"))
