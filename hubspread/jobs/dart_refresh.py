"""Incrementally refresh monthly DART per settlement point from late-arriving and corrected prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hubspread.functions.market_time import month_end, timestamp_ntz_lit
from hubspread.operators.joins import broadcast_if_few_rows
from hubspread.operators.resample import MONTH, fill_missing_periods
from hubspread.operators.windows import running_total
from hubspread.plans.nodes.spreads import monthly_dart
from hubspread.plans.spot.price_sums import (
    price_sums,
    price_sums_table,
    spreads_from_sums,
)
from hubspread.plans.spot.prices import point_curves
from hubspread.sources.deliveries import Deliveries, checksum
from hubspread.sources.stored_table import StoredTable, partition_by_bucket
from hubspread.sources.tables import Source, read_table
from hubspread.sources.workspace import new_scratch_path, staged

# The table has one row per settlement point and month, so a few buckets keep file sizes reasonable.
_NUM_BUCKETS = 8
_POINT_MONTH_KEYS = ["settlement_point", "month_end"]


def monthly_dart_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the monthly DART table. Its progress tracks the processed `ledger` and any load-time cutoff (`until`)."""
    schema = "settlement_point string, month_end date, hours bigint, mean_dart double, cumulative_dart double"
    return StoredTable(
        spark,
        f"{output_dir}/monthly_dart",
        schema,
        partition_by_bucket("settlement_point", _NUM_BUCKETS),
    )


def dart_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    backfill_before: date = date(2022, 8, 13),
) -> DataFrame:
    """Refresh and return each settlement point's monthly mean DART and its running total.

    A new table is first backfilled from prices loaded before `backfill_before`. The job also stores intermediate
    price sums, so a refresh reads only new deliveries and recomputes the affected months. Prices cannot be retracted
    from the sums, so a change to a processed delivery or the catalogue triggers a full refresh of both tables.
    Either way, the result matches a full recomputation from all prices.
    """
    output_dir = output_dir or new_scratch_path(spark, "monthly-dart")
    dart = monthly_dart_table(spark, output_dir)
    sums = price_sums_table(spark, f"{output_dir}/monthly_dart_sums")
    curves = point_curves(read_table(spark, source, "price_curves"))
    deliveries = Deliveries(spark, source, "prices", f"{dart.path}/ledgers")
    target_progress = {
        "catalogue": curves.agg(checksum(curves)).first()[0],
        "ledger": deliveries.digest,
        "until": None,
    }

    def can_refresh_incrementally(progress: dict) -> bool:
        same_catalogue = progress.get("catalogue") == target_progress["catalogue"]
        return (
            same_catalogue
            and "ledger" in progress
            and deliveries.include(progress["ledger"])
        )

    if not all(can_refresh_incrementally(table.progress()) for table in (dart, sums)):
        backfill_prices = deliveries.read().filter(
            col("loaded_at") < timestamp_ntz_lit(backfill_before)
        )
        deliveries.record()
        _full_refresh(
            dart,
            sums,
            price_sums(backfill_prices, curves),
            target_progress | {"until": str(backfill_before)},
        )
    if (
        state := {name: sums.progress()[name] for name in target_progress}
    ) != target_progress:
        new_prices = deliveries.read_since(state["ledger"])
        if state["until"]:
            backlog = deliveries.read(state["ledger"]).filter(
                col("loaded_at") >= timestamp_ntz_lit(state["until"])
            )
            new_prices = new_prices.unionByName(backlog)
        deliveries.record()
        _incremental_refresh(
            dart, sums, price_sums(new_prices, curves), target_progress
        )
    return dart.read()


def _full_refresh(
    dart: StoredTable, sums: StoredTable, new_sums: DataFrame, progress: dict
) -> None:
    """Overwrite both tables. The sums are marked invalid until the last step, so an interrupted refresh restarts."""
    sums.replace(new_sums, None, {"catalogue": None})
    dart.replace(
        _with_running_totals(monthly_dart(spreads_from_sums(sums.read()))),
        None,
        progress,
    )
    sums.record(progress)


def _incremental_refresh(
    dart: StoredTable, sums: StoredTable, new_sums: DataFrame, progress: dict
) -> None:
    """Recompute the affected months, then append `new_sums`. If interrupted, the recomputation is safe to retry."""
    month = month_end("hour_start").alias("month_end")
    with staged(new_sums, "new-sums") as staged_sums:
        affected_keys = broadcast_if_few_rows(
            staged_sums.select("settlement_point", month).distinct()
        )
        buckets = dart.partitions_of(staged_sums)
        periods = sums.partitions_of(staged_sums)
        prior_sums = (
            sums.read_parts(periods)
            .select("*", month)
            .join(affected_keys, _POINT_MONTH_KEYS, "left_semi")
        )
        updated = monthly_dart(
            spreads_from_sums(
                sums.combine(staged_sums.unionByName(prior_sums.drop("month_end")))
            )
        )
        unchanged = (
            dart.read(buckets)
            .join(affected_keys, _POINT_MONTH_KEYS, "left_anti")
            .drop("cumulative_dart")
        )
        dart.replace(
            _with_running_totals(unchanged.unionByName(updated)), buckets, progress
        )
        sums.append(staged_sums, progress)


def _with_running_totals(monthly_df: DataFrame) -> DataFrame:
    gap_filled = fill_missing_periods(monthly_df, MONTH, ["settlement_point"]).fillna(
        {"hours": 0}
    )
    return gap_filled.withColumn(
        "cumulative_dart", running_total("mean_dart", "month_end", ["settlement_point"])
    )
