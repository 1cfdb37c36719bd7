"""As-of join: match each row to the nearest row in time from another table.

Both tables are partitioned into time buckets, and the rows of each series and bucket are scanned together in order.
Each bucket is first seeded with the earlier right rows it needs, so no task has to hold a whole series, and no row
is paired with more than one match.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from hubspread.functions.market_time import MICROSECOND, epoch_micros, floor_to_multiple
from hubspread.operators.joins import require_distinct_names

Direction = Literal["backward", "forward", "nearest"]

# Limits for an automatically sized bucket: its width, and its row count per series.
MAX_BUCKET_WIDTH = timedelta(days=28)
ROWS_PER_BUCKET = 2_000_000

# A forward search is a backward search over negated timestamps.
_DIRECTION_SIGNS = {"backward": (1,), "forward": (-1,), "nearest": (1, -1)}


class _ScanSpec(NamedTuple):
    """Settings for one scan of both tables. Ticks are microseconds times `sign`, and a bucket spans `width` ticks."""

    by: Sequence[str]
    sign: int
    width: int
    reach: int | None
    exact_matches: bool
    crowded: bool


def asof_join(
    left: DataFrame,
    right: DataFrame,
    time: str,
    right_time: str,
    by: Sequence[str] = (),
    *,
    direction: Direction = "backward",
    tolerance: timedelta | None = None,
    exact_matches: bool = True,
    bucket: timedelta | None = None,
    crowded_times: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row at or before its `time` with the same `by` keys.

    `direction` can instead select the first row at or after it, or the nearer of the two, with ties going to the
    earlier. Matches must be within `tolerance`, and equal timestamps match only if `exact_matches` is set. Times are
    wall-clock timestamps or dates. Right rows with the same timestamp are ordered by their values, so a backward
    search picks the greatest and a forward search the least.

    Every left row appears exactly once. Unmatched rows, including those with a null key or time, get nulls.

    The last two arguments affect only performance. A series' rows within a `bucket` go to one task. Bucketing cannot
    split rows that share both key and time, so `crowded_times` handles that skew by matching each distinct time once
    and joining the result back, which adaptive query execution can split. By default both are inferred by counting
    both sides' keys and times, in one pass unless a bucket overflows. Pass `bucket` to skip this if the density is known.
    """
    if direction not in _DIRECTION_SIGNS:
        raise ValueError(
            f"direction must be one of {', '.join(_DIRECTION_SIGNS)}, got {direction!r}"
        )
    if (
        bucket is not None
        and bucket <= timedelta(0)
        or tolerance is not None
        and tolerance < timedelta(0)
    ):
        raise ValueError("bucket must be positive, and tolerance must not be negative")
    require_distinct_names(left, right, by)
    if bucket is None:
        ticks = _select_ticks(left, by, time).union(
            _select_ticks(right, by, right_time)
        )
        bucket, crowded_times = _choose_bucket_width(ticks, by, crowded_times)
    right_cols = [name for name in right.columns if name not in by]
    candidate = struct(
        epoch_micros(right_time).alias("at"), struct(*right_cols).alias("row")
    )
    candidates = right.dropna(subset=[*by, right_time]).select(
        *by, candidate.alias("_offer")
    )
    tolerance_micros = None if tolerance is None else tolerance // MICROSECOND

    probes = left.select(*by, time).distinct() if crowded_times else left
    rows, match_cols = probes, []
    for sign in _DIRECTION_SIGNS[direction]:
        scan = _ScanSpec(
            by,
            sign,
            bucket // MICROSECOND,
            tolerance_micros,
            exact_matches,
            crowded_times,
        )
        rows = _with_last_candidate(
            rows.withColumn("_tick", sign * epoch_micros(time)), candidates, scan
        )
        distance = col("_tick") - sign * col("_offer.at")
        match = struct(
            distance.alias("distance"), lit(-sign).alias("turn"), "_offer.row"
        )
        match_cols.append(f"_match_{len(match_cols)}")
        rows = rows.withColumn(
            match_cols[-1],
            when(
                (
                    distance.isNotNull()
                    if tolerance_micros is None
                    else distance <= tolerance_micros
                ),
                match,
            ),
        )
        rows = rows.drop("_tick", "_offer")
    nearest = array_min(array(*match_cols))["row"]
    matched = rows.select(
        *probes.columns, *[nearest[name].alias(name) for name in right_cols]
    )
    return (
        left.join(matched, [*by, time], "left").select(*left.columns, *right_cols)
        if crowded_times
        else matched
    )


def _select_ticks(rows: DataFrame, by: Sequence[str], time: str) -> DataFrame:
    return rows.filter(isnotnull(time)).select(*by, epoch_micros(time).alias("_tick"))


def _choose_bucket_width(
    ticks: DataFrame, by: Sequence[str], is_skewed: bool
) -> tuple[timedelta, bool]:
    """Return a bucket width that keeps every series within the row limit, and whether to deduplicate timestamps."""

    def count_largest_bucket(rows: DataFrame, width: int) -> int:
        return (
            rows.groupBy(*by, floor_to_multiple("_tick", width))
            .agg(count("*").alias("_rows"))
            .agg(max_rows_expr)
            .first()[0]
        )

    max_rows_expr, width = (
        coalesce(F.max("_rows"), lit(0)),
        MAX_BUCKET_WIDTH // MICROSECOND,
    )
    if (max_rows := count_largest_bucket(ticks, width)) <= ROWS_PER_BUCKET:
        return MAX_BUCKET_WIDTH, is_skewed
    if is_skewed := is_skewed or count_largest_bucket(ticks, 1) > ROWS_PER_BUCKET // 4:
        ticks = ticks.distinct()
        max_rows = count_largest_bucket(ticks, width)
    while max_rows > ROWS_PER_BUCKET:
        width = max(width * ROWS_PER_BUCKET // (4 * max_rows), 1)
        max_rows = count_largest_bucket(ticks, width)
    return width * MICROSECOND, is_skewed


def _with_last_candidate(
    rows: DataFrame, candidates: DataFrame, scan: _ScanSpec
) -> DataFrame:
    """Add `_offer`, the last candidate in scan order up to each row's `_tick`. Those beyond the tolerance may be missed."""
    tick = col("_tick")
    probes = rows.withColumn(
        "_bucket", coalesce(floor_to_multiple(tick, scan.width), _salt_bucket(rows))
    )
    candidates = candidates.withColumn("_tick", scan.sign * col("_offer.at"))
    if scan.crowded:
        candidates = candidates.groupBy(*scan.by, "_tick").agg(_last_candidate(scan))
    if scan.reach is not None and scan.reach <= scan.width:
        # Replicate candidates near the end of a bucket into the next one, so each side is read only once.
        buckets = array_distinct(
            array(
                floor_to_multiple(tick, scan.width),
                floor_to_multiple(tick + scan.reach, scan.width),
            )
        )
        candidates = candidates.withColumn("_bucket", explode(buckets))
    else:
        candidates = candidates.withColumn(
            "_bucket", floor_to_multiple(tick, scan.width)
        )
        candidates = candidates.unionByName(
            _carry_forward_candidates(probes.filter(tick.isNotNull()), candidates, scan)
        )

    is_probe = isnull("_offer")
    sort_keys = [
        tick,
        is_probe if scan.exact_matches else ~is_probe,
        asc("_offer") if scan.sign > 0 else desc("_offer"),
    ]
    scan_window = (
        Window.partitionBy(*scan.by, "_bucket")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    combined = probes.unionByName(candidates, allowMissingColumns=True)
    combined = combined.withColumn(
        "_last", last("_offer", ignorenulls=True).over(scan_window)
    )
    return combined.filter(is_probe).select(*rows.columns, col("_last").alias("_offer"))


def _carry_forward_candidates(
    probes: DataFrame, candidates: DataFrame, scan: _ScanSpec
) -> DataFrame:
    """Return the last candidate before each non-empty bucket. The window sees only one row per series and bucket."""
    combined = probes.select(*scan.by, "_bucket").unionByName(
        candidates, allowMissingColumns=True
    )
    last_per_bucket = combined.groupBy(*scan.by, "_bucket").agg(_last_candidate(scan))
    preceding_window = (
        Window.partitionBy(*scan.by)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = last_per_bucket.withColumn(
        "_offer", last("_offer", ignorenulls=True).over(preceding_window)
    )
    return carried.filter(isnotnull("_offer")).withColumn(
        "_tick", scan.sign * col("_offer.at")
    )


def _last_candidate(scan: _ScanSpec) -> Column:
    """Return an aggregate expression for a group's last candidate in scan order."""
    return (F.max if scan.sign > 0 else F.min)("_offer").alias("_offer")


def _salt_bucket(rows: DataFrame) -> Column:
    """Hash rows with a null time across buckets to avoid skew. They sort before all candidates, so they never match."""
    return xxhash64(
        *[field.name for field in rows.schema if isinstance(field.dataType, AtomicType)]
    )
