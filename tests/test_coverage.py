"""Tests for sweep-line interval coverage, checked against per-minute counts, and the reports built on it."""

from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from hubspread.operators.coverage import compute_coverage
from hubspread.plans.studies.scarcity import spike_breadth, spike_outage_share
from tests.builders import at, make_df, parse_date, collect_sorted_rows, tables
from tests.execution import get_final_plan

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
# The DST gap in the session time zone, and the Unix epoch, where timestamps change sign.
SPRING = at("2021-03-14 02:00")
EPOCH = at("1970-01-01")


@pytest.mark.parametrize(
    ("origin", "block"),
    [(EPOCH, MINUTE), (EPOCH, 17 * MINUTE), (SPRING, timedelta(days=28))],
)
def test_coverage_matches_per_minute_counts(spark, origin, block):
    rng = Random(6)
    starts = [(rng.choice([1, 2, None]), rng.randint(-200, 200)) for _ in range(90)]
    intervals = [
        (key, start, start + rng.choice([-3, 0, 1, 2, 5, 60])) for key, start in starts
    ]
    intervals += intervals[:9]
    depths = Counter(
        (key, minute) for key, start, end in intervals for minute in range(start, end)
    )
    expected = []
    for key in (1, 2):
        for depth, run in groupby(range(-200, 300), lambda minute: depths[key, minute]):
            minutes = list(run)
            expected.append(
                (
                    key,
                    origin + minutes[0] * MINUTE,
                    origin + (minutes[-1] + 1) * MINUTE,
                    depth,
                )
            )

    rows = [
        (key, origin + start * MINUTE, origin + end * MINUTE)
        for key, start, end in intervals
    ]
    rows = make_df(
        spark,
        "key int, a timestamp_ntz, b timestamp_ntz",
        [*rows, (1, None, origin), (1, origin, None)],
    )
    assert collect_sorted_rows(
        compute_coverage(rows, ("a", "b"), ["key"], block=block)
    ) == [row for row in expected if row[-1]]


def test_merges_adjacent_intervals_and_handles_empty_input(spark):
    df = make_df(
        spark,
        "a date, b date",
        [
            (parse_date("2020-01-01"), parse_date("2020-06-01")),
            (parse_date("2020-06-01"), parse_date("2021-01-01")),
        ],
    )
    assert collect_sorted_rows(compute_coverage(df, ("a", "b"))) == [
        (at("2020-01-01"), at("2021-01-01"), 1)
    ]
    assert compute_coverage(df.limit(0), ("a", "b")).isEmpty()
    with pytest.raises(ValueError, match="block"):
        compute_coverage(df, ("a", "b"), block=timedelta(0))


def test_long_series_is_scanned_once_and_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hours_df = session.range(40_000).selectExpr(
        "TIMESTAMP_NTZ '2017-01-01' + id * INTERVAL 1 HOUR AS a"
    )
    coverage_df = compute_coverage(
        hours_df.withColumn("b", col("a") + MINUTE), ("a", "b")
    )
    partition_sizes = [
        count
        for _, count in coverage_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 12_000
    assert get_final_plan(coverage_df).count("Range (") == 1


def test_overlapping_zone_outages_do_not_double_count_minutes(spark):
    south_north_outages = {
        1: (10.0, 10.0),
        2: (10.0, 10.0),
        3: (90.0, 90.0),
        4: (90.0, 10.0),
        5: (10.0, 10.0),
    }
    spike_starts = [
        (0, SPRING - 15 * MINUTE),
        (0, SPRING),
        (1, SPRING - 15 * MINUTE),
        (2, SPRING + HOUR),
    ]
    source = tables(
        spark,
        outage_capacity=[
            (SPRING.date(), hour_ending, *mw, *[None] * 10, SPRING)
            for hour_ending, mw in south_north_outages.items()
        ],
        prices=[(curve_id, start, 500.0, start) for curve_id, start in spike_starts],
        price_curves=[(curve_id, "NODE", "RTM", 15) for curve_id in range(3)],
    )
    assert collect_sorted_rows(
        spike_outage_share(spark, source).drop("first_time", "peak_price")
    ) == [
        (0, 30.0, 15.0, 2, 0.5),
        (1, 15.0, 0.0, 0, 0.0),
        (2, 15.0, 15.0, 1, 1.0),
    ]
    assert collect_sorted_rows(spike_breadth(spark, source)) == [
        (SPRING - 15 * MINUTE, SPRING, 2),
        (SPRING, SPRING + 15 * MINUTE, 1),
        (SPRING + HOUR, SPRING + 75 * MINUTE, 1),
    ]
