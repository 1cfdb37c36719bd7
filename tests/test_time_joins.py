"""Tests for as-of and overlap joins (checked against pandas and brute force) and the reports that use them."""

import re
from datetime import timedelta
from functools import partial
from itertools import product
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hubspread.operators import asof, intervals
from hubspread.operators.asof import asof_join
from hubspread.operators.intervals import overlap_join
from hubspread.plans.nodes.alignment import node_asof_alignment
from hubspread.plans.studies.known_storage import gas_quotes_with_storage
from hubspread.plans.studies.scarcity import spike_outage_overlap
from tests.builders import (
    NAN,
    at,
    make_df,
    make_gas_quotes,
    parse_date,
    collect_sorted_rows,
    tables,
)
from tests.comparison import assert_same_rows
from tests.execution import get_final_plan

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
MICRO = timedelta(microseconds=1)
# The DST gap in the session time zone, and the Unix epoch, where numeric timestamps change sign.
SPRING = at("2021-03-14 02:00")
EPOCH = at("1970-01-01")


def random_timestamp(rng: Random):
    return (
        rng.choice([SPRING, EPOCH])
        + rng.randint(-60, 60) * MINUTE
        + rng.choice([0, 0, 0, 1]) * MICRO
    )


@pytest.mark.parametrize("exact_matches", [True, False])
@pytest.mark.parametrize("minutes", [None, 0, 7, 25])
@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
def test_asof_join_matches_pandas(spark, direction, minutes, exact_matches):
    rng = Random(1)
    tolerance = None if minutes is None else minutes * MINUTE
    left_rows = [
        (row_id, rng.choice("abc"), random_timestamp(rng)) for row_id in range(600)
    ]
    right_rows = sorted(
        (random_timestamp(rng), quote_id, rng.choice("abd")) for quote_id in range(90)
    )
    right_rows += [
        (time, quote_id + 100, key) for time, quote_id, key in right_rows[::5]
    ]
    expected = pd.merge_asof(
        pd.DataFrame(left_rows, columns=["id", "key", "time"]).sort_values("time"),
        pd.DataFrame(sorted(right_rows), columns=["quoted", "quote", "key"]),
        left_on="time",
        right_on="quoted",
        by="key",
        direction=direction,
        tolerance=tolerance,
        allow_exact_matches=exact_matches,
    )
    joined_df = asof_join(
        make_df(spark, "id int, key string, time timestamp_ntz", left_rows),
        make_df(spark, "quoted timestamp_ntz, quote int, key string", right_rows),
        "time",
        "quoted",
        ["key"],
        direction=direction,
        tolerance=tolerance,
        exact_matches=exact_matches,
        bucket=7 * MINUTE,
    )
    assert joined_df.columns == ["id", "key", "time", "quoted", "quote"]
    assert collect_sorted_rows(joined_df.fillna(-1), "id", "quote") == sorted(
        zip(expected["id"], expected["quote"].fillna(-1))
    )


@pytest.mark.parametrize("tolerance", [None, timedelta(days=3)])
def test_asof_join_preserves_duplicates_and_never_matches_null_key_or_time(
    spark, tolerance
):
    left_df = make_df(
        spark,
        "key int, time timestamp_ntz",
        [(1, SPRING), (1, SPRING), (None, SPRING), (1, None)],
    )
    quotes = [
        (1, parse_date("2021-03-12"), 1.0),
        (1, parse_date("2021-03-14"), None),
        (None, parse_date("2021-03-14"), 3.0),
        (1, None, 4.0),
    ]
    right_df = make_df(spark, "key int, day date, quote double", quotes)
    assert collect_sorted_rows(
        asof_join(left_df, right_df, "time", "day", ["key"], tolerance=tolerance)
    ) == [
        (None, SPRING, None, None),
        (1, None, None, None),
        *[(1, SPRING, parse_date("2021-03-14"), None)] * 2,
    ]
    assert (
        asof_join(
            left_df, right_df.limit(0), "time", "day", ["key"], tolerance=tolerance
        ).count()
        == 4
    )


def test_asof_join_splits_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hourly_df = session.range(40_000).selectExpr(
        "1 AS key", "TIMESTAMP_NTZ '2017-01-01' + id * INTERVAL 1 HOUR AS time"
    )
    single_quote_df = make_df(
        session, "key int, day date", [(1, parse_date("2017-01-01"))]
    )
    joined_df = asof_join(hourly_df, single_quote_df, "time", "day", ["key"])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(spark_partition_id())
        .agg(F.count("day"))
        .collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 12_000


@pytest.mark.parametrize(
    ("direction", "tolerance"),
    [("backward", MINUTE), ("forward", None), ("nearest", HOUR)],
)
def test_asof_join_timestamp_skew_handling_does_not_change_results(
    spark, direction, tolerance
):
    rng = Random(5)
    rows = [
        (
            rng.choice([1, 2, None]),
            rng.choice([random_timestamp(rng)] * 9 + [None]),
            n % 5,
        )
        for n in range(900)
    ]
    left_df = make_df(spark, "key int, time timestamp_ntz, lot int", rows[:600] * 2)
    right_df = make_df(spark, "key int, quoted timestamp_ntz, quote int", rows[500:])
    join = partial(
        asof_join,
        left_df,
        right_df,
        "time",
        "quoted",
        ["key"],
        direction=direction,
        tolerance=tolerance,
    )
    assert_same_rows(join(bucket=7 * MINUTE, crowded_times=True), join())


@pytest.mark.parametrize(
    "arguments",
    [{}, {"bucket": HOUR, "crowded_times": True}],
    ids=["measured", "named"],
)
def test_asof_join_splits_rows_with_same_key_and_time_across_partitions(
    cautious, monkeypatch, arguments
):
    monkeypatch.setattr(asof, "ROWS_PER_BUCKET", 1000)
    session = cautious.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Lower the AQE thresholds so a small table triggers skew handling.
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    trades_df = session.range(0, 80_000, 1, 8).selectExpr("id", "id DIV 80000 AS key")
    trades_df = trades_df.selectExpr(
        "*", "TIMESTAMP_NTZ '2017-01-02' + key * INTERVAL 1 HOUR AS time"
    )
    quotes_df = make_df(
        session, "key long, day date", [(0, parse_date("2017-01-01"))] * 100
    )
    joined_df = asof_join(trades_df, quotes_df, "time", "day", ["key"], **arguments)
    partition_sizes = (
        joined_df.withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .groupby("task")["day"]
        .count()
    )
    assert partition_sizes.sum() == 80_000 and partition_sizes.max() <= 20_000


def test_asof_join_uses_narrower_buckets_for_dense_series(spark, monkeypatch):
    monkeypatch.setattr(asof, "ROWS_PER_BUCKET", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    trades_df = session.range(40_000).selectExpr(
        "id", "TIMESTAMP_NTZ '2017-01-02' + id * INTERVAL 1 SECOND AS time"
    )
    quotes_df = trades_df.where("id % 5000 = 0").toDF("quote", "quoted")
    joined_pdf = (
        asof_join(trades_df, quotes_df, "time", "quoted")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        len(joined_pdf) == 40_000 and joined_pdf["task"].value_counts().max() < 12_000
    )
    assert (joined_pdf["quote"] == joined_pdf["id"] // 5000 * 5000).all()


def test_joins_reject_column_name_collisions_and_invalid_arguments(spark):
    df = make_df(spark, "key int, time date, until date", [])
    with pytest.raises(ValueError, match="both sides have: time, until"):
        overlap_join(df, df, ("time", "until"), ("time", "until"), ["key"])
    for kwargs in (
        {"direction": "sideways"},
        {"bucket": timedelta(0)},
        {"tolerance": -MICRO},
    ):
        with pytest.raises(ValueError, match=next(iter(kwargs))):
            asof_join(df, df.toDF("a", "b", "c"), "time", "b", **kwargs)
    for kwargs in ({"bin_width": timedelta(0)}, {"wider_bins": [HOUR]}):
        with pytest.raises(ValueError, match=next(iter(kwargs))):
            overlap_join(
                df, df.toDF("a", "b", "c"), ("time", "until"), ("b", "c"), **kwargs
            )


@pytest.mark.parametrize(
    ("by", "bin_width", "wider_bins"),
    [
        (["key"], None, []),
        ([], MINUTE, []),
        (["key"], 13 * MINUTE, []),
        (["key"], timedelta(days=9000), []),
        ([], MINUTE / 2, [MINUTE, 13 * MINUTE, HOUR]),
        (["key"], MINUTE, [7 * MINUTE, timedelta(days=9000)]),
    ],
)
def test_overlap_join_matches_brute_force_without_nested_loop_join(
    cautious, by, bin_width, wider_bins
):
    rng = Random(2)

    def make_intervals() -> list[tuple]:
        starts = [random_timestamp(rng) for _ in range(80)]
        lengths = [-MINUTE, 0 * MINUTE, MICRO, MINUTE, 13 * MINUTE, 2 * HOUR]
        rows = [
            (rng.choice([1, 2, None]), start, start + rng.choice(lengths))
            for start in starts
        ]
        return [*rows, *rows[:5], (1, None, SPRING), (1, SPRING, None)]

    left_rows = make_intervals()
    right_rows = make_intervals()
    expected = [
        (a, b, c, d, max(a, c), min(b, d))
        for (left_key, a, b), (right_key, c, d) in product(left_rows, right_rows)
        if None not in (a, b, c, d)
        and max(a, c) < min(b, d)
        and (not by or left_key == right_key is not None)
    ]
    left_df = make_df(cautious, "key int, a timestamp_ntz, b timestamp_ntz", left_rows)
    right_df = make_df(
        cautious, "key int, c timestamp_ntz, d timestamp_ntz", right_rows
    ).select(*by, "c", "d")
    joined_df = overlap_join(
        left_df,
        right_df,
        ("a", "b"),
        ("c", "d"),
        by,
        bin_width=bin_width,
        wider_bins=wider_bins,
    )
    assert len(expected) > 50 and collect_sorted_rows(joined_df.drop("key")) == sorted(
        expected
    )
    assert not re.search("NestedLoop|Cartesian", get_final_plan(joined_df))


@pytest.mark.parametrize(
    "widths",
    [{}, {"bin_width": MINUTE, "wider_bins": [MINUTE * 100**n for n in range(1, 5)]}],
)
def test_open_ended_intervals_do_not_explode_into_billions_of_bins(spark, widths):
    interval_rows = [(EPOCH, at("9999-12-31")), (SPRING, SPRING + MINUTE)]
    left_df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", interval_rows)
    joined_df = overlap_join(
        left_df, left_df.toDF("c", "d"), ("a", "b"), ("c", "d"), **widths
    )
    assert collect_sorted_rows(joined_df, "overlap_start", "overlap_end") == [
        interval_rows[0],
        *[interval_rows[1]] * 3,
    ]


def test_inferred_bin_widths_cover_all_interval_lengths(spark):
    lengths = [MICRO * 3**power for power in range(0, 36, 2)]
    intervals_df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(SPRING, SPRING + length) for length in lengths],
    )
    widths = intervals._choose_bin_widths(
        intervals._log2_lengths(intervals_df, ("a", "b"), "left")
    )
    assert all(
        any(width <= length // MICRO < 16 * width for width in widths)
        for length in lengths
    )
    assert overlap_join(
        intervals_df, intervals_df.limit(0).toDF("c", "d"), ("a", "b"), ("c", "d")
    ).isEmpty()


def test_price_alignment_tolerances_are_inclusive(spark):
    times = [
        SPRING - MICRO,
        SPRING + 3 * HOUR,
        SPRING + 3 * HOUR + MICRO,
        at("2021-03-15"),
        at("2021-03-16"),
    ]
    prices = [
        (1, SPRING, 30.0),
        (1, SPRING, 50.0),
        (1, SPRING + HOUR, NAN),
        *[(2, time, 10.0) for time in times],
    ]
    source = tables(
        spark,
        prices=[(*price, SPRING) for price in prices],
        price_curves=[(1, "NODE", "DAM", None), (2, "NODE", "RTM", 5)],
        **make_gas_quotes(
            {parse_date("2021-03-07"): 2.0, parse_date("2021-03-15"): 0.0}
        ),
    )
    assert [
        row[3:] for row in collect_sorted_rows(node_asof_alignment(spark, source))
    ] == [
        (None, None, parse_date("2021-03-07"), 2.0, None, 5.0),
        (SPRING, 40.0, parse_date("2021-03-07"), 2.0, 30.0, 5.0),
        (None, None, parse_date("2021-03-07"), 2.0, None, 5.0),
        (None, None, None, None, None, None),
        (None, None, parse_date("2021-03-15"), 0.0, None, None),
    ]


def test_quotes_match_storage_report_from_release_until_stale(spark):
    friday = parse_date("2021-03-05")
    reports = [
        (friday, 1700.0),
        (friday, 1900.0),
        (parse_date("2021-03-12"), NAN),
        (None, 5.0),
    ]
    reports += [(parse_date("2020-02-28"), 2000.0), (parse_date("2020-03-13"), 2100.0)]
    quotes = make_gas_quotes({friday + timedelta(days): 2.0 for days in (5, 6, 20, 21)})
    result_df = gas_quotes_with_storage(
        spark, tables(spark, gas_inventory=reports, **quotes)
    )
    unmatched = [(None, None, None)] * 3
    matched = [(friday, 1800.0, -200.0)] * 3
    assert [
        row[4:] for row in collect_sorted_rows(result_df)
    ] == unmatched + matched + matched + unmatched


def test_spike_outage_overlap_excludes_adjacent_intervals(spark):
    south_outage_mw = {1: 10.0, 2: 10.0, 3: 100.0, 4: 90.0, 6: 80.0, 7: 10.0}
    outages = [
        (SPRING.date(), hour_ending, mw, *[None] * 11, SPRING)
        for hour_ending, mw in south_outage_mw.items()
    ]
    starts = [
        SPRING - 15 * MINUTE,
        SPRING - 14.5 * MINUTE,
        SPRING + 2 * HOUR,
        SPRING + 3 * HOUR,
    ]
    source = tables(
        spark,
        outage_capacity=outages,
        prices=[
            (curve_id, start, 500.0, start) for curve_id, start in enumerate(starts)
        ],
        price_curves=[(curve_id, "NODE", "RTM", 15) for curve_id in range(4)],
    )
    assert collect_sorted_rows(
        spike_outage_overlap(spark, source).drop("first_time", "peak_price")
    ) == [
        (1, "south", SPRING, SPRING + 2 * HOUR, 0.5, 100.0),
        (3, "south", SPRING + 3 * HOUR, SPRING + 4 * HOUR, 15.0, 80.0),
    ]
