import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from hubspread.operators.joins import align
from hubspread.operators.ordering import sort_with_salted_ties
from hubspread.operators.reshape import (
    pivot_by_conditions,
    latest,
    pivot_month_by_year,
    pivot_mean,
)
from tests.builders import make_df, parse_date, collect_sorted_rows


def test_pivot_mean_aggregates_keys_by_label_and_keeps_empty_columns(spark):
    rows = [(1, 9, 100.0), (1, 9, 100.0), (1, 16, 10.0), (2, 9, None), (3, 99, 1.0)]
    labels = {9: "north", 10: "south", 16: "north"}
    pivoted_df = pivot_mean(
        make_df(spark, "time int, id int, value double", rows),
        ["time"],
        "id",
        "value",
        labels,
    )
    assert pivoted_df.columns == ["time", "north", "south"]
    assert collect_sorted_rows(pivoted_df) == [(1, 70.0, None)]


def test_pivot_by_conditions_requires_row_per_condition_but_allows_null_values(spark):
    rows = [(1, 7, 10.0), (1, 7, 20.0), (1, 0, None), (2, 7, 5.0), (2, None, 5.0)]
    conditions = {"early": col("lead") == 7, "spot": col("lead") == 0}
    quotes_df = make_df(spark, "day int, lead int, price double", rows)
    assert collect_sorted_rows(
        pivot_by_conditions(quotes_df, ["day"], "price", conditions)
    ) == [(1, 15.0, None)]


def test_pivot_month_by_year_raises_on_duplicates(spark):
    monthly_df = make_df(
        spark,
        "day date, value double",
        [(parse_date("2020-01-31"), 1.0), (parse_date("2021-01-31"), 2.0)],
    )
    assert collect_sorted_rows(
        pivot_month_by_year(monthly_df, "day", "value", [2020, 2021, 2022])
    ) == [(1, 1.0, 2.0, None)]
    with pytest.raises(SparkRuntimeException, match="More than one row"):
        pivot_month_by_year(
            monthly_df.union(monthly_df), "day", "value", [2020]
        ).collect()


def test_latest_allows_null_values_but_prefers_non_null_on_ties(spark):
    rows = [
        ("a", 1, 9.0),
        ("a", 2, None),
        ("b", 2, None),
        ("b", 2, -5.0),
        ("b", 1, 9.0),
    ]
    df = make_df(spark, "key string, loaded int, value double", rows)
    assert collect_sorted_rows(latest(df, ["key"], ["loaded", "value"])) == [
        ("a", 2, None),
        ("b", 2, -5.0),
    ]


def test_align_suffixes_only_overlapping_columns(spark):
    left_df = make_df(
        spark, "time int, mw double, site string", [(1, 5.0, "x"), (2, 6.0, "y")]
    )
    joined_df = align(
        left_df,
        make_df(spark, "time int, mw double", [(2, 7.0)]),
        ["time"],
        ("_actual", "_forc"),
    )
    assert joined_df.columns == ["time", "mw_actual", "site", "mw_forc"]
    assert collect_sorted_rows(joined_df) == [(2, 6.0, "y", 7.0)]


def test_salted_sort_splits_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(8000, numPartitions=16).select(
        greatest(col("id") % 100, lit(90)).alias("key")
    )
    sorted_pdf = (
        sort_with_salted_ties(skewed_df, "key")
        .select("key", spark_partition_id().alias("task"))
        .toPandas()
    )
    assert sorted_pdf["key"].is_monotonic_increasing
    assert sorted_pdf["task"].value_counts().max() < len(sorted_pdf) / 3


def test_align_matches_null_join_keys_only_when_enabled(spark):
    left_df = make_df(spark, "mw double, time int", [(1.0, None), (2.0, 1), (3.0, 2)])
    right_df = make_df(spark, "time int, mw double", [(None, 7.0), (1, 8.0)])
    assert collect_sorted_rows(align(left_df, right_df, ["time"])) == [(1, 2.0, 8.0)]
    joined_df = align(left_df, right_df, ["time"], match_nulls=True)
    assert (joined_df.columns, collect_sorted_rows(joined_df)) == (
        ["time", "mw_left", "mw_right"],
        [(None, 1.0, 7.0), (1, 2.0, 8.0)],
    )
