"""Tests for approximate quantiles and distinct counts against exact results."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hubspread.definitions import build_definition_sql
from hubspread.plans.forwards.contracts import quoted_curves_approx
from hubspread.plans.spot.curves import QUANTILES, price_quantiles_approx
from tests.builders import collect_sorted_rows, tables
from tests.comparison import run_sql


@pytest.mark.parametrize("dataset", ["sample_tables", "odd_tables"])
def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    request, spark, dataset
):
    data_dir = request.getfixturevalue(dataset)
    expected_sql = "SELECT curve_id, year(start_time), list(value) FROM prices WHERE NOT isnan(value) GROUP BY ALL"
    groups = zip(*run_sql(expected_sql, data_dir).to_pydict().values())
    sorted_prices = {
        (curve_id, year): np.sort(values) for curve_id, year, values in groups
    }
    actual = {
        (row.curve_id, row.year): row
        for row in price_quantiles_approx(spark, data_dir).collect()
    }
    assert actual.keys() == sorted_prices.keys()
    for key, values in sorted_prices.items():
        row, rank_tolerance = actual[key], 0.001 * len(values) + 1
        assert (row.value_count, row.min_price, row.max_price) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert np.abs(ranks - quantile * len(values)).min() <= rank_tolerance


def test_distinct_curve_count_is_exact_at_low_cardinality(spark, odd_tables):
    expected_sql = f"""
        SELECT commodity, period, count(*), count(DISTINCT curve_id)
        FROM ({build_definition_sql("forward_quotes_decoded")}),
             unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) periods (period)
        WHERE commodity IS NOT NULL AND settlement_price IS NOT NULL GROUP BY ALL
    """
    expected = sorted(zip(*run_sql(expected_sql, odd_tables).to_pydict().values()))
    assert collect_sorted_rows(quoted_curves_approx(spark, odd_tables)) == expected


def test_high_cardinality_estimate_is_within_tolerance_and_ignores_duplicates_and_order(
    spark,
):
    source = tables(spark, forward_lookups=[(1, "commodity", "Power")])
    ids_df = spark.range(100_000).withColumnRenamed("id", "curve_id")
    quotes_df = ids_df.withColumns(
        {"trade_date": lit(date(2021, 2, 1)), "settlement_price": lit(1.0)}
    )

    def populate_table(table: str, df):
        return {table: source[table].unionByName(df, allowMissingColumns=True)}

    source_with_curves = source | populate_table(
        "forward_curves", ids_df.withColumn("commodity_id", lit(1))
    )
    baseline_counts, counts_with_duplicates = (
        collect_sorted_rows(
            quoted_curves_approx(
                spark, source_with_curves | populate_table("forward_prices", df)
            ),
            "approx_curves",
        )
        for df in (quotes_df, quotes_df.union(quotes_df).repartition(5))
    )
    assert baseline_counts == counts_with_duplicates
    assert baseline_counts[0][0] == pytest.approx(100_000, rel=0.03)
