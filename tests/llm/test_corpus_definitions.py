"""Tests that corpus queries with a SQL definition return the same rows as that definition."""

import duckdb
import pytest

from hubspread.definitions import build_definition_sql
from hubspread.llm import queries
from tests.comparison import assert_same_rows

DEFINITIONS = {
    "benchmark_overlap": queries.benchmark_overlap,
    "benchmark_search": queries.benchmark_search,
    "embedding_top_k": queries.embedding_top_k,
    "language_collocations": queries.language_collocations,
    "license_base_places": lambda spark, source: queries.document_licenses(
        spark, source
    ).drop("labels", "score"),
}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(spark, sample_tables, name):
    with duckdb.connect() as connection:
        for table in ("benchmark", "documents", "embeddings"):
            connection.read_parquet(f"{sample_tables}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(build_definition_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(DEFINITIONS[name](spark, sample_tables), expected)
