"""Check that every query and job with a SQL definition returns exactly the same rows as that definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hubspread import catalog
from hubspread.definitions import build_definition_sql, find_definition_files
from tests.comparison import assert_same_rows, run_sql

QUERIES = catalog.queries() | catalog.jobs()
QUERIES_WITH_DEFINITION = sorted(QUERIES.keys() & find_definition_files().keys())
QUERIES_WITHOUT_DEFINITION = sorted(QUERIES.keys() - find_definition_files().keys())


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently and yield their futures, as one small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name: str, source_dir: str):
        return QUERIES[name](spark, source_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["empty_tables"])
@pytest.mark.parametrize(
    "name",
    sorted(
        {
            *QUERIES_WITHOUT_DEFINITION,
            *catalog.jobs(),
            "real_time_prices",
            "driver_correlation",
        }
    ),
)
def test_empty_inputs_produce_no_spurious_values(request, results, name, dataset):
    result = results[name, dataset].result()
    if name in QUERIES_WITH_DEFINITION:
        assert_same_rows(
            result,
            run_sql(build_definition_sql(name), request.getfixturevalue(dataset)),
        )
    else:
        assert result.drop_null().num_rows == 0
