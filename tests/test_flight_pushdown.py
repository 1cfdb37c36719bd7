"""Test predicate and projection pushdown with a fake Flight client that runs SQL in-process, without a server."""

from decimal import Decimal
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pytest
from pyarrow import flight
from hubspread.sources.flight import read_endpoints
from tests.builders import NAN, at, parse_date
from tests.comparison import assert_same_rows

ENDPOINTS = 3
QUERY = "SELECT * FROM lake -- all feeds"
LAKE = pa.table(
    {
        "feed": ["settlement"] * 5 + ["wind_actual"],
        "curve_key": ["p2nor", "P2NOR", "o'hare", "a\\b", None, "p2nor"],
        "reference_date": [
            parse_date("2021-03-14"),
            None,
            parse_date("0999-01-01"),
            parse_date("2021-03-15"),
            None,
            None,
        ],
        "target_time": [
            at("2021-03-14 02:30"),
            at("2021-03-14 02:30:00.000001"),
            None,
            *[at("2020-01-01")] * 3,
        ],
        "value": pa.array(
            map(Decimal, ["0.1", "0.3", "-1", "0", "5", "7"]), pa.decimal128(36, 10)
        ),
        'the "lot".size': [1, 2, 3, None, -5, 6],
        "share": [NAN, 1.0, None, 0.0, -0.0, 2.0],
    }
)


@pytest.fixture
def lake(tmp_path) -> SimpleNamespace:
    """Provide a connection to a fake case-insensitive store and a log of each endpoint's predicate and result size."""
    log_path = tmp_path / "log"

    class FakeFlightClient:
        def get_schema(self, descriptor, options):
            return flight.SchemaResult(LAKE.schema)

        def get_flight_info(self, descriptor, options):
            tickets = [
                b"%d%s" % (endpoint_id, descriptor.command)
                for endpoint_id in range(ENDPOINTS)
            ]
            return flight.FlightInfo(
                LAKE.schema,
                descriptor,
                [flight.FlightEndpoint(ticket, []) for ticket in tickets],
            )

        def do_get(self, ticket, options):
            endpoint_id = int(ticket.ticket[:1])
            statement = ticket.ticket[1:].decode()
            with duckdb.connect(config={"default_collation": "nocase"}) as conn:
                conn.from_arrow(
                    LAKE.take(list(range(endpoint_id, len(LAKE), ENDPOINTS)))
                ).create("lake")
                result = conn.sql(statement).to_arrow_table()
            with open(log_path, "a") as log_file:
                log_file.write(
                    f"{endpoint_id}\t{result.num_rows}\t{result.num_columns}\t{statement.partition(' WHERE ')[2]}\n"
                )
            return SimpleNamespace(to_reader=result.to_reader)

        def close(self):
            pass

    def read_fetch_log() -> list[tuple]:
        entries = sorted(line.split("\t") for line in log_path.read_text().splitlines())
        return [
            (int(endpoint_id), int(num_rows), int(num_columns), predicate)
            for endpoint_id, num_rows, num_columns, predicate in entries
        ]

    return SimpleNamespace(
        connect=lambda address: (FakeFlightClient(), None), fetches=read_fetch_log
    )


@pytest.mark.parametrize(
    ("where", "pushed", "rows_sent"),
    [
        ("curve_key = 'p2nor' AND feed LIKE 'sett%'", "\"feed\" LIKE 'sett%'", 2),
        (
            "curve_key IN (\"o'hare\", 'none', NULL)",
            "\"curve_key\" IN ('o''hare', 'none')",
            1,
        ),
        (
            "target_time > TIMESTAMP_NTZ '2021-03-14 02:30'",
            "\"target_time\" > TIMESTAMP '2021-03-14 02:30:00'",
            1,
        ),
        (
            "reference_date <= DATE '0999-01-01' AND target_time IS NULL",
            "<= DATE '0999-01-01'",
            1,
        ),
        ('`the "lot".size` NOT IN (1, -5)', 'NOT ("the ""lot"".size" IN (1, -5))', 3),
        ("curve_key != 'p2nor' AND curve_key < 'a'", '"curve_key" IS NOT NULL', 5),
        ("curve_key = 'a\\\\b'", '"curve_key" IS NOT NULL', 5),
        ("value > 0.1 AND share >= 1", '"share" IS NOT NULL', 5),
        ("length(curve_key) = 3 OR value = 7", "", 6),
    ],
)
def test_predicate_is_pushed_down_only_if_no_matching_rows_can_be_lost(
    spark, lake, where, pushed, rows_sent
):
    local_df = spark.createDataFrame(
        LAKE, read_endpoints(spark, lake.connect, QUERY).schema
    )
    result = read_endpoints(spark, lake.connect, QUERY, where=where)
    assert_same_rows(
        result.drop('the "lot".size', "share"),
        local_df.filter(where).drop('the "lot".size', "share"),
    )
    endpoint_ids, row_counts, _, predicates = zip(*lake.fetches())
    assert (endpoint_ids, sum(row_counts)) == (tuple(range(ENDPOINTS)), rows_sent)
    assert all(pushed in predicate for predicate in predicates)


@pytest.mark.parametrize(("where", "total"), [(None, 6), ("feed = 'settlement'", 5)])
def test_downstream_filter_does_not_affect_source_dataframe(spark, lake, where, total):
    source_df = read_endpoints(spark, lake.connect, QUERY, where=where)
    filtered_df = source_df.filter("reference_date > DATE '2021-03-14'")
    assert (
        filtered_df.count(),
        source_df.count(),
        filtered_df.union(source_df).count(),
    ) == (1, total, total + 1)


@pytest.mark.parametrize(
    "arguments",
    [{"slice_by": "curve_key"}, {"slice_by": "value"}, {"slices": 0}],
    ids=str,
)
def test_rejects_unsafe_partitioning_options(spark, lake, arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        read_endpoints(spark, lake.connect, QUERY, **arguments)
