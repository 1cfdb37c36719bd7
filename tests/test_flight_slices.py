"""Test range-partitioned reads against a fake Flight service with one endpoint and single-use tickets."""

from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyarrow import flight
from pyspark.sql.functions import spark_partition_id
from hubspread.sources.flight import _make_source_class, read_endpoints
from tests.builders import at, parse_date, collect_sorted_rows

QUERY = "SELECT * FROM lake"
HOURS = [
    at(f"2021-03-{day:02d} {hour:02d}:30")
    for day in range(11, 19)
    for hour in range(24)
]
ROWS = [
    (None, None, None),
    (-(2**63), parse_date("0001-01-01"), at("0001-01-01")),
    *[
        (row_id, time.date(), time)
        for row_id, time in enumerate(HOURS)
        for _ in range(2)
    ],
    (2**63 - 1, parse_date("9999-12-31"), at("9999-12-31")),
]
LAKE = pa.table(list(map(list, zip(*ROWS))), ["id", "day", "time"])


@pytest.fixture
def connect(tmp_path):
    class FakeFlightClient:
        def get_schema(self, descriptor, options):
            return flight.SchemaResult(LAKE.schema)

        def get_flight_info(self, descriptor, options):
            return SimpleNamespace(
                endpoints=[
                    flight.FlightEndpoint(uuid4().hex.encode() + descriptor.command, [])
                ]
            )

        def do_get(self, ticket, options):
            (tmp_path / ticket.ticket[:32].decode()).touch(exist_ok=False)
            with duckdb.connect() as conn:
                conn.from_arrow(LAKE).create("lake")
                return SimpleNamespace(
                    to_reader=conn.sql(ticket.ticket[32:].decode())
                    .to_arrow_table()
                    .to_reader
                )

        def close(self):
            pass

    return lambda address: (FakeFlightClient(), None)


def make_sliced_reader(connect, slice_by: str, slices):
    source = _make_source_class(connect, slice_by, slices)({"query": QUERY})
    return source.reader(source.schema())


def read_partition_rows(reader, partition) -> list[tuple]:
    return [
        tuple(row.values())
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize(
    ("slice_by", "slices"),
    [
        ("id", 1),
        ("id", 5),
        ("id", []),
        ("id", [7, -1, 7]),
        ("day", 4),
        ("time", 4),
        ("time", HOURS[::50]),
    ],
)
def test_each_row_belongs_to_exactly_one_partition(connect, slice_by, slices):
    reader = make_sliced_reader(connect, slice_by, slices)
    assert [
        row
        for partition in reader.partitions()
        for row in read_partition_rows(reader, partition)
    ] == ROWS


def test_extreme_timestamp_range_splits_into_thousands_of_partitions(connect):
    assert len(make_sliced_reader(connect, "time", 5000).partitions()) == 5000


def test_retried_task_requests_new_ticket(connect):
    reader = make_sliced_reader(connect, "id", [0])
    partition = reader.partitions()[0]
    assert (
        read_partition_rows(reader, partition)
        == read_partition_rows(reader, partition)
        == ROWS[:2]
    )


def test_filtered_rows_are_balanced_across_partitions(spark, connect):
    df = read_endpoints(
        spark,
        connect,
        QUERY,
        columns=["id"],
        where="id >= 48 AND id < 144",
        slice_by="time",
    )
    assert collect_sorted_rows(df.groupBy(spark_partition_id()).count()) == [
        (partition_id, 24) for partition_id in range(8)
    ]
