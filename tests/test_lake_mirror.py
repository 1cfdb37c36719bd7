"""Test incremental replication of a growing table from a fake Flight service that runs SQL in the calling process."""

import json
from decimal import Decimal
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import flight
from pyspark.errors import StreamingQueryException

from hubspread.sources.flight import _make_source_class
from hubspread.streaming.lake import LakeMirror
from tests.builders import at, collect_sorted_rows

QUERY = "SELECT * FROM lake"
SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "day": pa.date32(),
        "time": pa.timestamp("us"),
        "value": pa.decimal128(36, 10),
    }
)


@pytest.fixture
def serve(tmp_path):
    """Return a function that overwrites the source with rows for the given IDs. ID 14's timestamp is in a DST gap."""

    def make_row(row_id: int | None) -> dict:
        time = row_id and at(f"2021-03-{row_id:02d} 02:30:00.000001")
        return {
            "id": row_id,
            "day": time and time.date(),
            "time": time,
            "value": Decimal("1.5"),
        }

    return lambda *ids: pq.write_table(
        pa.Table.from_pylist(list(map(make_row, ids)), SCHEMA), tmp_path / "lake"
    )


@pytest.fixture
def connect(tmp_path):
    class FakeFlightClient:
        def get_schema(self, descriptor, options):
            return flight.SchemaResult(SCHEMA)

        def get_flight_info(self, descriptor, options):
            return SimpleNamespace(
                endpoints=[flight.FlightEndpoint(descriptor.command, [])]
            )

        def do_get(self, ticket, options):
            if (tmp_path / "outage").exists() and b">=" in ticket.ticket:
                raise ConnectionError("The store fails every slice but the first")
            with duckdb.connect() as conn:
                conn.from_arrow(pq.read_table(tmp_path / "lake")).create("lake")
                return SimpleNamespace(
                    to_reader=conn.sql(ticket.ticket.decode())
                    .to_arrow_table()
                    .to_reader
                )

        def close(self):
            pass

    return lambda address: (FakeFlightClient(), None)


def collect_ids_per_batch(
    connect, serve, snapshots, cursor: str = "id", strict: str = "true"
) -> list[list]:
    """Return the IDs in the micro-batch read after each source snapshot, round-tripping offsets through JSON."""
    source = _make_source_class(connect, cursor, 3)({"query": QUERY, "strict": strict})
    reader = source.streamReader(source.schema())
    start, batches = reader.initialOffset(), []
    for ids in snapshots:
        serve(*ids)
        end = json.loads(json.dumps(reader.latestOffset()))
        id_chunks = [
            batch["id"].to_pylist()
            for partition in reader.partitions(start, end)
            for batch in reader.read(partition)
        ]
        start = end
        batches.append(sum(id_chunks, []))
    return batches


@pytest.mark.parametrize("cursor", ["id", "day", "time"])
@pytest.mark.parametrize(
    "arrivals",
    [[[], [None], [], [1, 1, 2, 9], [], [10], [14, 31]], [[None, 3, 4], [5, 5]]],
)
def test_each_batch_contains_exactly_the_new_rows(connect, serve, cursor, arrivals):
    snapshots = [sum(arrivals[: index + 1], []) for index in range(len(arrivals))]
    assert collect_ids_per_batch(connect, serve, snapshots, cursor) == arrivals


@pytest.mark.parametrize("later", [[1, 5, 3, 6], [1, 5, 5, 6], [1, 5, None, 6], [5, 6]])
def test_change_behind_cursor_raises_only_in_strict_mode(connect, serve, later):
    with pytest.raises(RuntimeError, match="behind the cursor"):
        collect_ids_per_batch(connect, serve, [[1, 5], later])
    assert collect_ids_per_batch(connect, serve, [[1, 5], later], strict="false") == [
        [1, 5],
        [6],
    ]


def test_mirror_writes_rows_exactly_once_after_partial_batch_failure(
    spark, connect, serve, tmp_path
):
    def make_mirror() -> LakeMirror:
        return LakeMirror(
            spark, connect, QUERY, str(tmp_path / "copy"), cursor="time", slices=2
        )

    serve()
    assert make_mirror().catch_up().count() == 0
    serve(1, 1, 14)
    (tmp_path / "outage").touch()
    with pytest.raises(StreamingQueryException, match="fails every slice"):
        make_mirror().catch_up()
    assert make_mirror().result().count() == 0

    (tmp_path / "outage").unlink()
    serve(1, 1, 14, 20)
    streaming_query = make_mirror().start("1 second")
    try:
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    expected = [
        (row_id, at(f"2021-03-{row_id:02d} 02:30:00.000001"), 1.5)
        for row_id in (1, 1, 14, 20)
    ]
    assert (
        collect_sorted_rows(make_mirror().result(), "id", "time", "value") == expected
    )


def test_rejects_cursor_column_with_store_dependent_ordering(spark, connect, tmp_path):
    with pytest.raises(ValueError, match="value is not"):
        LakeMirror(spark, connect, QUERY, str(tmp_path), cursor="value")
