"""Tests for the remote store connectors, using test doubles that need no server."""

from decimal import Decimal
from types import SimpleNamespace
from uuid import uuid4

import pyarrow as pa
import pytest
from pyarrow import flight
from hubspread.sources.flight import probe_schema
from tests.builders import at

LONG_NAME = "Cañada " * 6000
LAKE_RESULT = pa.table(
    {
        "key": ["a", None, "c", "c"],
        "time": pa.array(
            [at("2021-03-14 02:30"), None, at("2021-11-07 01:15"), None],
            pa.timestamp("ms"),
        ),
        "price": pa.array(
            [Decimal("1.25"), None, Decimal(-3), Decimal(-3)], pa.decimal128(36, 10)
        ),
        "volume": pa.array(
            [Decimal(2**140), Decimal(0), None, None], pa.decimal256(60, 0)
        ),
    }
)


@pytest.fixture(scope="module")
def store(spark) -> dict[str, str]:
    """Create an in-memory database using Spark's bundled Derby JARs and return its JDBC options."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test{uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in (
        "CREATE TABLE forward_lookups (lookup_id BIGINT PRIMARY KEY, kind VARCHAR(20), name CLOB)",
        "INSERT INTO forward_lookups VALUES (1, 'hub', 'North '), (2, 'hub ', 'X'), (3, 'contract', NULL)",
        "CREATE TABLE forward_curves (curve_id BIGINT, strip DATE, expiration_date DATE,"
        " hub_id BIGINT, contract_id BIGINT, product_id BIGINT)",
        "INSERT INTO forward_curves VALUES (-5, '2021-03-14', NULL, 1, 3, 4), (7, NULL, NULL, 2, 1, 4),"
        " (1099511627776, NULL, NULL, 99, NULL, NULL), (NULL, NULL, NULL, 1, NULL, NULL)",
    ):
        connection.createStatement().execute(statement)
    insert = connection.prepareStatement(
        "INSERT INTO forward_lookups VALUES (4, 'product', ?)"
    )
    insert.setString(1, LONG_NAME)
    insert.execute()
    connection.close()
    return {"url": url}


def mock_flight_connection(num_endpoints: int, log_path):
    """Return a mock Flight connection factory that logs each fetched endpoint and its address to `log_path`."""

    class Client:
        def __init__(self, address):
            self.address = address

        def get_schema(self, descriptor, options):
            return flight.SchemaResult(LAKE_RESULT.schema)

        def get_flight_info(self, descriptor, options):
            endpoints = [
                flight.FlightEndpoint(str(n), ["grpc://worker.invalid:1"] * (n % 2))
                for n in range(num_endpoints)
            ]
            return flight.FlightInfo(LAKE_RESULT.schema, descriptor, endpoints)

        def do_get(self, ticket, options):
            endpoint_index = int(ticket.ticket)
            with open(log_path, "a") as log_file:
                log_file.write(f"{endpoint_index} {self.address}\n")
            partition = LAKE_RESULT.filter(
                [i % num_endpoints == endpoint_index for i in range(len(LAKE_RESULT))]
            )
            return SimpleNamespace(
                to_reader=lambda: partition.to_reader(max_chunksize=1)
            )

        def close(self):
            pass

    return lambda address: (Client(address), None)


def test_probe_schema_fetches_no_rows(tmp_path):
    assert (
        probe_schema(mock_flight_connection(2, tmp_path / "log"), "SELECT 1")
        == LAKE_RESULT.schema
    )
    assert not (tmp_path / "log").exists()
