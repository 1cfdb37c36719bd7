"""A Spark data source for a data lake's Arrow Flight service, with filter pushdown and one task per endpoint.

The caller supplies `connect`, which opens an authenticated client. It is called with None for the service
itself and, in tasks, with an endpoint's own address if it has one. It must be picklable, and should fetch
secrets at call time so that they are never serialized into a query plan.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, datetime
from uuid import uuid4

import pyarrow as pa
from pyarrow import flight
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    Filter,
    InputPartition,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DateType, StructType

from hubspread.sources.sql_filters import (
    CUT_TYPES,
    Cut,
    as_sql,
    identifier,
    literal,
    range_conditions,
)

Connect = Callable[
    [str | None], tuple[flight.FlightClient, flight.FlightCallOptions | None]
]


def probe_schema(connect: Connect, query: str) -> pa.Schema:
    """Return the schema of the query result without fetching any rows."""
    client, options = connect(None)
    with closing(client):
        return client.get_schema(
            flight.FlightDescriptor.for_command(query), options
        ).schema


def read_endpoints(
    spark: SparkSession,
    connect: Connect,
    query: str,
    *,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
    slice_by: str | None = None,
    slices: int | Sequence[Cut] = 8,
) -> DataFrame:
    """Read the query result, casting decimal columns to double.

    Only `columns` are fetched. `where` filters on those columns, and predicates that `as_sql` can translate are
    pushed down to the server. This enables `spark.sql.python.filterPushdown.enabled` in the session.

    Each task streams record batches directly from its endpoint. A retried task reuses its ticket, and so may
    every action on the result, so materialize the result before using it more than once.

    If the service returns a single endpoint or issues single-use tickets, set `slice_by` to an integer, date or
    timestamp_ntz column. Each task attempt then submits its own query for one range of that column.
    `slices` is the number of equal-width ranges or, for skewed data, the range boundaries. Every row falls in
    exactly one range, but the ranges are separate queries, so the source data should not change during the read.
    """
    schema = _to_spark_schema(probe_schema(connect, query))
    _validate_slicing(schema, slice_by, slices)
    schema = (
        schema if columns is None else StructType([schema[name] for name in columns])
    )
    source_cls = _make_source_class(connect, slice_by, slices)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(source_cls)
    df = spark.read.load(format=source_cls.name(), schema=schema, query=query)
    # Spark 4.1 reuses the filters last pushed to a Python source in later scans of the same DataFrame, dropping
    # rows. A nondeterministic filter acts as a pushdown barrier, so only `where` ever reaches the source.
    return (df if where is None else df.where(where)).where(spark_partition_id() >= 0)


def read_query_stream(
    spark: SparkSession,
    connect: Connect,
    query: str,
    cursor: str,
    *,
    slices: int = 8,
    strict: bool = True,
) -> DataFrame:
    """Read an append-only query result as a stream, casting decimal columns to double.

    `cursor` is an integer, date or timestamp_ntz column in which new rows exceed all earlier ones, such as a load
    number. Each micro-batch covers the rows after the previous maximum up to the current one, in `slices` ranges that
    the tasks query themselves, so it can be replayed after a restart. The first batch also includes null cursors.

    The offset includes the source row count. If rows are inserted or deleted behind the cursor, the next batch fails
    instead of missing them. Pass `strict=False` for a source that expires old rows; late rows are then skipped.
    """
    schema = _to_spark_schema(probe_schema(connect, query))
    _validate_slicing(schema, cursor, slices)
    source_cls = _make_source_class(connect, cursor, slices)
    spark.dataSource.register(source_cls)
    return spark.readStream.load(
        format=source_cls.name(), schema=schema, query=query, strict=strict
    )


class FlightDataSource(DataSource):
    """Data source for the `query` option. Options must be strings, so a subclass supplies the connection and slices."""

    connect: Connect
    slice_by: str | None = None
    slices: int | Sequence[Cut] = 1

    def schema(self) -> StructType:
        return _to_spark_schema(probe_schema(self.connect, self.options["query"]))

    def reader(self, schema: StructType) -> DataSourceReader:
        if self.slice_by is None:
            return _EndpointReader(self.connect, self.options["query"], schema)
        return _SliceReader(
            self.connect, self.options["query"], schema, self.slice_by, self.slices
        )

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        strict = self.options.get("strict") != "false"
        return _IncrementalStreamReader(
            self.connect,
            self.options["query"],
            schema,
            self.slice_by,
            self.slices,
            strict,
        )


@dataclass
class _Endpoint(InputPartition):
    address: str | None
    ticket: bytes


@dataclass
class _QueryFetcher:
    """Builds SQL statements over a base query and fetches their results."""

    connect: Connect
    query: str
    schema: StructType
    conditions: list[str] = field(default_factory=list, init=False)

    def _statement(self, *extra_conditions: str, selected: str | None = None) -> str:
        selected = selected or ", ".join(map(identifier, self.schema.names))
        where = " AND ".join([*self.conditions, *extra_conditions])
        return f"SELECT {selected} FROM ({self.query}\n) AS fetched" + (
            f" WHERE {where}" if where else ""
        )

    def _submit(self, statement: str) -> list[_Endpoint]:
        client, options = self.connect(None)
        with closing(client):
            endpoints = client.get_flight_info(
                flight.FlightDescriptor.for_command(statement), options
            ).endpoints
        return [
            _Endpoint(_get_endpoint_location(endpoint), endpoint.ticket.ticket)
            for endpoint in endpoints
        ]

    def _fetch(self, endpoints: Iterable[_Endpoint]) -> Iterator[pa.RecordBatch]:
        for endpoint in endpoints:
            client, options = self.connect(endpoint.address)
            with closing(client):
                yield from client.do_get(
                    flight.Ticket(endpoint.ticket), options
                ).to_reader()

    def _rows(self, endpoints: Iterable[_Endpoint]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        return (
            batch.select(schema.names).cast(schema, safe=False)
            for batch in self._fetch(endpoints)
        )

    def _span(
        self, column: str, *conditions: str
    ) -> tuple[Cut | None, Cut | None, int]:
        """Return the column's minimum and maximum values and the row count."""
        selected = (
            f"MIN({column}) AS lowest, MAX({column}) AS highest, COUNT(*) AS total"
        )
        endpoints = self._submit(self._statement(*conditions, selected=selected))
        [stats] = (
            tuple(row.values())
            for batch in self._fetch(endpoints)
            for row in batch.to_pylist()
        )
        return stats

    def _ranges(
        self, column: str, bounds: Iterable[Cut], *conditions: str
    ) -> list[InputPartition]:
        statements = [
            self._statement(*conditions, condition)
            for condition in range_conditions(column, bounds)
        ]
        return list(map(InputPartition, statements or [self._statement(*conditions)]))


class _PushdownReader(_QueryFetcher, DataSourceReader):
    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Push down supported filters. Spark still applies all of them, as the server's comparisons may be looser."""
        self.conditions = [
            sql for predicate in filters if (sql := as_sql(predicate, self.schema))
        ]
        return filters


class _EndpointReader(_PushdownReader):
    def partitions(self) -> list[_Endpoint]:
        return self._submit(self._statement())

    def read(self, partition: _Endpoint | None) -> Iterator[pa.RecordBatch]:
        # Spark runs one task even when the result has no endpoints.
        return self._rows([partition] if partition else [])


@dataclass
class _SliceReader(_PushdownReader):
    slice_by: str
    slices: int | Sequence[Cut]

    def partitions(self) -> list[InputPartition]:
        column = identifier(self.slice_by)
        bounds = (
            _compute_slice_bounds(*self._span(column)[:2], self.slices)
            if isinstance(self.slices, int)
            else self.slices
        )
        return self._ranges(column, bounds)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self._rows(self._submit(partition.value))


@dataclass
class _IncrementalStreamReader(_QueryFetcher, DataSourceStreamReader):
    """Stream reader whose offsets hold the cursor's high-water mark (`through`) and the source row count (`rows`)."""

    cursor: str
    slices: int
    strict: bool

    def initialOffset(self) -> dict:
        return {"through": None, "rows": 0}

    def latestOffset(self) -> dict:
        _, max_value, row_count = self._span(identifier(self.cursor))
        return {
            "through": (
                max_value.isoformat() if isinstance(max_value, date) else max_value
            ),
            "rows": row_count,
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        column = identifier(self.cursor)
        conditions = self._between(start, end)
        min_value, max_value, row_count = self._span(column, *conditions)
        if self.strict and row_count != (expected_count := end["rows"] - start["rows"]):
            raise RuntimeError(
                f"The store changed behind the cursor: it grew by {expected_count} rows, but has {row_count}"
                f" with a {self.cursor} after {start['through']} and up to {end['through']}"
            )
        return self._ranges(
            column,
            _compute_slice_bounds(min_value, max_value, self.slices),
            *conditions,
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self._rows(self._submit(partition.value))

    def _between(self, start: dict, end: dict) -> list[str]:
        """Return SQL predicates for the rows between two offsets, with nulls ordered first."""
        column = identifier(self.cursor)
        low = start["through"]
        high = end["through"]
        upper_sql = (
            f"{column} IS NULL"
            if high is None
            else f"({column} <= {self._literal(high)} OR {column} IS NULL)"
        )
        lower_sql = (
            f"{column} IS NOT NULL"
            if low is None
            else f"{column} > {self._literal(low)}"
        )
        return [lower_sql, upper_sql] if start["rows"] else [upper_sql]

    def _literal(self, cursor_value: int | str) -> str:
        temporal_type = (
            date
            if isinstance(self.schema[self.cursor].dataType, DateType)
            else datetime
        )
        return literal(
            cursor_value
            if isinstance(cursor_value, int)
            else temporal_type.fromisoformat(cursor_value)
        )


def _validate_slicing(
    schema: StructType, column: str | None, slices: int | Sequence[Cut]
) -> None:
    if column is not None and not isinstance(schema[column].dataType, CUT_TYPES):
        raise ValueError(
            f"A cursor or slice_by must be an integer, date or wall-clock column, and {column} is not"
        )
    if isinstance(slices, int) and slices < 1:
        raise ValueError("slices must be at least 1")


def _compute_slice_bounds(
    min_value: Cut | None, max_value: Cut | None, slices: int
) -> list[Cut]:
    if min_value == max_value:
        return []
    # Divide first to avoid `timedelta` overflow when the range spans centuries.
    step = (max_value - min_value) // slices
    remainder = max_value - min_value - step * slices
    return [max_value - step * i - remainder * i // slices for i in range(1, slices)]


def _make_source_class(
    connect: Connect, slice_by: str | None, slices: int | Sequence[Cut]
) -> type[FlightDataSource]:
    """Create a uniquely named data source class so that connections in one session do not overwrite each other."""
    class_attrs = {
        "connect": staticmethod(connect),
        "slice_by": slice_by,
        "slices": slices,
    }
    return type(f"flight_{uuid4().hex}", (FlightDataSource,), class_attrs)


def _to_spark_schema(schema: pa.Schema) -> StructType:
    fields = [
        f.with_type(pa.float64()) if pa.types.is_decimal(f.type) else f for f in schema
    ]
    return from_arrow_schema(pa.schema(fields), prefer_timestamp_ntz=True)


def _get_endpoint_location(endpoint: flight.FlightEndpoint) -> str | None:
    """Return the first of an endpoint's equivalent locations, or None if the service itself serves the data."""
    address = endpoint.locations[0].uri.decode() if endpoint.locations else None
    return (
        None
        if address is None or address.startswith("arrow-flight-reuse-connection:")
        else address
    )
