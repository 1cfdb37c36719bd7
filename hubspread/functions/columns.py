"""Helper expressions for cleaning and labelling columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnotnull,
    lit,
    nanvl,
    try_element_at,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`; return an existing `Column` unchanged."""
    return col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that aggregates skip it instead of propagating it."""
    return nanvl(value, lit(None))


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(add, map(as_column, columns))


def any_of(conditions: Iterable[ColumnOrName]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, map(as_column, conditions))


def all_of(conditions: Iterable[ColumnOrName]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, map(as_column, conditions))


def any_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return whether at least one of the columns is not null."""
    return any_of(isnotnull(value) for value in columns)


def lookup_label(key: ColumnOrName, labels: Mapping) -> Column:
    """Map `key` to its label, or to null if it is not in `labels`. Multiple keys may share a label."""
    label_map = create_map(*[lit(item) for pair in labels.items() for item in pair])
    return try_element_at(label_map, as_column(key))


def lookup_label_or_key(key: ColumnOrName, labels: Mapping) -> Column:
    """Map `key` to its label, falling back to the key cast to string."""
    return coalesce(lookup_label(key, labels), as_column(key).cast("string"))


def keys_by_label(labels: Mapping) -> dict[str, list]:
    """Invert a key-to-label mapping, keeping the labels in order of first appearance."""
    label_to_keys: dict[str, list] = {}
    for key, label in labels.items():
        label_to_keys.setdefault(label, []).append(key)
    return label_to_keys
