"""Join helpers that apply broadcast hints only within size limits.

Above the limits the hint is omitted: the join shuffles, and adaptive query execution splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from hubspread.functions.columns import all_of

MAX_BROADCAST_BYTES = 10 * 1024 * 1024
MAX_BROADCAST_ROWS = 1_000_000
MAX_PUSHED_KEYS = 200


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark `df` for broadcast if its size, estimated from its source files, is within the limit."""
    return broadcast(df) if _estimated_bytes(df) <= MAX_BROADCAST_BYTES else df


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Mark a DataFrame of distinct, fixed-width rows for broadcast if its row count is within the limit.

    Use this for a subset of a growing table, where counting rows avoids shuffling an even larger table. File size
    is not a reliable proxy for row count: a few hundred kilobytes of Parquet can hold millions of rows.
    """
    return broadcast(df) if is_within_broadcast_limit(df) else df


def is_within_broadcast_limit(df: DataFrame) -> bool:
    """Return whether `df` has at most `MAX_BROADCAST_ROWS` rows."""
    # Fetching the first row past the limit needs no shuffle, and stops the scan as soon as one is found.
    return not df.select().offset(MAX_BROADCAST_ROWS).take(1)


def join_catalogue(
    facts: DataFrame, catalogue: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `catalogue` to `facts`, broadcasting it when small to avoid shuffling `facts`."""
    return facts.join(broadcast_if_small(catalogue), on, how)


def join_selection(facts: DataFrame, selection: DataFrame, key: str) -> DataFrame:
    """Like `join_catalogue`, for a selection that is expected to contain only a few join keys.

    If it does, the keys are also pushed down as a filter, so the scan skips row groups that contain none of them.
    """
    key_values = [row[key] for row in selection.select(key).take(MAX_PUSHED_KEYS + 1)]
    if len(key_values) <= MAX_PUSHED_KEYS:
        facts = facts.filter(col(key).isin(key_values))
    return join_catalogue(facts, selection, key)


def align(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_left", "_right"),
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Inner join two DataFrames on the `on` columns, appending `suffixes` to any other shared column names.

    Null join keys never match, unless `match_nulls` enables null-safe equality.
    """
    shared_cols = (set(left.columns) & set(right.columns)) - set(on)
    left, right = (
        df.withColumnsRenamed({name: name + suffix for name in shared_cols})
        for df, suffix in zip((left, right), suffixes)
    )
    if not match_nulls:
        return left.join(right, list(on))
    right_key_aliases = {name: f"_right_{name}" for name in on}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in right_key_aliases.items()
    )
    value_cols = [name for name in (*left.columns, *right.columns) if name not in on]
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_condition
    ).select(*on, *value_cols)


def require_distinct_names(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise a `ValueError` if the two DataFrames share any column name other than the join `keys`."""
    if shared_cols := sorted((set(left.columns) & set(right.columns)) - set(keys)):
        raise ValueError(
            f"Rename the columns that both sides have: {', '.join(shared_cols)}"
        )


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's file-based size estimate without running a job; very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
