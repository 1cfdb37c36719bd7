"""Global row numbering without moving all rows to a single partition."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from hubspread.llm.batches import lengths_to_offsets
from hubspread.sources.workspace import staged

# `monotonically_increasing_id` puts the per-partition row index in this many low bits, and the partition ID above them.
_ROW_BITS = 33


def with_rank(
    df: DataFrame, order: list[Column | str], exit_stack: ExitStack
) -> DataFrame:
    """Add `rank`, the 1-based row number when sorted by `order`. The result is valid until `exit_stack` is closed.

    Uses a distributed sort, then offsets each partition's row numbers by the row count of all preceding partitions.
    """
    sorted_df = df.orderBy(*order).withColumn("rank", monotonically_increasing_id())
    sorted_df = exit_stack.enter_context(staged(sorted_df, "sorted-rows"))
    partition_id = shiftright("rank", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    start_ranks = (
        lengths_to_offsets(
            [row_counts.get(i, 0) for i in range(max(row_counts, default=0))]
        )
        + 1
    )
    return sorted_df.withColumn(
        "rank", get(lit(start_ranks), partition_id) + col("rank") % (1 << _ROW_BITS)
    )
