"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each dimension is quantised into equal-frequency cells, and the cells are mapped to a Hilbert index. Rows are sorted
by that index and split into contiguous shards. Only DataFrame operations are used, and rows are shuffled once.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_get,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from hubspread.llm.columns import restore_input_columns, stash_input_columns
from hubspread.sources.workspace import materialize

CELL_BITS = 8

# `monotonically_increasing_id` stores the row number in its lower bits and the partition ID in its upper bits.
_ROW_BITS = 33


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    key: str = "doc_id",
    bits: int = CELL_BITS,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` (the zero-based position within the shard).

    Shard sizes differ by at most one row. Dimensions can be of any orderable type, and nulls sort first. Rows in
    the same cell are ordered by `key`, nulls first; remaining ties, such as duplicate rows, are ordered arbitrarily.
    If there are fewer rows than shards, some shards are empty. Empty input produces empty output. Existing columns
    with any of the three output names are overwritten.
    """
    if num_shards < 1 or not 0 < len(dimensions) * bits < 64:
        raise ValueError(
            "There must be a shard, and the dimensions must have 1 to 63 bits in all"
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    stashed_df = stash_input_columns(
        docs, key=col(key), **dict(zip(axes, map(col, dimensions)))
    )
    indexed_df = with_curve_index(_quantise_axes(stashed_df, axes, bits), axes, bits)
    sorted_df, partition_offset, total_rows = _range_partition_with_offsets(
        indexed_df, ["curve_index", "key"], lit(1)
    )
    return restore_input_columns(
        sorted_df.withColumn(
            "position", partition_offset + col("place").bitwiseAND((1 << _ROW_BITS) - 1)
        )
        .withColumn(
            "shard", expr(f"int(position * {num_shards} div {max(total_rows, 1)})")
        )
        .withColumn(
            "slot",
            expr(
                f"position - (shard * {total_rows}L + {num_shards - 1}) div {num_shards}"
            ),
        ),
        "curve_index",
        "shard",
        "slot",
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard, without another shuffle.

    Each file is sorted by Hilbert index, which keeps its Parquet min/max statistics tight in all dimensions.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)


def with_curve_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the coordinate columns (longs of `bits` bits each) with their Hilbert index, `curve_index`.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004). Each step is a separate
    projection, because a single nested expression would double in size with every step.
    """
    first_axis = col(axes[0])
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            should_invert = bit_get(axis, lit(bit)) == 1
            swap_mask = first_axis.bitwiseXOR(col(axis)).bitwiseAND(low_mask)
            df = df.withColumns(
                {
                    axis: col(axis).bitwiseXOR(
                        when(should_invert, 0).otherwise(swap_mask)
                    ),
                    axes[0]: first_axis.bitwiseXOR(
                        when(should_invert, low_mask).otherwise(swap_mask)
                    ),
                }
            )
    interleaved_bits = [
        shiftleft(bit_get(axis, lit(bit)).cast("long"), bit * len(axes) + axis_offset)
        for bit in range(bits)
        for axis_offset, axis in enumerate(reversed(axes))
    ]
    df = df.withColumn(
        "curve_index", reduce(lambda acc, x: acc + x, interleaved_bits)
    ).drop(*axes)
    # Decode the interleaved bits from Gray code to get the index.
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "curve_index",
            col("curve_index").bitwiseXOR(shiftright("curve_index", shift)),
        )
    return df


def _quantise_axes(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace each value with its cell index, using binary search over at most `2 ** bits` boundaries per axis."""
    boundaries_df = _compute_cell_boundaries(df, axes, bits)
    for axis in axes:
        boundary = struct(col(axis).alias("least"), "cell")
        axis_boundaries_df = boundaries_df.filter(col(axis).isNotNull()).agg(
            array_sort(collect_list(boundary))
        )
        df = df.withColumns({"cells": axis_boundaries_df.scalar(), "found": lit(-1)})
        for bit in reversed(range(bits + 1)):
            probe_index = col("found") + (1 << bit)
            should_advance = get("cells", probe_index)["least"] <= col(axis)
            df = df.withColumn(
                "found", when(should_advance, probe_index).otherwise(col("found"))
            )
        df = df.withColumn(axis, coalesce(get("cells", "found")["cell"], lit(0)))
    return df.drop("cells", "found")


def _compute_cell_boundaries(
    df: DataFrame, axes: Sequence[str], bits: int
) -> DataFrame:
    """Return each cell's lower bound in the column for its axis. Values are assigned to cells by their midrank."""

    def build_axis_struct(axis_index: int) -> Column:
        fields = (
            when(lit(axis == axes[axis_index]), col(axis)).alias(axis) for axis in axes
        )
        return struct(lit(axis_index).alias("dimension"), *fields)

    values_df = df.select(inline(array(*map(build_axis_struct, range(len(axes))))))
    counts_df = values_df.groupBy("dimension", *axes).agg(count("*").alias("n"))
    sorted_df, partition_offset, total = _range_partition_with_offsets(
        counts_df, ["dimension", *axes], col("n")
    )
    row_count = max(total // len(axes), 1)
    cumulative_df = sorted_df.withColumn(
        "passed",
        partition_offset
        + F.sum("n").over(Window.partitionBy("range").orderBy("place")),
    )
    cell = expr(
        f"(2 * (passed - dimension * {row_count}L) - n) * {1 << bits - 1}L div {row_count}"
    ).alias("cell")
    return materialize(
        cumulative_df.groupBy("dimension", cell).agg(
            *(F.min(axis).alias(axis) for axis in axes)
        ),
        "cells",
    )


def _range_partition_with_offsets(
    df: DataFrame, order: Sequence[str], weight: Column
) -> tuple[DataFrame, Column, int]:
    """Range-partition, sort and materialize `df`, adding a partition ID (`range`) and an increasing row ID (`place`).

    Also return a column with the cumulative weight of all preceding partitions, and the total weight. The input
    partition ID is the final tiebreaker, so a skewed sort key can be spread across several partitions.
    """
    salted_df = df.withColumn("origin", spark_partition_id())
    sorted_df = salted_df.repartitionByRange(*order, "origin").sortWithinPartitions(
        *order
    )
    indexed_df = sorted_df.withColumns(
        {"range": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    materialized_df = materialize(indexed_df, "sorted-ranges")
    weights = dict(materialized_df.groupBy("range").agg(F.sum(weight)).collect())
    *offsets, total = accumulate(
        (weights.get(index, 0) for index in range(max(weights, default=0) + 1)),
        initial=0,
    )
    return (
        materialized_df,
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[range]"),
        total,
    )
