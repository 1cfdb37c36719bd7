"""Repartitioning with a partition count based on the row count.

Spark sizes tasks by compressed bytes, and a file split can hold tens of millions of prices. When keys are nearly
unique, partial aggregation within such a split saves nothing and spills to disk. Repartitioning first balances rows
across tasks, and later operations whose keys include the partition keys need no further shuffle.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000

# Minimum number of rows that justifies a separate task or output file.
_MIN_ROWS = 20_000
# Up to this many partitions, Spark by default writes shuffle output directly to files, without buffering or spilling.
_UNBUFFERED_TASKS = 200


def estimate_num_partitions(df: DataFrame) -> int:
    """Count `df` and return a partition count that gives each partition at most about 2 * `ROWS_PER_TASK` rows."""
    num_rows = df.count()
    target_partitions = math.ceil(num_rows / ROWS_PER_TASK)
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, num_rows // _MIN_ROWS
    )
    return max(
        min(target_partitions, _UNBUFFERED_TASKS),
        target_partitions // 2,
        parallelism,
        1,
    )


def repartition_by_hash(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `df` by `keys`, using the partition count from `estimate_num_partitions`."""
    return df.repartition(estimate_num_partitions(df), *keys)


def repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Like `repartition_by_hash`, but by range. With a leading time key, each task covers few date partitions."""
    return df.repartitionByRange(estimate_num_partitions(df), *keys)
