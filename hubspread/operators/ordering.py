"""Global sorting of DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from hubspread.functions.columns import ColumnOrName
from hubspread.operators.tasks import estimate_num_partitions


def sort_with_salted_ties(
    df: DataFrame, *order: ColumnOrName, sized_like: DataFrame | None = None
) -> DataFrame:
    """Sort by `order`, salting the sort key to avoid skew. The order of ties is unspecified.

    A plain sort sends all rows with equal keys to one task. Appending the source partition ID as the last key lets
    range partitioning split a hot key across partitions.

    The partition count scales with the row count. `sized_like` is an equally long DataFrame that is cheaper to count.
    """
    salted = df.withColumn("_origin", spark_partition_id())
    keys = [*order, "_origin"]
    num_partitions = estimate_num_partitions(df if sized_like is None else sized_like)
    sorted_df = (
        salted.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)
        if num_partitions > 1
        else salted.sort(*keys)
    )
    return sorted_df.drop("_origin")
