"""Publish the input tables to the session catalog."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from hubspread.sources.tables import Source
from hubspread.sources.warehouse import publish_warehouse, refresh_warehouse
from hubspread.sources.workspace import new_scratch_path


def warehouse_publish(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    database: str = "",
    whole_curves: bool = False,
    incremental: bool = False,
) -> DataFrame:
    """Publish all input tables to the catalog and return the row count of each published table.

    Fact tables are bucketed by curve and month. See `publish_warehouse` for the options. After publishing,
    `open_warehouse(spark, output_dir)` can be used as the source for any query. An `incremental` run reads only
    the files added since the previous incremental run; see `refresh_warehouse`.
    """
    warehouse_dir = output_dir or new_scratch_path(spark, "warehouse")
    publish = refresh_warehouse if incremental else publish_warehouse
    warehouse = publish(
        spark, source, warehouse_dir, database=database, whole_curves=whole_curves
    )
    row_counts = (
        df.agg(lit(table).alias("table_name"), count("*").alias("row_count"))
        for table, df in warehouse.items()
    )
    return reduce(DataFrame.union, row_counts)
