"""Pre-run schema and data quality checks for all input tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hubspread.sources.schemas import CURVE_NAME_COLUMNS, SCHEMAS
from hubspread.sources.sinks import write_table
from hubspread.sources.tables import Source, validate_table_schemas, read_table
from hubspread.sources.workspace import new_scratch_path

# Each fact table's foreign key column and the catalogue table it references.
_CATALOGUES = {
    "prices": ("curve_id", "price_curves"),
    "series": ("series_id", "series_curves"),
    "forward_prices": ("curve_id", "forward_curves"),
}


def input_schema_audit(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Validate every input file's schema, then write per-column counts of missing values and orphaned foreign keys.

    A missing column or type mismatch raises `SchemaError` before anything is written. Null and NaN count as missing.
    `unknown_count` is the number of rows whose foreign key has no catalogue match; it is null for other columns.
    """
    validate_table_schemas(spark, source, SCHEMAS)
    report = reduce(
        DataFrame.union, (_audit_table(spark, source, table) for table in SCHEMAS)
    )
    return write_table(
        report, output_dir or new_scratch_path(spark, "input-audit"), "input_audit"
    )


def _audit_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Audit a table in one scan, pre-aggregating by foreign key so only distinct keys are joined to the catalogues."""
    column_names = SCHEMAS[table].names
    catalogues = _load_catalogues(spark, source, table)
    missing_counts = [
        count_if(isnull(name)).alias(f"missing_{name}") for name in column_names
    ]
    counts = (
        read_table(spark, source, table)
        .groupBy(*catalogues)
        .agg(count("*").alias("rows"), *missing_counts)
    )
    for name, valid_ids in catalogues.items():
        counts = counts.join(
            valid_ids.toDF(name).withColumn(f"listed_{name}", lit(True)), name, "left"
        )

    def sum_or_zero(value: Column | str) -> Column:
        return coalesce(F.sum(value), lit(0))

    def build_column_stats(name: str) -> Column:
        orphan_count = when(isnotnull(name) & isnull(f"listed_{name}"), col("rows"))
        return struct(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(f"missing_{name}").alias("missing_count"),
            (
                sum_or_zero(orphan_count)
                if name in catalogues
                else lit(None).cast("long")
            ).alias("unknown_count"),
        )

    return counts.agg(
        array(*map(build_column_stats, column_names)).alias("lines")
    ).select(inline("lines"))


def _load_catalogues(
    spark: SparkSession, source: Source, table: str
) -> dict[str, DataFrame]:
    """Return the valid ids for each of the table's foreign key columns."""
    if table == "forward_curves":
        lookups = read_table(spark, source, "forward_lookups")
        return {
            f"{kind}_id": lookups.filter(col("kind") == kind).select("lookup_id")
            for kind in CURVE_NAME_COLUMNS
        }
    if table in _CATALOGUES:
        key_col, catalogue = _CATALOGUES[table]
        return {key_col: read_table(spark, source, catalogue).select(key_col)}
    return {}
