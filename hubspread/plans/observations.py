"""Prices, series and lake feeds combined into one long-format table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hubspread.functions.columns import lookup_label_or_key
from hubspread.market import LOAD_ACTUALS, RENEWABLE_ACTUALS
from hubspread.sources.schemas import decimals_to_double
from hubspread.sources.tables import Source, read_table

# Labels that replace series IDs in the observation table: load zones, system load and system-wide renewables.
OBSERVATION_LABELS = {
    **{
        series_id: zone
        for series_id, zone in LOAD_ACTUALS.items()
        if not zone.startswith("wz_")
    },
    **{
        series_id: region
        for series_id, region in RENEWABLE_ACTUALS.items()
        if region == "system_wide"
    },
}


def observations(spark: SparkSession, source: Source) -> DataFrame:
    """Union the three time-series tables into a common schema, filling missing columns with null."""
    curve_exprs = {
        "prices": col("curve_id").cast("string"),
        "series": lookup_label_or_key("series_id", OBSERVATION_LABELS),
        "lake_curves": col("curve_key"),
    }
    prices, series, lake = (
        read_table(spark, source, table).withColumns(
            {"source": lit(table), "curve": curve_expr}
        )
        for table, curve_expr in curve_exprs.items()
    )
    lake = decimals_to_double(lake).withColumnRenamed("target_time", "start_time")
    return (
        prices.unionByName(series, allowMissingColumns=True)
        .unionByName(lake, allowMissingColumns=True)
        .select("source", "curve", "start_time", "value", "loaded_at", "reference_date")
    )
