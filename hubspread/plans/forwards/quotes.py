"""Decode futures settlements into quotes.

A settlement references only its curve. The curve holds the delivery period (strip) and six IDs, which the lookup
table maps to names. Curves are filtered and joined by ID; names are joined last and only where needed.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hubspread.operators.joins import broadcast_if_few_rows, join_catalogue
from hubspread.sources.schemas import CURVE_NAME_COLUMNS
from hubspread.sources.tables import Source, read_table

QUOTE_COLUMNS = (
    "curve_id",
    "trade_date",
    "strip",
    "expiration_date",
    "settlement_price",
    *CURVE_NAME_COLUMNS,
)

# Join keys that identify a contract in the import list.
IMPORT_NAMES = ("commodity", "contract", "exchange")


def select_curves(
    spark: SparkSession, source: Source, **names: str | Sequence[str]
) -> DataFrame:
    """Filter curves by their lookup names, for example `hub="Henry"` or `contract=["END", "NED"]`."""
    curves = read_table(spark, source, "forward_curves")
    lookups = read_table(spark, source, "forward_lookups")
    for kind, allowed_names in names.items():
        allowed_names = (
            [allowed_names] if isinstance(allowed_names, str) else list(allowed_names)
        )
        matching_lookups = lookups.filter(
            (col("kind") == kind) & col("name").isin(allowed_names)
        )
        ids = matching_lookups.select(col("lookup_id").alias(f"{kind}_id"))
        curves = join_catalogue(curves, ids, f"{kind}_id", "left_semi")
    return curves


def with_lookup_names(
    df: DataFrame, lookups: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Add the lookup name for each `<kind>_id` column, or null if the ID is unknown or belongs to another kind.

    The kind is checked after the join so that all joins reuse one broadcast of the lookup table.
    """
    for kind in kinds:
        keyed_lookups = lookups.withColumnRenamed("lookup_id", f"{kind}_id")
        name = when(col("kind") == kind, col("name"))
        df = (
            join_catalogue(df, keyed_lookups, f"{kind}_id", "left")
            .withColumn(kind, name)
            .drop("kind", "name")
        )
    return df


def get_curve_quotes(
    spark: SparkSession,
    source: Source,
    curves: DataFrame,
    kinds: Sequence[str] = (),
    traded_after: date | None = None,
) -> DataFrame:
    """Join settlements to `curves` and add the lookup names for the given `kinds`."""
    settlements = read_table(spark, source, "forward_prices")
    if traded_after:
        settlements = settlements.filter(col("trade_date") > traded_after)
    quotes = settlements.join(broadcast_if_few_rows(curves), "curve_id")
    return (
        with_lookup_names(quotes, read_table(spark, source, "forward_lookups"), kinds)
        if kinds
        else quotes
    )


def get_decoded_quotes(
    spark: SparkSession,
    source: Source,
    kinds: Sequence[str],
    **names: str | Sequence[str],
) -> DataFrame:
    """Return quotes for curves matching `names`, with lookup names for `kinds`. Drop rows missing any of those."""
    quotes = get_curve_quotes(
        spark, source, select_curves(spark, source, **names), kinds
    )
    return quotes.dropna(subset=list(kinds))


def get_decoded_curves(
    spark: SparkSession, source: Source, *, kinds: Sequence[str] = CURVE_NAME_COLUMNS
) -> DataFrame:
    """Return every curve with its strip, expiration date and lookup names for the given `kinds`."""
    curves = read_table(spark, source, "forward_curves")
    lookups = read_table(spark, source, "forward_lookups")
    return with_lookup_names(curves, lookups, kinds).select(
        "curve_id", "strip", "expiration_date", *kinds
    )


def forward_quotes_decoded(spark: SparkSession, source: Source) -> DataFrame:
    """Return every settlement with its curve's dates and six lookup names, which are null for unknown curves."""
    curves = broadcast_if_few_rows(read_table(spark, source, "forward_curves"))
    quotes = read_table(spark, source, "forward_prices").join(
        curves, "curve_id", "left"
    )
    return with_lookup_names(
        quotes, read_table(spark, source, "forward_lookups"), CURVE_NAME_COLUMNS
    ).select(*QUOTE_COLUMNS)


def forward_import_match(spark: SparkSession, source: Source) -> DataFrame:
    """Left join curves to the import list on commodity, contract and exchange.

    Unmatched curves have `listed` set to false. A curve with multiple matches appears once per match, which shows
    where a join to the list would duplicate quotes.
    """
    curves = get_decoded_curves(spark, source, kinds=IMPORT_NAMES)
    contract_imports = read_table(spark, source, "contract_imports").withColumn(
        "listed", lit(True)
    )
    matches = join_catalogue(curves, contract_imports, list(IMPORT_NAMES), "left")
    return matches.select("curve_id", *IMPORT_NAMES, "listed").fillna({"listed": False})
