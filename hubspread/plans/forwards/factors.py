"""Principal component analysis (PCA) of forward curve price changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, datediff, lag, months_between, when, year

from hubspread.functions.market_time import month_start
from hubspread.operators.factors import factor_scores, principal_factors
from hubspread.operators.tasks import estimate_num_partitions
from hubspread.plans.forwards.quotes import get_decoded_quotes
from hubspread.sources.tables import Source, read_table
from hubspread.sources.workspace import materialize

_CONTRACT_KEYS = ["contract", "contract_type"]
_CONTRACT_DATE_KEYS = [*_CONTRACT_KEYS, "trade_date"]
# A component variance below this threshold is treated as floating-point noise.
_MIN_VARIANCE = 1e-6


def tenor_price_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean price `change` of each daily and monthly contract by trade date and tenor.

    A strip's change is measured from the contract's previous priced date and requires a price on both dates. `tenor`
    is the time to delivery, in days for daily contracts and in calendar months for monthly contracts.
    """
    quotes = get_decoded_quotes(
        spark, source, _CONTRACT_KEYS, contract_type=["Daily", "Monthly"]
    )
    quotes = quotes.dropna(subset=["strip", "settlement_price"])
    num_partitions = estimate_num_partitions(
        read_table(spark, source, "forward_prices")
    )
    prices = (
        quotes.repartition(num_partitions, *_CONTRACT_KEYS, "strip")
        .groupBy(*_CONTRACT_KEYS, "strip", "trade_date")
        .agg(avg("settlement_price").alias("price"))
    )
    strip_window = Window.partitionBy(*_CONTRACT_KEYS, "strip").orderBy("trade_date")
    months_ahead = months_between(month_start("strip"), month_start("trade_date")).cast(
        "int"
    )
    tenor = when(
        col("contract_type") == "Daily", datediff("strip", "trade_date")
    ).otherwise(months_ahead)
    changes = prices.withColumns(
        {
            "since": lag("trade_date").over(strip_window),
            "change": col("price") - lag("price").over(strip_window),
        }
    )
    dates = (
        quotes.select(*_CONTRACT_DATE_KEYS)
        .repartition(num_partitions, *_CONTRACT_DATE_KEYS)
        .distinct()
    )
    lagged_dates = dates.withColumn(
        "before",
        lag("trade_date").over(
            Window.partitionBy(*_CONTRACT_KEYS).orderBy("trade_date")
        ),
    )
    return (
        changes.repartition(num_partitions, *_CONTRACT_DATE_KEYS)
        .join(lagged_dates, _CONTRACT_DATE_KEYS)
        # `since` is never later than `before`. An equality would become a join key and cost another shuffle.
        .filter(col("since") >= col("before"))
        .groupBy(*_CONTRACT_DATE_KEYS, tenor.alias("tenor"))
        .agg(avg("change").alias("change"))
    )


def forward_curve_factors(
    spark: SparkSession, source: Source, *, factors: int = 3
) -> DataFrame:
    """Compute the principal components of each contract's `tenor_price_changes`, usually level, slope and curvature.

    Each component has a `loading` per tenor, a daily `variance` and an `explained_share` of the total variance. `days`
    counts the dates with price changes. Missing changes on those dates are imputed with the tenor's mean.
    """
    changes = materialize(tenor_price_changes(spark, source), "tenor-changes")
    return _fit_curve_factors(changes, factors).withColumnRenamed(
        "observations", "days"
    )


def forward_factor_moves(
    spark: SparkSession, source: Source, *, factors: int = 3
) -> DataFrame:
    """Compute each contract's daily scores on its `forward_curve_factors`, to detect unusual curve shifts or twists.

    See `factor_scores` for the output columns. The factors are fitted on the full history, so the scores are in-sample
    and not suitable for forecasting.
    """
    changes = materialize(tenor_price_changes(spark, source), "tenor-changes")
    return factor_scores(
        changes,
        _fit_curve_factors(changes, factors),
        _CONTRACT_KEYS,
        "trade_date",
        "tenor",
        "change",
    )


def _fit_curve_factors(changes: DataFrame, factors: int) -> DataFrame:
    return principal_factors(
        changes,
        _CONTRACT_KEYS,
        "trade_date",
        "tenor",
        "change",
        year("trade_date"),
        factors,
        _MIN_VARIANCE,
    )
