"""Price table readers and filters shared by the hub, curve and node queries."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hubspread.functions.columns import any_of
from hubspread.functions.market_time import day_of
from hubspread.market import DAY_AHEAD, REAL_TIME, SpotMarket
from hubspread.operators.hourly import hourly_pivot, pivot_quarter_sums, quarter_sums
from hubspread.operators.joins import join_catalogue, join_selection
from hubspread.sources.tables import Source, read_table

BOTH_MARKETS = (DAY_AHEAD, REAL_TIME)


def read_price_tables(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Read the price table and its curve catalogue."""
    return read_table(spark, source, "prices"), read_table(
        spark, source, "price_curves"
    )


def in_market(*markets: SpotMarket) -> Column:
    """Build a predicate that matches catalogue rows in any of the given markets."""
    return any_of(
        (col("market_type") == market.market_type)
        & (col("interval_minutes") == market.interval_minutes)
        for market in markets
    )


def point_curves(
    curves: DataFrame, markets: Sequence[SpotMarket] = BOTH_MARKETS
) -> DataFrame:
    """Filter the catalogue to curves in the given markets with a non-null settlement point."""
    return curves.filter(in_market(*markets) & col("settlement_point").isNotNull())


def curve_prices(
    spark: SparkSession,
    source: Source,
    curve_filter: Column,
    price_filter: Column | None = None,
) -> DataFrame:
    """Return non-null prices joined to the catalogue rows that match `curve_filter`.

    `price_filter` is a predicate on `value` that is pushed down to the scan.
    """
    prices = read_table(spark, source, "prices", price_filter).filter(
        col("value").isNotNull()
    )
    return join_catalogue(
        prices,
        read_table(spark, source, "price_curves").filter(curve_filter),
        "curve_id",
    )


def get_prices_for_points(
    spark: SparkSession, source: Source, points: Iterable[str], *markets: SpotMarket
) -> DataFrame:
    """Return prices and catalogue columns for a small set of settlement points in the given markets."""
    prices, curves = read_price_tables(spark, source)
    selected_curves = curves.filter(
        in_market(*markets) & col("settlement_point").isin(list(points))
    )
    return join_selection(prices, selected_curves, "curve_id")


def point_hours(
    prices: DataFrame,
    curves: DataFrame,
    markets: Sequence[SpotMarket],
    by_day: bool = False,
) -> DataFrame:
    """Compute hourly `da_price` and `rt_price` for each settlement point, aggregated across its curves.

    The shuffle key is a numeric `point_id` (the point's minimum curve id), and names are joined back afterwards. With
    `by_day`, the result keeps `point_id` and `day` and is partitioned by both, so daily aggregations need no shuffle.
    """
    point_id = F.min("curve_id").over(Window.partitionBy("settlement_point"))
    catalogue = point_curves(curves, markets).withColumn("point_id", point_id)
    point_names = catalogue.filter(col("curve_id") == col("point_id")).select(
        "point_id", "settlement_point"
    )
    point_ids = catalogue.select(
        "curve_id", "point_id", in_market(REAL_TIME).alias("real_time")
    )
    columns = {market == REAL_TIME: f"{market.short_name}_price" for market in markets}
    sums = quarter_sums(
        join_catalogue(prices, point_ids, "curve_id"),
        ["point_id", "real_time"],
        "start_time",
        "value",
    )
    partition_keys = ["point_id", "day"] if by_day else []
    if by_day:
        sums = sums.withColumn("day", day_of("hour_start")).repartition(*partition_keys)
    hourly = pivot_quarter_sums(
        sums, partition_keys or ["point_id"], "real_time", columns
    )
    return join_catalogue(hourly, point_names, "point_id").select(
        *partition_keys, "settlement_point", "hour_start", *columns.values()
    )


def point_spreads(
    prices: DataFrame, curves: DataFrame, by_day: bool = False
) -> DataFrame:
    """Compute `da_price`, `rt_price` and their difference `dart` for each point and hour priced in both markets."""
    return with_dart(point_hours(prices, curves, BOTH_MARKETS, by_day))


def with_dart(hourly_prices: DataFrame) -> DataFrame:
    """Drop rows missing `da_price` or `rt_price`, and add their difference as `dart`."""
    complete_prices = hourly_prices.dropna(subset=["da_price", "rt_price"])
    return complete_prices.withColumn("dart", col("da_price") - col("rt_price"))


def hourly_hub_prices(
    spark: SparkSession, source: Source, market: SpotMarket, columns: dict[str, str]
) -> DataFrame:
    """Pivot prices to one row per hour; `columns` maps each settlement point to its output column name."""
    prices = get_prices_for_points(spark, source, columns, market)
    return hourly_pivot(prices, [], "start_time", "value", "settlement_point", columns)
