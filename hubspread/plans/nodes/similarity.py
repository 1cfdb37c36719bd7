"""Price similarity between settlement points, for finding pricing and hedging proxies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    hour,
    lit,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from hubspread.functions.market_time import day_of
from hubspread.market import DAY_AHEAD, NORTH_HUB
from hubspread.operators.clustering import k_means
from hubspread.operators.components import connected_components
from hubspread.operators.neighbour_graph import approximate_neighbours
from hubspread.operators.neighbours import nearest_neighbours
from hubspread.plans.nodes.spreads import hourly_basis
from hubspread.plans.spot.prices import curve_prices, in_market
from hubspread.sources.tables import Source
from hubspread.sources.workspace import materialize

HOURS_PER_DAY = 24


def basis_profiles(spark: SparkSession, source: Source, hub: str) -> DataFrame:
    """Build each point's `profile` of mean basis to the hub by hour of day, keeping points with all 24 hours."""
    hourly_means = (
        hourly_basis(spark, source, hub)
        .groupBy("settlement_point", hour("hour_start").alias("hour"))
        .agg(avg("basis").alias("basis"))
    )
    profile = sort_array(collect_list(struct("hour", "basis")))["basis"]
    profiles = hourly_means.groupBy("settlement_point").agg(profile.alias("profile"))
    return profiles.filter(size("profile") == HOURS_PER_DAY)


def node_nearest_neighbours(
    spark: SparkSession,
    source: Source,
    *,
    hub: str = NORTH_HUB,
    neighbours: int = 5,
    recall: float = 0.95
) -> DataFrame:
    """Find each point's nearest neighbours by daily basis profile.

    Distances are exact, and `recall` is the approximate minimum fraction of rows that are true nearest neighbours.
    With `recall=1` the search is exact, which approaches an all-pairs comparison when there are many points.
    """
    profiles = basis_profiles(spark, source, hub)
    if recall == 1:
        return nearest_neighbours(profiles, "settlement_point", "profile", neighbours)
    return approximate_neighbours(
        profiles, "settlement_point", "profile", neighbours, recall
    ).rows


def node_shape_clusters(
    spark: SparkSession, source: Source, *, hub: str = NORTH_HUB, clusters: int = 4
) -> DataFrame:
    """Cluster points by mean-centred basis profile to distinguish wind, solar and load-pocket nodes."""
    mean_basis = (
        aggregate("profile", lit(0.0), lambda acc, basis: acc + basis) / HOURS_PER_DAY
    )
    shapes = (
        basis_profiles(spark, source, hub)
        .withColumn("level", mean_basis)
        .withColumn("shape", transform("profile", lambda basis: basis - col("level")))
    )
    return k_means(shapes, "settlement_point", "shape", clusters)


def node_equivalence_groups(
    spark: SparkSession, source: Source, *, min_prices: int = 20
) -> DataFrame:
    """Group points into connected components, linking those that share a day of identical day-ahead prices.

    Only days with at least `min_prices` distinct (time, price) pairs count. Each point is linked to the matching
    point with the smallest name, so even a widely shared day creates one edge per point rather than one per pair.
    """
    fingerprints = materialize(_day_fingerprints(spark, source), "point-days")
    join_keys = ["day", "prices", "fingerprint_1", "fingerprint_2"]
    eligible_days = fingerprints.filter(col("prices") >= min_prices)
    representatives = eligible_days.groupBy(*join_keys).agg(
        F.min("settlement_point").alias("leader")
    )
    components = connected_components(
        eligible_days.join(representatives, join_keys), "settlement_point", "leader"
    )
    components_with_size = components.join(
        components.groupBy("root").agg(count("*").alias("group_size")), "root"
    )
    points = fingerprints.select("settlement_point").distinct()
    return points.join(
        components_with_size, col("settlement_point") == col("node"), "left"
    ).select(
        "settlement_point",
        coalesce("root", "settlement_point").alias("group_name"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _day_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count and an order-independent 128-bit hash of distinct (time, price) pairs per point and day."""
    prices = curve_prices(
        spark, source, in_market(DAY_AHEAD) & col("settlement_point").isNotNull()
    )
    return (
        prices.select("settlement_point", "start_time", "value")
        .distinct()
        .groupBy("settlement_point", day_of("start_time").alias("day"))
        .agg(
            count("*").alias("prices"),
            bit_xor(xxhash64(lit(1), "start_time", "value")).alias("fingerprint_1"),
            bit_xor(xxhash64(lit(2), "value", "start_time")).alias("fingerprint_2"),
        )
    )
