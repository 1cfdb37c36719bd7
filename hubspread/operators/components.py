"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the component size, and the edge count never exceeds that of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from hubspread.sources.workspace import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each `node` connected to another node, with the minimum node of its component as `root`."""
    edges = df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("other")
    )
    edges = materialize(edges.filter(col("node") != col("other")).distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    roots = edges.select(col("other").alias("node"), "other").distinct()
    return edges.unionByName(roots).withColumnRenamed("other", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour, given edges directed from the larger `node` to the smaller `other`."""
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "other")
    return edges.join(min_neighbours, "other", "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src_node = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.select(src_node.alias("node"), col("least").alias("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.min("side").alias("first_side")
    )
    return degrees.filter((col("first_side") == 0) & (col("edges") > 1)).isEmpty()
