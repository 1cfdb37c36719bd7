"""Exact k-nearest-neighbour search over Voronoi cells.

Based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). Points are assigned
to the cell of their nearest pivot, and large cells are split into blocks of bounded size. A point's k-th neighbour
within its own block bounds its search radius, so only blocks that may intersect that radius are searched.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    flatten,
    pandas_udf,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from hubspread.sources.workspace import materialize

# Pivots are serialised with every task. Above this limit, cells grow and are split into more blocks.
MAX_PIVOTS = 4096


def nearest_neighbours(
    points: DataFrame, key: str, vector: str, k: int, block_size: int = 1000
) -> DataFrame:
    """Return `key`, `place` (rank), `neighbour` and Euclidean `distance` for each point's `k` nearest other points.

    Keys must be unique and vectors must be arrays of equal length.
    """
    key_type = points.schema[key].dataType.simpleString()
    points = materialize(
        points.select(col(key).alias("key"), col(vector).alias("vector")), "points"
    )
    num_pivots = min(math.ceil(points.count() / block_size), MAX_PIVOTS)
    pivots = np.array(
        [row.vector for row in points.orderBy(xxhash64("key")).take(num_pivots)]
    )
    blocks, blocks_per_cell = _pack_blocks(points, pivots, block_size)

    routed_queries = blocks.mapInPandas(
        partial(_route_queries, pivots=pivots, blocks_per_cell=blocks_per_cell, k=k),
        f"cell int, block int, visitor_keys array<{key_type}>, visitor_vectors array<double>",
    )
    candidates = routed_queries.join(blocks, ["cell", "block"]).mapInPandas(
        partial(_search_blocks, k=k),
        f"key {key_type}, neighbour {key_type}, distance double",
    )
    rank = row_number().over(Window.partitionBy("key").orderBy("distance", "neighbour"))
    ranked = candidates.select(
        col("key").alias(key), rank.alias("place"), "neighbour", "distance"
    )
    return ranked.where(col("place") <= k)


def _pack_blocks(
    points: DataFrame, pivots: np.ndarray, block_size: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return one row per block, with its keys and flattened vectors, and the number of blocks per cell."""

    @pandas_udf("int")
    def nearest_pivot(vectors: pd.Series) -> pd.Series:
        return pd.Series(_distances(np.stack(vectors), pivots).argmin(axis=1))

    assigned = materialize(points.withColumn("cell", nearest_pivot("vector")), "cells")
    block_counts = assigned.groupBy("cell").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    blocks = (
        assigned.join(block_counts, "cell")
        .groupBy("cell", pmod(F.hash("key"), "blocks").cast("int").alias("block"))
        .agg(collect_list(struct("key", "vector")).alias("members"))
        .select(
            "cell",
            "block",
            col("members.key").alias("member_keys"),
            flatten("members.vector").alias("member_vectors"),
        )
    )
    return blocks, dict(block_counts.take(MAX_PIVOTS))


def _route_queries(
    batches: Iterator[pd.DataFrame],
    pivots: np.ndarray,
    blocks_per_cell: dict[int, int],
    k: int,
) -> Iterator[pd.DataFrame]:
    """Route each query point to its own block and to every other block that could contain a nearer neighbour."""
    for batch in batches:
        for row in batch.itertuples():
            keys = row.member_keys
            vectors = row.member_vectors.reshape(len(keys), -1)
            within_radius = (
                _cell_distances(vectors, pivots, row.cell)
                < _search_radii(vectors, k)[:, None]
            )
            for cell, num_blocks in blocks_per_cell.items():
                for block in range(num_blocks):
                    mask = within_radius[:, cell] | (
                        (cell, block) == (row.cell, row.block)
                    )
                    if mask.any():
                        yield pd.DataFrame(
                            [(cell, block, keys[mask], vectors[mask].ravel())]
                        )


def _search_blocks(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Find the nearest neighbours within a block for each query point routed to it."""
    for batch in batches:
        for row in batch.itertuples():
            distances = _distances(
                row.visitor_vectors.reshape(len(row.visitor_keys), -1),
                row.member_vectors.reshape(len(row.member_keys), -1),
            )
            # Take k + 1 candidates, because a point matches itself in its own block.
            num_candidates = min(k + 1, len(row.member_keys))
            nearest_idx = np.argpartition(distances, num_candidates - 1, axis=1)[
                :, :num_candidates
            ]
            candidates = pd.DataFrame(
                {
                    "key": np.repeat(row.visitor_keys, num_candidates),
                    "neighbour": row.member_keys[nearest_idx.ravel()],
                    "distance": np.take_along_axis(
                        distances, nearest_idx, axis=1
                    ).ravel(),
                }
            )
            yield candidates[candidates["key"] != candidates["neighbour"]]


def _search_radii(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return each vector's distance to its k-th nearest neighbour, or infinity if there are too few vectors."""
    if len(vectors) <= k:
        return np.full(len(vectors), np.inf)
    return np.partition(_distances(vectors, vectors), k, axis=1)[:, k]


def _cell_distances(
    vectors: np.ndarray, pivots: np.ndarray, source_cell: int
) -> np.ndarray:
    """Return lower bounds on the distance to each cell, using the bisector of its pivot and the source cell's."""
    squared = _distances(vectors, pivots) ** 2
    pivot_dist = _distances(pivots, pivots[[source_cell]]).ravel()
    return np.divide(
        squared - squared[:, [source_cell]],
        2 * pivot_dist,
        out=np.zeros_like(squared),
        where=pivot_dist > 0,
    )


def _distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances from differences, so that equal vectors give exactly zero."""
    squared = np.empty((len(columns), len(rows)))
    for index, column in enumerate(columns):
        differences = rows - column
        squared[index] = np.einsum("ij,ij->i", differences, differences)
    return np.sqrt(squared.T)
