"""Approximate k-nearest neighbours using NN-Descent, which compares each point's neighbours with each other.

In high dimensions an exact search has to compare nearly every pair. This implementation follows Dong et al.,
"Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures" (2011). It initialises the graph
from the nearest points within random blocks and refines it iteratively, with a bounded number of comparisons per
point in each iteration. It stops once it reaches the target recall on a sample with brute-force ground truth.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from hubspread.sources.workspace import materialize

RECALL_SAMPLE = 500

# Each point keeps this multiple of k edges. The limit grows by 50% when an iteration improves recall by under 1%.
_CANDIDATES_PER_NEIGHBOUR = 4
_CONVERGENCE_THRESHOLD = 0.01
_ROUNDING_TOLERANCE = 1e-9


class NeighbourSearchResult(NamedTuple):
    """The neighbours found, the recall measured on a sample, and an upper bound on comparisons per point."""

    rows: DataFrame
    recall: float
    comparisons_per_point: int


def approximate_neighbours(
    points: DataFrame,
    key: str,
    vector: str,
    k: int,
    recall: float = 0.95,
    block_size: int = 1000,
) -> NeighbourSearchResult:
    """Find `k` approximate neighbours per point, as `key`, `place` (rank), `neighbour` and exact Euclidean `distance`.

    Keys must be unique and vectors must be arrays of equal length. The search is exact for up to `block_size` points.
    """
    points = materialize(
        points.select(col(key).alias("key"), col(vector).alias("vector")), "points"
    )
    num_points = points.count()
    max_edges = _CANDIDATES_PER_NEIGHBOUR * k
    num_blocks = max(math.ceil(num_points / max(block_size, 4 * max_edges)), 1)
    # Hash points into blocks twice, with different seeds, so that the initial edges connect the blocks.
    block_ids = [
        pmod(xxhash64("key", lit(seed)), lit(num_blocks)) * 2 + seed
        for seed in range(min(num_blocks, 2))
    ]
    members = points.withColumn("group", explode(array(*block_ids))).withColumn(
        "radius", lit(math.inf)
    )
    edges = _keep_shortest_links(_links_within_groups(members, max_edges), max_edges)
    current_recall = 1.0
    comparisons = len(block_ids) * num_points // num_blocks

    if num_blocks > 1:
        exact_radii = _sample_exact_radii(points, k)
        previous_recall = -math.inf
        for seed in count():
            current_recall = _estimate_recall(edges, exact_radii, k)
            if current_recall >= recall:
                break
            if (
                current_recall - previous_recall
                < _CONVERGENCE_THRESHOLD * previous_recall
            ):
                max_edges += max_edges // 2
            if max_edges > block_size:
                raise ArithmeticError(
                    f"The neighbour search did not converge beyond a recall of {current_recall:.2f}"
                )
            new_edges = _links_within_groups(
                _build_candidate_groups(points, edges, max_edges, seed), max_edges
            )
            edges = _keep_shortest_links(
                edges.drop("place").unionByName(new_edges), max_edges
            )
            previous_recall = current_recall
            comparisons = comparisons + (2 * max_edges + 1) ** 2
    neighbours = edges.where(col("place") <= k).select(
        col("key").alias(key), "place", "neighbour", "distance"
    )
    return NeighbourSearchResult(neighbours, current_recall, comparisons)


def _place(partition_key: str, *order: str | Column) -> Column:
    return row_number().over(Window.partitionBy(partition_key).orderBy(*order))


def _keep_shortest_links(edges: DataFrame, max_edges: int) -> DataFrame:
    """Deduplicate edges and materialize the `max_edges` shortest per point, with their rank in `place`."""
    deduplicated = edges.groupBy("key", "neighbour").agg(
        F.min("distance").alias("distance")
    )
    ranked = deduplicated.withColumn("place", _place("key", "distance", "neighbour"))
    return materialize(ranked.where(col("place") <= max_edges), "links")


def _build_candidate_groups(
    points: DataFrame, edges: DataFrame, max_edges: int, seed: int
) -> DataFrame:
    """Group each point with its neighbours and up to `max_edges` reverse neighbours, resampled in each iteration.

    A member's `radius` is the distance beyond which a new edge cannot improve its neighbour list.
    """
    outgoing = edges.select(
        col("key").alias("group"), explode(array("key", "neighbour")).alias("key")
    )
    ranked = edges.withColumn(
        "draw", _place("neighbour", xxhash64("key", "neighbour", lit(seed)))
    )
    incoming = ranked.where(col("draw") <= max_edges).select(
        col("neighbour").alias("group"), "key"
    )
    radii = edges.where(col("place") == max_edges).select(
        "key", col("distance").alias("radius")
    )
    return (
        outgoing.union(incoming)
        .distinct()
        .join(points.join(radii, "key", "left").fillna(math.inf, "radius"), "key")
    )


def _links_within_groups(members: DataFrame, per_member: int) -> DataFrame:
    """Return edges from each member to its nearest neighbours within the same size-bounded `group`."""
    key_type = members.schema["key"].dataType.simpleString()
    sorted_members = sort_array(collect_list(struct("key", "radius", "vector")))
    groups = members.groupBy("group").agg(sorted_members.alias("all"))
    return groups.select(
        "all.key", "all.radius", flatten("all.vector").alias("vectors")
    ).mapInPandas(
        partial(_link_group_members, per_member=per_member),
        f"key {key_type}, neighbour {key_type}, distance double",
    )


def _link_group_members(
    batches: Iterator[pd.DataFrame], per_member: int
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        edges = []
        for keys, radii, flat_vectors in batch.itertuples(index=False):
            vectors = flat_vectors.reshape(len(keys), -1)
            # Request one extra neighbour, because each member also matches itself.
            row_idx, col_idx, distances = _find_nearest(
                vectors, vectors, per_member + 1
            )
            mask = (row_idx != col_idx) & ~(distances > radii[row_idx])
            edges.append((keys[row_idx[mask]], keys[col_idx[mask]], distances[mask]))
        yield pd.DataFrame(
            dict(
                zip(["key", "neighbour", "distance"], map(np.concatenate, zip(*edges)))
            )
        )


def _find_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each query's `k` nearest candidates using inner products; return both indices and the exact distances."""
    centre = np.median(candidates, axis=0)
    k = min(k, len(candidates))
    centred = candidates - centre
    distance_scores = (centred * centred).sum(axis=1) - 2 * (
        queries - centre
    ) @ centred.T
    row_idx = np.repeat(np.arange(len(queries)), k)
    col_idx = np.argpartition(distance_scores, k - 1, axis=1)[:, :k].ravel()
    return (
        row_idx,
        col_idx,
        np.linalg.norm(queries[row_idx] - candidates[col_idx], axis=1),
    )


def _sample_exact_radii(points: DataFrame, k: int) -> DataFrame:
    """Return the exact distance to the k-th nearest neighbour for a sample of the points."""
    keys, sample = map(
        np.array, zip(*points.orderBy(xxhash64("key")).take(RECALL_SAMPLE))
    )

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row_idx, _, distances = _find_nearest(
                sample, np.stack(batch["vector"]), k + 1
            )
            yield pd.DataFrame({"key": keys[row_idx], "radius": distances})

    nearest = points.mapInPandas(
        search_batches,
        f"key {points.schema['key'].dataType.simpleString()}, radius double",
    )
    return materialize(
        nearest.withColumn("nth", _place("key", "radius")).where(col("nth") == k + 1),
        "true-radii",
    )


def _estimate_recall(edges: DataFrame, exact_radii: DataFrame, k: int) -> float:
    is_true_neighbour = col("distance") <= col("radius") * (1 + _ROUNDING_TOLERANCE)
    sampled = edges.where(col("place") <= k).join(broadcast(exact_radii), "key")
    return sampled.agg(avg(is_true_neighbour.cast("int"))).first()[0]
