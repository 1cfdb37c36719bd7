"""Tests for nearest neighbours, k-means and connected components against brute-force results."""

import numpy as np
import pytest
from pyspark.sql import DataFrame

from hubspread.definitions import build_definition_sql
from hubspread.operators import clustering, neighbours
from hubspread.operators.clustering import k_means
from hubspread.operators.components import connected_components
from hubspread.operators.neighbour_graph import approximate_neighbours
from hubspread.plans.nodes.similarity import (
    node_nearest_neighbours,
    node_shape_clusters,
)
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import run_sql


def make_vector_df(spark, vectors: dict[str, np.ndarray]) -> DataFrame:
    return make_df(spark, "point string, vector array<double>", vectors.items())


def named(*arrays: np.ndarray) -> dict[str, np.ndarray]:
    return {f"P{i}": vector for i, vector in enumerate(np.concatenate(arrays))}


@pytest.fixture(scope="module")
def profiles(sample_tables) -> dict[str, np.ndarray]:
    table = run_sql(build_definition_sql("basis_profiles"), sample_tables).to_pydict()
    return dict(zip(table["settlement_point"], np.array(table["profile"])))


def assert_exact_neighbours(
    result_df: DataFrame, vectors: dict[str, np.ndarray], k: int
) -> None:
    neighbours_by_point: dict[str, list[tuple]] = {name: [] for name in vectors}
    for name, *row in collect_sorted_rows(result_df):
        neighbours_by_point[name].append(row)
    for name, vector in vectors.items():
        exact_distances = {
            other: np.linalg.norm(vector - vectors[other])
            for other in vectors
            if other != name
        }
        ranks, neighbour_ids, distances = (
            zip(*neighbours_by_point[name]) if exact_distances else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(k, len(exact_distances)) + 1))
        assert len(set(neighbour_ids)) == len(neighbour_ids)
        assert list(distances) == pytest.approx(
            [exact_distances[other] for other in neighbour_ids], abs=1e-9
        )
        assert list(distances) == pytest.approx(
            sorted(exact_distances.values())[:k], abs=1e-9
        )


def assert_clusters_converged(
    result_df: DataFrame, vectors: dict[str, np.ndarray], num_clusters: int
) -> None:
    names, labels, distances = map(np.array, zip(*collect_sorted_rows(result_df)))
    assert list(names) == sorted(vectors)
    assert list(dict.fromkeys(labels)) == list(range(num_clusters))
    points = np.array([vectors[name] for name in names])
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels], abs=1e-7
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-7)


@pytest.mark.parametrize("max_pivots", [3, 4096])
def test_neighbours_are_exact_across_blocks_with_duplicate_vectors(
    spark, monkeypatch, max_pivots
):
    monkeypatch.setattr(neighbours, "MAX_PIVOTS", max_pivots)
    rng = np.random.default_rng(1)
    vectors = named(
        np.ones((100, 4)),
        rng.normal(size=(150, 4)),
        rng.normal(40, 1e-3, (49, 4)),
        [[1e6] * 4],
    )
    result_df = neighbours.nearest_neighbours(
        make_vector_df(spark, vectors), "point", "vector", 5, block_size=16
    )
    assert_exact_neighbours(result_df, vectors, 5)


def run_and_verify_search(spark, points: np.ndarray) -> int:
    """Run an approximate nearest neighbour search and return the number of comparisons per point.

    Checks a sample of points for five distinct neighbours each, correct distances and recall of at least 0.9.
    """
    vectors_df = make_df(spark, "point long, vector array<double>", enumerate(points))
    search_result = approximate_neighbours(
        vectors_df, "point", "vector", 5, block_size=250
    )
    neighbours_by_point = np.array(collect_sorted_rows(search_result.rows)).reshape(
        -1, 5, 4
    )
    assert neighbours_by_point[:, :, :2].tolist() == [
        [[point, rank] for rank in range(1, 6)] for point in range(len(points))
    ]
    hits = []
    for point_id in range(0, len(points), len(points) // 1000):
        _, _, neighbour_ids, distances = neighbours_by_point[point_id].T
        exact_distances = np.linalg.norm(points - points[point_id], axis=1)
        assert len({point_id, *neighbour_ids}) == 6 and np.allclose(
            distances, exact_distances[neighbour_ids.astype(int)]
        )
        hits.append(distances <= np.partition(exact_distances, 5)[5] + 1e-9)
    assert np.mean(hits) >= 0.9
    return search_result.comparisons_per_point


def test_comparisons_per_point_scale_sublinearly(spark):
    comparisons_1k, comparisons_10k = (
        run_and_verify_search(spark, np.random.default_rng(3).normal(size=(size, 24)))
        for size in (1_000, 10_000)
    )
    assert comparisons_10k < 3 * comparisons_1k


def test_approximate_search_handles_duplicate_vectors_and_outlier(spark):
    random_points = np.random.default_rng(4).normal(size=(665, 24))
    run_and_verify_search(
        spark, np.concatenate([np.ones((334, 24)), random_points, [[1e6] * 24]])
    )


@pytest.mark.parametrize("count", [1, 3])
def test_search_returns_all_other_points_when_fewer_than_k(spark, count):
    vectors = named(np.eye(3)[:count])
    assert_exact_neighbours(
        neighbours.nearest_neighbours(
            make_vector_df(spark, vectors), "point", "vector", 5
        ),
        vectors,
        5,
    )
    assert_exact_neighbours(
        approximate_neighbours(
            make_vector_df(spark, vectors), "point", "vector", 5
        ).rows,
        vectors,
        5,
    )


def test_node_neighbours(spark, sample_tables, profiles):
    assert_exact_neighbours(node_nearest_neighbours(spark, sample_tables), profiles, 5)


def test_node_clusters(spark, sample_tables, profiles):
    centred_profiles = {
        name: profile - profile.mean() for name, profile in profiles.items()
    }
    assert_clusters_converged(
        node_shape_clusters(spark, sample_tables), centred_profiles, 4
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_cluster_count_is_min_of_k_and_distinct_vectors(spark, distinct):
    vectors = named(
        np.full((300, 2), 0.3),
        [[0.1 + 0.2] * 2],
        10.0 ** np.arange(-4, 6).reshape(5, 2)[: distinct - 1],
    )
    assert_clusters_converged(
        k_means(make_vector_df(spark, vectors), "point", "vector", 4),
        vectors,
        min(distinct, 4),
    )


@pytest.mark.parametrize("count", [1, 2])
def test_k_means_returns_singleton_clusters_with_fewer_than_k_points(spark, count):
    vectors = named(np.outer(range(count), np.ones(24)))
    assert_clusters_converged(
        k_means(make_vector_df(spark, vectors), "point", "vector", 4), vectors, count
    )


def test_k_means_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        k_means(
            make_vector_df(
                spark, named(np.random.default_rng(4).normal(size=(300, 3)))
            ),
            "point",
            "vector",
            4,
        )


def test_connected_components_handles_long_chains_in_random_order(spark):
    chain = np.random.default_rng(2).permutation(200).tolist()
    star_edges = [(500, leaf) for leaf in range(400, 450)]
    edges = [*zip(chain, chain[1:]), *star_edges, *star_edges, (900, 900)]
    expected = [(node, 0) for node in range(200)] + [
        (node, 400) for node in (*range(400, 450), 500)
    ]
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, "a int, b int", edges), "a", "b")
        )
        == expected
    )
