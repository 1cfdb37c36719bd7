import random

import pytest

from hubspread.llm.queries import embedding_top_k
from hubspread.llm.top_k import top_k
from tests.builders import NAN, make_df, collect_sorted_rows
from tests.llm.texts import get_executed_plan, with_conflicting_columns

LONG_MAX = 2**63 - 1


def vectors(spark, rows):
    return make_df(spark, "vec_id long, vector map<long, long>", rows)


def brute_force_top_k(queries, candidates, k):
    neighbors = []
    for query_id, query in queries:
        scored = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize(
    ("terms", "per_vector", "greatest"),
    [(6, 5, 2), (500, 4, 100), (3, 3, 10**9)],
    ids=["ties", "sparse", "large"],
)
def test_top_k_matches_brute_force_across_blocks_and_tiles(
    spark, terms, per_vector, greatest
):
    rng = random.Random(3)
    rows = [
        (
            vec_id,
            {
                term: rng.randint(-greatest, greatest)
                for term in rng.sample(range(terms), per_vector)
            },
        )
        for vec_id in rng.sample(range(-500, 500), 400)
    ]
    result = top_k(vectors(spark, rows[:150]), vectors(spark, rows), 7, block_rows=23)
    assert collect_sorted_rows(result) == brute_force_top_k(rows[:150], rows, 7)


@pytest.mark.parametrize(("held_bytes", "emitted"), [(1 << 20, 3), (1, 30)])
def test_task_emits_only_top_k_of_buffered_blocks(
    spark, monkeypatch, held_bytes, emitted
):
    rows = [(vec_id, {0: vec_id % 7, 1: -128, 2: 128}) for vec_id in range(100)]
    captured_dfs = []
    map_in_arrow = type(spark.range(1)).mapInArrow

    def spy_map_in_arrow(*args):
        captured_dfs.append(map_in_arrow(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr("hubspread.llm.top_k._HELD_BYTES", held_bytes)
    result = top_k(
        vectors(spark, rows[5:6]), vectors(spark, rows).coalesce(1), 3, block_rows=10
    )
    assert (collect_sorted_rows(result), captured_dfs[0].count()) == (
        brute_force_top_k(rows[5:6], rows, 3),
        emitted,
    )


def test_invalid_vectors_are_skipped_and_short_vectors_are_zero_padded(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (2, []),
        (3, [-1.0, 1.0, 9.0]),
        (4, [0.0, 0.01]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (20, None),
        (40, [1.0, None]),
        (60, [NAN, 1.0]),
        (80, [float("inf"), 0.0]),
        (5, [float("-inf")]),
    ]
    embeddings = with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows),
        ["vector", "score", "rank"],
    )
    result = embedding_top_k(spark, {"embeddings": embeddings})
    assert collect_sorted_rows(result) == [
        (0, 1, 1, 2048),
        (0, 2, 2, 0),
        (0, 3, 4, 0),
        (0, 4, 3, -2048 - 64),
    ]


def test_duplicate_candidates_are_ranked_separately_and_queries_are_deduplicated(spark):
    df = with_conflicting_columns(
        vectors(spark, [(1, {0: 2}), (2, {0: 3, 1: None})] * 2),
        ["id", "terms", "query_id"],
    )
    assert collect_sorted_rows(top_k(df.filter("vec_id = 1"), df, 5)) == [
        (1, 1, 2, 6),
        (1, 2, 2, 6),
    ]


def test_scores_saturate_on_long_overflow(spark):
    rows = [(0, [1e30, 1e30]), (1, [1e30, 1e30]), (2, [-1e30, 0.0]), (3, [1.0, -1.0])]
    result = embedding_top_k(
        spark,
        {"embeddings": make_df(spark, "vec_id long, embedding array<float>", rows)},
    )
    assert collect_sorted_rows(result) == [
        (0, 1, 1, LONG_MAX),
        (0, 2, 3, 0),
        (0, 3, 2, -LONG_MAX),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_df = vectors(spark, [(1, {0: 1})])
    empty_df = vectors(spark, [])
    assert [
        collect_sorted_rows(top_k(*inputs, 3))
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [[], [], []]


def test_only_per_task_top_k_rows_are_shuffled(spark, sample_tables):
    plan = get_executed_plan(embedding_top_k(spark, sample_tables))
    assert plan.count("Exchange") == 1
    assert (
        plan.index("Exchange")
        < plan.rindex("WindowGroupLimit")
        < plan.index("MapInArrow")
    )
