"""Tests for lexical search. All documents are synthetic."""

import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubspread.llm import lexical_search
from hubspread.llm.lexical_search import search
from hubspread.llm.posting_walk import (
    SKIPPED_SHARE,
    PostingCursor,
    Postings,
    best_documents,
)
from hubspread.llm.queries import benchmark_search
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    extract_terms,
    with_conflicting_columns,
)

POSTING_LISTS = st.lists(
    st.dictionaries(st.integers(0, 20), st.integers(0, 6), min_size=1), max_size=4
)


def postings(scores: dict[int, int]) -> Postings:
    return Postings(*np.array(sorted(scores.items())).T.copy(), max(scores.values()))


def brute_force_search(queries: list[tuple], docs: list[tuple], k: int) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)

    def bm25_score(terms: set[str], tf: Counter) -> int:
        length_norm = 100 - 90 + 90 * tf.total() * len(doc_term_freqs) // total_terms
        idf = {
            term: math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        }
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term in terms
        )

    rows = []
    for query_id, text in queries:
        scores = sorted(
            (-bm25_score(set(extract_terms(text)), tf), doc_id)
            for doc_id, tf in doc_term_freqs
            if doc_id is not None
        )
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scores[:k], start=1)
            if neg_score
        ]
    return sorted(rows)


@pytest.mark.parametrize("skipped_share", [0, SKIPPED_SHARE, 1, math.inf])
@settings(max_examples=500)
@given(POSTING_LISTS, POSTING_LISTS, st.integers(1, 6))
def test_pruning_preserves_top_k_and_breaks_ties_by_doc_id(
    skipped_share, short_lists, long_lists, k
):
    totals = sum(map(Counter, short_lists + long_lists), Counter())
    short_postings = (
        np.array([entry for scores in short_lists for entry in scores.items()], int)
        .reshape(-1, 2)
        .T
    )
    top_docs = best_documents(
        *short_postings, list(map(postings, long_lists)), k, skipped_share=skipped_share
    )
    assert (
        sorted((-score, doc_id) for score, doc_id in top_docs)
        == sorted((-total, doc_id) for doc_id, total in totals.items())[:k]
    )


@settings(max_examples=500)
@given(POSTING_LISTS, POSTING_LISTS, st.integers(1, 6), st.integers(1, 12))
def test_min_score_excludes_only_lower_scores(short_lists, long_lists, k, min_score):
    short_postings = (
        np.array([entry for scores in short_lists for entry in scores.items()], int)
        .reshape(-1, 2)
        .T
    )
    long_postings = list(map(postings, long_lists))
    expected = [
        hit
        for hit in best_documents(*short_postings, long_postings, k)
        if hit[0] >= min_score
    ]
    assert sorted(
        best_documents(*short_postings, long_postings, k, min_score)
    ) == sorted(expected)


def test_long_posting_list_is_probed_only_for_top_candidates_from_short_lists():
    common_postings = postings(dict.fromkeys(range(100_000), 1))
    with patch.object(
        PostingCursor, "take", autospec=True, side_effect=PostingCursor.take
    ) as mock_take:
        top_docs = best_documents(
            np.array([5, 70_000, 9, 70_000]),
            np.array([50, 30, 2, 30]),
            [common_postings],
            2,
        )
    assert sorted(top_docs) == [(51, 5), (61, 70_000)] and mock_take.call_count == 4


def test_query_with_only_common_terms_prunes_most_documents():
    rng = np.random.default_rng(1)
    posting_lists = [
        dict(zip(rng.integers(0, 20_000, 5000), rng.integers(1, 1000, 5000)))
        for _ in range(6)
    ]
    posting_lists.append(dict.fromkeys(range(20_000), 3))
    with patch.object(
        PostingCursor, "take", autospec=True, side_effect=PostingCursor.take
    ) as mock_take:
        top_docs = best_documents(
            *np.empty((2, 0), int), list(map(postings, posting_lists)), 10
        )
    totals = sum(map(Counter, posting_lists), Counter())
    assert (
        sorted((-score, doc_id) for score, doc_id in top_docs)
        == sorted((-total, doc_id) for doc_id, total in totals.items())[:10]
    )
    assert 20 <= mock_take.call_count < 40


def test_shard_is_skipped_when_upper_bound_is_below_min_score():
    shard = lexical_search._Shard(
        pa.record_batch({"id": [1, 2], "text": [b"a b", b"a c c c"]})
    )
    query = pa.array(
        [[{"term": term, "weight": 3} for term in (b"a", b"b", b"absent")]]
    )
    [[_, score, doc_id]] = shard.search(query, np.array([1]), 1, 2, 6, 0.5).T
    assert shard.search(query, np.array([score]), 1, 2, 6, 0.5).T.tolist() == [
        [0, score, doc_id]
    ]
    with patch.object(lexical_search, "best_documents", side_effect=AssertionError):
        assert shard.search(query, np.array([score + 1]), 1, 2, 6, 0.5).size == 0


@pytest.mark.parametrize(
    ("shard_bytes", "long_list_share"),
    [(1 << 24, 0.1), (4000, 0.3), (1 << 24, 0), (1 << 24, 1)],
)
def test_search_matches_brute_force(spark, shard_bytes, long_list_share):
    texts = [
        *(prose(seed, seed % 90) for seed in range(300)),
        *[prose(7, 40)] * 30,
        *EDGE_CASE_TEXTS,
    ]
    docs = [((i * 37) % 341 - 100, text) for i, text in enumerate(texts)]
    docs += [docs[50], (None, texts[50])]
    query_texts = [
        *(prose(seed, seed) for seed in range(20)),
        texts[50],
        prose(7, 40),
        "BA ba",
        "unknown",
        *EDGE_CASE_TEXTS[:-1],
    ]
    queries = [(f"q{i}", text) for i, text in enumerate(query_texts)]
    result = search(
        make_df(spark, "item_id string, text string", queries),
        make_df(spark, "doc_id long, text string", docs).coalesce(2),
        k=5,
        shard_bytes=shard_bytes,
        long_list_share=long_list_share,
    )
    assert get_executed_plan(result).count("Exchange") == 1
    assert collect_sorted_rows(result) == brute_force_search(queries, docs, 5)


@pytest.mark.parametrize("carried_leaders", [0, 12, 1000])
def test_breaks_ties_across_shards_by_smallest_doc_id(
    spark, monkeypatch, carried_leaders
):
    monkeypatch.setattr(lexical_search, "_QUERIES_PER_BLOCK", 4)
    monkeypatch.setattr(lexical_search, "MAX_CARRIED_LEADERS", carried_leaders)
    docs = [(-i, prose(i % 7, 20)) for i in range(100)]
    queries = [(f"q{seed}", prose(seed, 5)) for seed in range(10)]
    queries_df = make_df(spark, "item_id string, text string", queries)
    docs_df = make_df(spark, "doc_id long, text string", docs)
    assert collect_sorted_rows(
        search(queries_df, docs_df.coalesce(1), k=3, shard_bytes=1000)
    ) == brute_force_search(queries, docs, 3)


@pytest.mark.parametrize(("n_items", "n_docs"), [(0, 3), (4, 0), (4, 1), (4, 3)])
def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(
    spark, n_items, n_docs
):
    queries_df = make_df(
        spark,
        "item_id long, text string",
        [(None, "a"), (None, "a"), (None, "b"), (1, None)][:n_items],
    )
    texts = [None, "a b", "b c"][:n_docs]
    columns = ["id", "term", "score", "query_id", "rank"]
    source = {
        "benchmark": with_conflicting_columns(queries_df, columns),
        "documents": with_conflicting_columns(documents(spark, texts), columns),
    }
    expected = brute_force_search([(None, "a b")][:n_items], list(enumerate(texts)), 10)
    assert (
        len(expected) == 2 * (n_items * n_docs == 12)
        and collect_sorted_rows(benchmark_search(spark, source)) == expected
    )
