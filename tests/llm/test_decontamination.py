import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubspread.llm import decontamination
from hubspread.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from hubspread.llm.fm_index import FMIndex, suffix_array
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

SEQUENCES = st.lists(st.integers(1, 3), max_size=200) | st.lists(
    st.sampled_from([1, 70_000]), max_size=200
)


def benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def brute_force_overlap(text, items, window):
    def tokenize(content):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").encode().lower()
        )

    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = tokenize(item_text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= ids
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@settings(max_examples=200)
@given(SEQUENCES)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(max_examples=200)
@given(
    SEQUENCES,
    st.lists(st.sampled_from([0, 1, 1, 2, 3, 5, 70_000]), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_fm_index_locates_every_occurrence(symbols, phrase, sample_rate):
    index = FMIndex(np.array(symbols, np.int64), sample_rate)
    [first], [count] = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(("window", "shard_bytes"), [(10, 1 << 20), (3, 700)])
def test_contamination_matches_brute_force(spark, monkeypatch, window, shard_bytes):
    monkeypatch.setattr(decontamination, "_ITEM_BYTES_PER_BLOCK", 400)
    rng = random.Random(window)
    items = [
        (item_id, prose(100 + item_id, rng.randint(2, 30))) for item_id in range(20)
    ]
    items += [(2, items[3][1]), items[4], (None, "two, words"), (30, None), (31, "?!")]
    items += [(32, "again " * 12), (33, "ÄÖÜ")]
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(60):
        words = rng.choice(items[:20])[1].split()
        excerpt = "_-\n".join(words[rng.randint(0, 4) :]).replace("b", "B")
        texts.append(f"{prose(seed, 20)} {excerpt} {prose(seed, 3)}")
    result = find_contamination(
        documents(spark, texts).coalesce(2),
        benchmark(spark, items),
        window_words=window,
        shard_bytes=shard_bytes,
    )
    assert "Exchange" not in get_executed_plan(result)
    expected = [
        (doc_id, *brute_force_overlap(text, items, window))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(result, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_spans_merge_and_never_cross_documents(spark):
    texts = ["é A-b c, d! keep b c d", "a b", "c d", None]
    result = find_contamination(
        documents(spark, texts).coalesce(1),
        benchmark(spark, [(1, "a b c d")]),
        window_words=3,
    )
    assert collect_sorted_rows(
        result.withColumn("clean", remove_spans()), "doc_id", "spans", "clean"
    ) == [
        (0, [(3, 11), (18, 23)], "é ! keep "),
        (1, [], "a b"),
        (2, [], "c d"),
        (3, [], None),
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_duplicates_null_keys_column_conflicts_and_empty_input(spark, copies):
    df = make_df(
        spark, "doc_id long, text string", [(None, "clean"), (1, "a leak")] * copies
    )
    docs = with_conflicting_columns(df, ["spans", "n_hit", "item_id"])
    items = benchmark(spark, [(9, "leak")])
    result = find_contamination(docs, with_conflicting_columns(items, ["id"]))
    assert (
        collect_sorted_rows(result, "doc_id", "n_hit", "item_id")
        == [(None, 0, "mine")] * copies + [(1, 1, "mine")] * copies
    )
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        docs.filter("doc_id IS NULL")
    )


@pytest.mark.parametrize("items", [[], [(1, None)], [(1, "word")]])
def test_no_matches_when_documents_or_benchmark_have_no_words(spark, items):
    result = find_contamination(
        documents(spark, [None, "...", "text"]), benchmark(spark, items)
    )
    assert collect_sorted_rows(result, "n_words", "n_hit", "item_ids") == [
        (0, 0, []),
        (0, 0, []),
        (1, 0, []),
    ]
