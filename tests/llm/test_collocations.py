"""Tests for collocation extraction. All documents are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from hubspread.llm import word_ranks
from hubspread.llm.collocations import (
    _score_candidates,
    find_collocations,
    top_collocations,
)
from hubspread.llm.pair_tiles import Tiling, rank_frequent_pairs
from hubspread.llm.queries import language_collocations
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    prose,
    with_conflicting_columns,
)


def brute_force_collocations(
    rows: list[tuple], min_count: int, max_words: int
) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for clause in re.split("[.,;:!?\x0a-\x0d]", lowercase_ascii(text)):
            words = re.findall("[^ \t]+", clause)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[start : start + size]))
                    for start in range(len(words) - size + 1)
                )
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, ngram[start:end])
        for (lang, ngram), count in candidates.items()
        for start in range(len(ngram))
        for end in range(start + 2, len(ngram) + 1)
        if end - start < len(ngram)
        and 100 * count >= 80 * counts[lang, ngram[start:end]]
    }
    collocations = []
    for lang, words in candidates.keys() - subsumed:
        freq = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(split_counts, key=lambda pair: 2_000_000 * freq // sum(pair))
        collocations.append(
            (
                lang,
                " ".join(words),
                freq,
                left,
                right,
                totals[lang],
                2_000_000 * freq // (left + right),
            )
        )
    return sorted(collocations)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return punctuated prose with duplicates, a hot pair (a third of some texts) and a phrase with many suffixes."""
    rng = Random(2)

    def add_punctuation(text: str) -> str:
        return re.sub(
            " ",
            lambda _: rng.choice([" "] * 20 + ["\t", ", ", "!", "\v", " \r\n"]),
            text,
        )

    texts = [add_punctuation(prose(seed, 200)) for seed in range(40)] + [
        prose(99, 30).upper()
    ] * 6
    texts += [
        prose(seed, 100).replace(" ", f" {hot} ")
        for seed, hot in enumerate(["hot pair", "Hot pair too"] * 4)
    ]
    return [
        (rng.choice(["en", "en", "und", None, ""]), text)
        for text in texts + EDGE_CASE_TEXTS[:-1] * 8
    ]


@pytest.mark.parametrize(
    ("max_words", "options", "lookup_bytes"),
    [
        (4, {}, word_ranks.MAX_LOOKUP_BYTES),
        (4, {"windows_per_task": 150, "fan_out": 8}, 0),
        (2, {"windows_per_task": 300}, word_ranks.MAX_LOOKUP_BYTES),
        (6, {"windows_per_task": 400}, word_ranks.MAX_LOOKUP_BYTES),
    ],
    ids=["one tile", "joined ranks, relayed and split tiles", "pairs", "long phrases"],
)
def test_collocations_match_brute_force(
    spark, monkeypatch, rows, max_words, options, lookup_bytes
):
    monkeypatch.setattr(word_ranks, "MAX_LOOKUP_BYTES", lookup_bytes)
    docs = make_df(spark, "lang string, text string", rows)
    result = find_collocations(docs, min_count=3, max_words=max_words, **options)
    expected = brute_force_collocations(rows, 3, max_words)
    assert len(expected) > 100 and collect_sorted_rows(result) == expected

    ranked = sorted(expected, key=lambda row: (-row[6], -row[2], row[1].encode()))
    assert collect_sorted_rows(
        top_collocations(result, 25), "lang", "rank", "phrase"
    ) == [
        (lang, rank, row[1])
        for lang in ("", "en", "und")
        for rank, row in enumerate(
            [row for row in ranked if row[0] == lang][:25], start=1
        )
    ]


@pytest.mark.parametrize("spread", [1, 10**8], ids=["dense", "sparse"])
def test_ranks_pairs_by_descending_count_in_dense_and_sparse_tiles(spread):
    first_words, second_words = spread * np.array([[7, 8, 7, 7, 8], [3, 3, 3, 4, 4]])
    ranks, counts = rank_frequent_pairs(
        first_words, second_words, np.array([1, 5, 2, 1, 2**40]), 3
    )
    assert (ranks.tolist(), counts.tolist()) == ([2, 1, 2, -1, 0], [2**40, 5, 3])


def test_hot_pair_windows_are_balanced_across_partitions():
    tiling = Tiling(np.array([1]), 4, 2, 100_000, 8)
    (block,) = tiling.to_blocks(
        [np.array([[1, 2, third, 0] for third in range(3, 2003)]).ravel()]
    )
    (partitions,) = tiling._split([block.append_column("parts", [10])])
    sizes = partitions["rows"].to_numpy()
    assert len(sizes) == 10 and sizes.max() < 1.3 * sizes.mean()


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    freq, left, right = 2**60 - 1, 2**60, 2**60
    phrases = make_df(spark, "ranks array<long>, uses long", [([1, 2], freq)])
    word_rows = [(1, "x", b"p", left), (2, "x", b"q", right)]
    words = make_df(spark, "rank long, lang string, word binary, uses long", word_rows)
    scored = _score_candidates(
        phrases.withColumnRenamed("uses", "a"), phrases, words, 4
    )
    assert collect_sorted_rows(scored) == [("x", "p q", freq, left, right, 999_999)]


@pytest.mark.parametrize(
    ("copies", "text"), [(0, "a b"), (29, "a b"), (30, "a. b"), (30, "A b")]
)
def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark, copies, text):
    docs = make_df(
        spark,
        "doc_id long, lang string, text string",
        [(None, None, None), (1, None, text)] * copies,
    )
    result = language_collocations(
        spark,
        {"documents": with_conflicting_columns(docs, ["phrase", "a", "rank", "word"])},
    )
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert collect_sorted_rows(result) == [
        ("und", 1, "a b", 30, 30, 30, 60, 1_000_000)
    ] * (text == "A b")


def test_counts_long_text_across_slice_boundaries(spark):
    count = 1_500_000
    docs = spark.sql(f"SELECT 'en' AS lang, repeat('again ', {count}) AS text")
    expected = (
        "en",
        "again again again again",
        count - 3,
        count,
        count - 2,
        count,
        999_998,
    )
    assert collect_sorted_rows(find_collocations(docs)) == [expected]
