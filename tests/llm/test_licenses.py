"""Tests for license detection. All documents are synthetic."""

import math
import textwrap
from fractions import Fraction
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubspread.llm import set_join
from hubspread.llm.license_texts import (
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
    phrase,
    read_templates,
)
from hubspread.llm.licenses import find_licenses
from hubspread.llm.queries import document_licenses
from hubspread.llm.set_join import PrefixIndex, TokenSets
from hubspread.llm.words import coded_words
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    extract_terms,
    with_conflicting_columns,
)


def make_token_sets(sets: list[set[int]]) -> TokenSets:
    set_ids, tokens = (
        np.array(
            [
                (set_id, token)
                for set_id, token_set in enumerate(sets)
                for token in token_set
            ],
            int,
        )
        .reshape(-1, 2)
        .T
    )
    return TokenSets.of(set_ids, tokens, len(sets), 12)


def brute_force_license_matches(
    text: str | None, templates: list[LicenseTemplate]
) -> list[tuple]:
    words = extract_terms(text)
    stride = max(len(extract_terms(template.text)) for template in templates)
    notices = []
    for template_id, (label, pattern, min_containment, verbatim) in enumerate(
        templates
    ):
        pattern = extract_terms(pattern)
        tokens = set(pairwise(pattern)) or set(pattern)
        for start in range(0, len(words), 1 if verbatim else stride):
            window = words[start : start + (len(pattern) if verbatim else 2 * stride)]
            score = (
                window == pattern
                if verbatim
                else Fraction(len(tokens & {*window, *pairwise(window)}), len(tokens))
            )
            if score >= Fraction(str(min_containment)):
                notices.append(
                    (template_id, label, start, start + len(window), float(score))
                )
    return sorted(notices, key=lambda notice: (notice[2], notice[0]))


@settings(max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 11)), max_size=8),
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=6),
    st.floats(0.01, 1),
    st.sampled_from([1, 1000]),
)
def test_prefix_index_join_matches_brute_force(sets, patterns, threshold, batch_size):
    min_overlaps = [math.ceil(threshold * len(pattern)) for pattern in patterns]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(set_join, "_STEP", batch_size)
        matches = PrefixIndex(make_token_sets(patterns), np.array(min_overlaps)).join(
            make_token_sets(sets)
        )
    assert matches.T.tolist() == [
        [set_id, pattern_id, len(tokens & pattern)]
        for set_id, tokens in enumerate(sets)
        for pattern_id, pattern in enumerate(patterns)
        if len(tokens & pattern) >= min_overlaps[pattern_id]
    ]


def test_prefix_length_and_position_filters_prune_candidates():
    index = PrefixIndex(make_token_sets([{4, 5, 6, 7, 8}]), np.array([4]))
    no_prefix_token = {6, 7, 8, 9}
    too_short = {4, 5, 6}
    late_overlap = {0, 1, 2, 5, 6}
    near_match = {5, 6, 7, 9}
    candidate_ids, _ = index.candidates(
        make_token_sets([no_prefix_token, too_short, late_overlap, near_match])
    )
    assert candidate_ids.tolist() == [3]


def test_find_licenses_matches_brute_force(spark):
    rng = Random(1)

    def make_random_text(length: int) -> str:
        return "".join(
            rng.choice("abcdÉ") + rng.choice([" ", "-", ".\n"]) for _ in range(length)
        )

    templates = [
        LicenseTemplate(
            f"t{length}", make_random_text(length), rng.choice([0.3, 0.7, 0.8, 1.0])
        )
        for length in (1, 2, 4, 7, 7, 11)
    ]
    templates += [
        phrase("again", "a A a"),
        phrase("alone", "É"),
        phrase("long", "a b a b a b a b a b a"),
    ]
    texts = [
        *(make_random_text(length % 70) for length in range(300)),
        "a b " * 30,
        *EDGE_CASE_TEXTS,
    ]
    result = find_licenses(documents(spark, texts), templates)
    assert "Exchange" not in get_executed_plan(result)
    for text, n_words, notices in result.select("text", "n_words", "notices").collect():
        assert (n_words, list(map(tuple, notices))) == (
            len(extract_terms(text)),
            brute_force_license_matches(text, templates),
        )


def test_labels_reworded_and_rewrapped_notices_but_not_scattered_words(spark):
    def reword_and_wrap(notice: str) -> str:
        words = notice.split()
        return "\n".join(
            textwrap.wrap(
                " ".join([*words[:4], "changed", *words[5:]]),
                30,
                subsequent_indent=" * ",
            )
        )

    texts = [
        f"{prose(i, 17 * i)}\n{reword_and_wrap(notice.text)}\n{prose(i)}"
        for i, notice in enumerate(NOTICES)
    ]
    texts += [
        " ".join(
            sorted(
                word for template in TEMPLATES for word in extract_terms(template.text)
            )
        ),
        "cc by and by nc",
    ]
    rows = collect_sorted_rows(
        document_licenses(spark, {"documents": documents(spark, texts)}),
        "doc_id",
        "labels",
        "score",
    )
    assert [labels for _, labels, _ in rows] == [
        *(notice.label for notice in NOTICES),
        "",
        "",
    ]
    assert all(0.8 <= score < 1 if labels else score == 0 for _, labels, score in rows)


def test_detects_full_licenses_without_widening_windows_of_shorter_templates(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_templates(tmp_path)
    for length in (10, 64, 65, 128, 129, 900):
        (tmp_path / f"{length:03d}.txt").write_text(
            " ".join(f"w{length}x{position}" for position in range(length))
        )
    templates = read_templates(tmp_path)
    scattered_text = f" {'filler ' * 50}".join(
        map(" ".join, pairwise(templates[0].text.split()))
    )
    texts = [
        f"{prose(i, 70 * i)} {template.text.replace('7 ', ' ', i)} {prose(i)}"
        for i, template in enumerate(templates)
    ]
    rows = (
        find_licenses(documents(spark, [*texts, scattered_text]), templates)
        .orderBy("doc_id")
        .collect()
    )
    assert [{notice.label for notice in row.notices} for row in rows] == [
        *({template.label} for template in templates),
        set(),
    ]
    for row in rows:
        length_buckets = (templates[:2], templates[2:4], templates[4:5], templates[5:])
        expected = [
            notice[1:]
            for bucket in length_buckets
            for notice in brute_force_license_matches(row.text, bucket)
        ]
        assert sorted(notice[1:] for notice in row.notices) == sorted(expected)


def test_full_license_can_require_verbatim_match(spark):
    first_clause, second_clause = (
        " ".join(f"{prefix}{position}" for position in range(3000)) for prefix in "ab"
    )
    license_text = f"and {first_clause} and {second_clause} and"
    # Swapping the clauses preserves every bigram, so only the word-order check can reject that text.
    texts = [
        f"x y {license_text} {license_text}",
        f"and {second_clause} and {first_clause} and",
        license_text.removesuffix(" and"),
    ]
    rows = (
        find_licenses(documents(spark, texts), [phrase("whole", license_text)])
        .orderBy("doc_id")
        .collect()
    )
    assert [[notice[2:4] for notice in row.notices] for row in rows] == [
        [(2, 6005), (6005, 12_008)],
        [],
        [],
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark, copies):
    text = "Cc-By_nc, under the\nMIT license. All rights reserved, CC BY NC"
    docs = make_df(
        spark, "doc_id long, text string", [(None, None), (1, text)] * copies
    )
    result = document_licenses(
        spark,
        {
            "documents": with_conflicting_columns(
                docs, ["n_words", "notices", "labels", "score"]
            )
        },
    )
    assert collect_sorted_rows(result) == [
        *[(None, 0, 0, None, None, "", "", 0.0)] * copies,
        *[(1, 13, 3, 0, 10, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0)]
        * copies,
    ]


def test_text_longer_than_one_slice_is_fully_scanned(spark):
    result = document_licenses(
        spark, {"documents": documents(spark, ["xx under the mit license " * 200_000])}
    )
    assert collect_sorted_rows(result) == [
        (0, 1_000_000, 200_000, 1, 999_996, "mit", "mit", 1.0)
    ]


@pytest.mark.parametrize(
    "text", EDGE_CASE_TEXTS[1:-1], ids=range(len(EDGE_CASE_TEXTS) - 2)
)
def test_tokenization_is_independent_of_chunk_size(text):
    words = coded_words([text.encode()], step=3)
    assert [
        word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
    ] == extract_terms(text)


@pytest.mark.parametrize(
    "templates", [[], [phrase("none", "...")], [LicenseTemplate("any", "a b", 0.0)]]
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError, match="template"):
        find_licenses(documents(spark, []), templates)
