import itertools
import random
import re

import pytest
import xxhash

from hubspread.llm.corpus import read_corpus
from hubspread.llm.queries import simhash_components
from hubspread.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from hubspread.operators import joins
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)


def brute_force_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def brute_force_components(fingerprints, max_distance):
    labels = list(range(len(fingerprints)))
    for i, j in itertools.combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance and labels[
            i
        ] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def flip_bits(value, bits):
    return value ^ sum(1 << bit for bit in bits)


def compute_component_ids(spark, fingerprints, *args):
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    components_df = group_fingerprints(
        make_df(spark, "key long, fingerprint long", enumerate(signed_fingerprints)),
        *args,
    )
    return [
        component_id
        for _, component_id in collect_sorted_rows(components_df, "key", "component_id")
    ]


def test_fingerprints_and_components_match_brute_force(spark, sample_tables):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            text
            for (text,) in collect_sorted_rows(
                read_corpus(spark, sample_tables, "documents"), "text"
            )
        ),
    ]
    fingerprints = list(map(brute_force_fingerprint, texts))
    expected = list(
        zip(
            range(len(texts)),
            map("{:016x}".format, fingerprints),
            brute_force_components(fingerprints, 4),
        )
    )
    assert len({row[2] for row in expected}) < len(set(fingerprints))
    assert (
        collect_sorted_rows(
            simhash_components(spark, {"documents": documents(spark, texts)})
        )
        == expected
    )


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_groups_all_pairs_within_hamming_distance_at_any_bit_position(
    spark, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = []
    for bit, distance in itertools.product(
        range(64), [1, max_distance, max_distance, max_distance + 1]
    ):
        base = rng.getrandbits(64)
        other_bits = rng.sample(
            [other_bit for other_bit in range(64) if other_bit != bit],
            max(distance - 1, 0),
        )
        fingerprints += [base, flip_bits(base, [bit, *other_bits][:distance])]
    assert compute_component_ids(
        spark, fingerprints, max_distance
    ) == brute_force_components(fingerprints, max_distance)


def test_splits_skewed_segment_into_blocks_and_groups_transitive_matches(spark):
    rng = random.Random(5)
    skewed = [
        flip_bits(0, rng.sample(range(30), rng.randint(2, 7))) for _ in range(400)
    ]
    chain = [flip_bits(2**64 - 1, range(n_bits)) for n_bits in range(0, 44, 4)]
    fingerprints = rng.sample(skewed + chain, len(skewed) + len(chain))
    assert compute_component_ids(spark, fingerprints, 4, 16) == brute_force_components(
        fingerprints, 4
    )


def test_handles_duplicates_null_keys_and_conflicting_columns(spark):
    long_text = prose(1, 2_000)
    rows = [
        (5, long_text),
        (5, long_text),
        (None, long_text),
        (3, long_text + " more"),
        (None, prose(2)),
        (None, prose(3)),
    ]
    rows += [(8, None), (7, " "), (9, prose(4)), (9, prose(5))]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows),
        ["fingerprint", "component_id"],
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs), "doc_id", "component_id"
    ) == [
        *[(None, None)] * 2,
        *[(None, 3), (3, 3), (5, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"), key=rows.index
    ) == [*rows[3:6], *rows[7:]]


@pytest.mark.parametrize(("limit", "shuffles"), [(joins.MAX_BROADCAST_ROWS, 0), (0, 1)])
def test_deduplication_shuffles_texts_once_and_only_above_broadcast_limit(
    cautious, monkeypatch, limit, shuffles
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    deduplicated_df = drop_near_duplicates(documents(cautious, ["a", "a", "b"]))
    plan = get_executed_plan(deduplicated_df)
    assert plan[: plan.index("LocalTableScan")].count("Exchange") == shuffles, plan
    assert collect_sorted_rows(deduplicated_df) == [(0, "a"), (2, "b")]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []
