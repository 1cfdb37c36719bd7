import zlib
from dataclasses import replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit, when, xxhash64

from hubspread.llm.batches import extend_hash
from hubspread.llm.corpus import is_held_out, read_corpus
from hubspread.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from hubspread.llm.queries import quality_scores
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

SMALL_TRAINING_CONFIG = TrainingConfig(buckets=1 << 12, min_steps=2_000)


def make_corrupted_text(seed, length=60):
    """Generate synthetic low-quality text by inserting symbols between words."""
    return prose(seed, length).replace(" ", "$$$ ")


def examples(spark, count=40):
    texts = [
        prose(doc_id) if doc_id % 2 else make_corrupted_text(doc_id)
        for doc_id in range(count)
    ]
    labels = make_df(
        spark,
        "doc_id long, quality int",
        [(doc_id, doc_id % 2) for doc_id in range(count)],
    )
    return documents(spark, texts), labels


def scores(spark, model, texts):
    return [
        score
        for _, score in collect_sorted_rows(
            score_quality(documents(spark, texts).coalesce(1), model), "doc_id", "score"
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(*examples(spark), training=SMALL_TRAINING_CONFIG)


def test_predicts_held_out_labels_without_leakage(spark, sample_tables):
    docs, labels = (
        read_corpus(spark, sample_tables, table) for table in ("documents", "labels")
    )
    result = quality_scores(spark, sample_tables)
    assert "Exchange" not in get_executed_plan(result)
    rows = collect_sorted_rows(result)
    true_labels = dict(collect_sorted_rows(labels, "doc_id", "quality"))
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1,
            score >= 0.5,
        )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in rows
                    if row[1] and true_labels.get(row[0]) == label
                ]
            )
            >= 0.9
        )

    flipped_labels = labels.withColumn(
        "quality", when(is_held_out(3), 1 - col("quality")).otherwise(col("quality"))
    )
    assert (
        collect_sorted_rows(
            quality_scores(
                spark,
                {"documents": docs.select("doc_id", "text"), "labels": flipped_labels},
            )
        )
        == rows
    )


def test_scores_unseen_words_by_subwords_and_uses_full_text(spark, model):
    unseen_score, corrupted_tail_score = scores(
        spark,
        model,
        ["qqq$$$ www$$$", prose(1, 5_000) + " " + make_corrupted_text(2, 50_000)],
    )
    assert (
        max(unseen_score, corrupted_tail_score)
        < 0.5
        < scores(spark, model, [prose(1, 5_000)])[0]
    )


def test_edge_case_scores_are_probabilities_independent_of_batch(spark, model):
    batch_scores = scores(spark, model, EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for score in batch_scores)
    assert batch_scores[:3] == pytest.approx(
        [1 / (1 + np.exp(model.biases[0] - model.biases[1]))] * 3
    )
    assert scores(spark, model, EDGE_CASE_TEXTS[::-1]) == pytest.approx(
        batch_scores[::-1]
    )
    assert scores(spark, model, [None]) + scores(
        spark, model, ["one"]
    ) == pytest.approx(batch_scores[2:4])


def test_model_is_unaffected_by_row_order_duplicates_nulls_and_conflicting_columns(
    spark, model
):
    docs, labels = examples(spark)
    docs = docs.union(docs).union(
        make_df(spark, docs.schema, [(None, "stray"), (100, "unsure"), (101, "odd")])
    )
    invalid_labels = make_df(
        spark, labels.schema, [(None, 1), (100, None), (101, 7), (0, 1), (500, 1)]
    )
    labels = labels.union(labels).union(invalid_labels)
    docs = with_conflicting_columns(docs, ["label", "quality"]).repartition(5)
    labels = with_conflicting_columns(labels, ["text"])
    assert np.array_equal(
        fit_quality_model(docs, labels, training=SMALL_TRAINING_CONFIG).embeddings,
        model.embeddings,
    )


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_sample_bytes": 1}])
def test_training_sample_respects_size_limits(spark, bound):
    single_example_model = fit_quality_model(
        *examples(spark), training=replace(SMALL_TRAINING_CONFIG, **bound)
    )
    assert (
        len(
            {
                score >= 0.5
                for score in scores(
                    spark, single_example_model, [prose(90), make_corrupted_text(91)]
                )
            }
        )
        == 1
    )


def test_empty_training_set_gives_neutral_scores_and_drops_no_rows(spark):
    docs, labels = examples(spark, 0)
    untrained_model = fit_quality_model(docs, labels, training=SMALL_TRAINING_CONFIG)
    assert scores(spark, untrained_model, ["any text", None]) == [0.5, 0.5]
    assert (
        drop_low_quality(documents(spark, ["any text", None]), untrained_model).count()
        == 2
    )
    assert collect_sorted_rows(score_quality(docs, untrained_model)) == []


def test_filtering_preserves_duplicates_and_input_columns(spark, model):
    docs = with_conflicting_columns(
        make_df(
            spark,
            "doc_id long, text string",
            [(None, prose(7)), (1, make_corrupted_text(7))] * 2,
        ),
        ["score"],
    )
    assert collect_sorted_rows(drop_low_quality(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id IS NULL")
    )


def compute_reference_buckets(text, config):
    words, hashes = (text or "").encode().split(), []
    for word in words:
        hashes.append(xxhash.xxh3_64_intdigest(word))
        code_points = np.array(
            [[ord(character)] for character in f" {word.decode()} "], np.uint64
        )
        for length in config.ngram_lengths:
            ngrams = (
                code_points[start : start + length]
                for start in range(len(code_points) - length + 1)
            )
            hashes += [
                int(reduce(extend_hash, ngram, np.uint64(0))[0]) for ngram in ngrams
            ]
    return [feature_hash % config.buckets for feature_hash in hashes] + [
        0 for first, second in pairwise(words) if first == second
    ]


@pytest.mark.parametrize("step", [1, 20, 1 << 20])
def test_features_sgd_and_scores_match_reference(spark, monkeypatch, step):
    monkeypatch.setattr("hubspread.llm.quality.SLICE_BYTES", step)
    config = TrainingConfig(buckets=97, dimensions=3, epochs=5, min_steps=0)
    texts = [prose(1, 8), make_corrupted_text(2, 8), "ke ke ke", None, "ÄÖÜ 🙂 a"]
    docs = documents(spark, texts)
    labels = [1, 0, 0, 0, 1]
    model = fit_quality_model(
        docs,
        make_df(spark, "doc_id long, quality int", enumerate(labels)),
        training=config,
    )

    rng = np.random.default_rng(config.seed)
    embeddings, weights, biases = (
        rng.uniform(-1, 1, (97, 3)) / 3,
        np.zeros((3, 2)),
        np.zeros(2),
    )

    def forward(text):
        buckets = compute_reference_buckets(text, config)
        hidden = embeddings[buckets].sum(axis=0) / max(len(buckets), 1)
        exp_logits = np.exp(hidden @ weights + biases)
        return buckets, hidden, exp_logits / exp_logits.sum()

    sample_ids = [
        row.doc_id
        for row in docs.orderBy(xxhash64("doc_id", lit(config.seed))).collect()
    ]
    training_order = [
        sample_ids[index]
        for _ in range(config.epochs)
        for index in rng.permutation(len(sample_ids))
    ]
    for step, doc_id in enumerate(training_order):
        buckets, hidden, probs = forward(texts[doc_id])
        error = (
            (probs - np.eye(2)[labels[doc_id]])
            * config.learning_rate
            * (1 - step / len(training_order))
        )
        for bucket in buckets:
            embeddings[bucket] -= weights @ error / len(buckets)
        weights -= np.outer(hidden, error)
        biases -= error
    for actual, expected in zip(model[1:], (embeddings, weights, biases)):
        np.testing.assert_allclose(actual, expected, atol=1e-5)
    for text, score in collect_sorted_rows(
        score_quality(documents(spark, texts + EDGE_CASE_TEXTS[:8]), model),
        "text",
        "score",
    ):
        assert score == pytest.approx(forward(text)[2][1], abs=1e-5)
