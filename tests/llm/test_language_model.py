import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkFiles

from hubspread.llm import shared_files
from hubspread.llm.corpus import read_corpus
from hubspread.llm.hash_arrays import HashArrays
from hubspread.llm.language_model import LanguageModel, fit_language_model, score_texts
from hubspread.llm.queries import language_model_scores
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

START, END = "start", "end"


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKneserNeyModel:
    """Pure-Python reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.unigrams = Counter(
            token for text in texts for token in tokenize_text(text)
        )
        self.contexts, self.kept = {}, {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for _ in range(order):
            discounts = self.discounts(Counter(counts.values()))
            totals, backoff_mass = Counter(), defaultdict(float)
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
                self.kept[ngram] = count - discounts[min(count, 3)]
            self.contexts |= {
                context: (totals[context], backoff_mass[context]) for context in totals
            }
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discounts(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = {
                1: 1 - 2 * y * n[2] / n[1],
                2: 2 - 3 * y * n[3] / n[2],
                3: 3 - 4 * y * n[4] / n[3],
            }
            if min(estimates.values()) > 0:
                return estimates
        return {1: 0.5, 2: 1.0, 3: 1.5}

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokenize_text(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.unigrams) + 1)
        )
        total, backoff_mass = self.contexts.get(ngram[:-1], (1, 1))
        return (self.kept.get(ngram, 0) + backoff_mass * lower_order_prob) / total

    def scores(self, text):
        counts = [self.unigrams[token] for token in tokenize_text(text)]
        smoothed_total = self.unigrams.total() + 0.5 * (len(self.unigrams) + 1)
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return len(counts), sum(map(bool, counts)), base_score, score


def assert_scores_match_reference(result, reference_model, texts):
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            result, "doc_id", "n_tokens", "n_known", "base_score", "score"
        )
    ]
    np.testing.assert_allclose(
        actual, [reference_model.scores(text) for text in texts], rtol=1e-9, atol=1e-12
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    train_texts = [*EDGE_CASE_TEXTS[:-1], *map(prose, range(60)), prose(1), prose(1)]
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(99), "never seen ba ba"]
    model = fit_language_model(
        documents(spark, train_texts), order=order, text_bytes_per_shard=4_000
    )
    reference_model = ReferenceKneserNeyModel(train_texts, order)
    assert model.shards > 5
    assert_scores_match_reference(
        score_texts(documents(spark, texts).coalesce(2), model), reference_model, texts
    )
    for context in ([START] * 4, [b"ba"] * 4, [b"never"] * 4):
        next_token_probs = [
            reference_model.probability((*context[: order - 1], token))
            for token in [*reference_model.unigrams, b"?"]
        ]
        assert sum(next_token_probs) == pytest.approx(1)


def test_sample_documents_are_scored_by_model_fit_on_training_folds(
    spark, sample_tables
):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_corpus(spark, sample_tables, "documents"), "doc_id", "text"
        )
    )
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in doc_ids]
    reference_model = ReferenceKneserNeyModel(
        [text for text, held_out in zip(texts, held_out_mask) if not held_out], 3
    )
    result = language_model_scores(spark, sample_tables)
    assert "Exchange" not in get_executed_plan(result)
    assert_scores_match_reference(result, reference_model, texts)
    expected = [
        (doc_id, held_out, reference_model.unigrams.total())
        for doc_id, held_out in zip(doc_ids, held_out_mask)
    ]
    assert collect_sorted_rows(result, "doc_id", "held_out", "train_tokens") == expected


def test_saved_model_prefers_training_word_order_and_cannot_be_overwritten(
    spark, tmp_path
):
    model_dir = str(tmp_path / "a model")
    docs = documents(spark, ["the cat sat down"] * 3)
    fit_language_model(docs, model_dir, text_bytes_per_shard=2)
    scored_df = score_texts(
        documents(spark, ["THE cat sat down", "down sat cat the"]),
        LanguageModel.load(spark, model_dir),
    )
    (_, ordered_perplexity), (_, reversed_perplexity) = collect_sorted_rows(
        scored_df, "doc_id", "perplexity"
    )
    assert ordered_perplexity < 2 < 10 < reversed_perplexity
    with pytest.raises(FileExistsError):
        fit_language_model(docs, model_dir)


@pytest.mark.parametrize("has_room", [False, True])
def test_executors_fetch_model_from_unmounted_storage(spark, monkeypatch, has_room):
    monkeypatch.setattr(shared_files, "is_mounted", lambda path: False)
    monkeypatch.setattr(shared_files, "_DISK_KEPT_FREE", 0 if has_room else 1)
    cache_dir = Path(SparkFiles.getRootDirectory())
    initial_entry_count = len(list(cache_dir.iterdir()))
    texts = [prose(1), prose(2)]
    model = fit_language_model(documents(spark, texts[:1]))
    assert_scores_match_reference(
        score_texts(documents(spark, texts), model),
        ReferenceKneserNeyModel(texts[:1], 3),
        texts,
    )
    assert len(list(cache_dir.iterdir())) - initial_entry_count == has_room * len(
        model.tables
    )


def test_shards_are_independent_of_input_order_for_deterministic_retries(
    spark, tmp_path
):
    def fit_and_read_shards(name, docs):
        fit_language_model(docs, str(tmp_path / name), text_bytes_per_shard=4_000)
        return [
            path.read_bytes() for path in sorted((tmp_path / name).rglob("*.arrow"))
        ]

    texts = list(map(prose, range(40)))
    assert (
        fit_and_read_shards("a", documents(spark, texts).coalesce(1))
        == fit_and_read_shards("b", documents(spark, texts[::-1]))
        != []
    )


def test_model_fit_on_empty_texts_learns_only_end_token(spark):
    texts = [None, "", "word"]
    model = fit_language_model(documents(spark, texts[:2]))
    assert_scores_match_reference(
        score_texts(documents(spark, texts), model),
        ReferenceKneserNeyModel(texts[:2], 3),
        texts,
    )


@pytest.mark.parametrize("copies", [0, 3])
def test_handles_empty_training_set_duplicates_null_keys_and_conflicting_columns(
    spark, copies
):
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", [(None, "hi")] * copies),
        ["score", "n_tokens"],
    )
    scored_df = score_texts(docs, fit_language_model(documents(spark, [])))
    assert (
        collect_sorted_rows(
            scored_df, "doc_id", "row", "n_tokens", "n_known", "base_score", "score"
        )
        == [(None, "mine", 2, 0, 0.0, 0.0)] * copies
    )


def test_multiple_shards_per_file_preserves_scores(spark, tmp_path):
    train_texts = list(map(prose, range(40)))
    texts = [*EDGE_CASE_TEXTS[:-3], prose(1), prose(99)]
    model = fit_language_model(
        documents(spark, train_texts), str(tmp_path / "model"), text_bytes_per_shard=70
    )
    assert (
        model.shards > 128 and len(list(tmp_path.glob("model/3-grams-*/*.arrow"))) <= 64
    )
    assert_scores_match_reference(
        score_texts(documents(spark, texts), model),
        ReferenceKneserNeyModel(train_texts, 3),
        texts,
    )


def test_writer_rejects_out_of_order_shard(tmp_path):
    write_shard = HashArrays(f"file:{tmp_path}/rows", 4, 1, shards_per_file=2).writer()
    with pytest.raises(ValueError, match="out of turn"):
        write_shard(1, np.empty(0, np.uint64), np.empty((1, 0), np.int64))


@pytest.mark.parametrize("shards_per_file", [1, 2, 3])
@pytest.mark.parametrize("whole_hashes", [False, True])
@pytest.mark.parametrize("size", [0, 1, 20_000])
def test_hash_arrays_return_stored_rows_and_zeros_for_missing_keys(
    tmp_path, size, whole_hashes, shards_per_file
):
    rng = np.random.default_rng(size)
    table = HashArrays(f"file:{tmp_path}/rows", 3, 2, whole_hashes, shards_per_file)
    write_shard = table.writer()
    hashes = rng.integers(0, 2**64, size, np.uint64)
    missing_hashes = rng.integers(0, 2**64, 5_000, np.uint64)
    rows = np.stack([rng.integers(1, 4, size), rng.integers(0, 2**40, size)])
    for shard in range(table.shards):
        shard_mask = table.shard_of(hashes) == shard
        write_shard(shard, hashes[shard_mask], rows[:, shard_mask])
    actual = table.reader()(np.concatenate([hashes, missing_hashes]))
    assert np.array_equal(actual[:, :size], rows) and not actual[:, size:].any()
