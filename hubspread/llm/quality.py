"""A text quality classifier based on supervised subword embeddings.

Words and their character n-grams are hashed to rows of an embedding table. Each document's embeddings are
mean-pooled and passed to a softmax layer to get class probabilities, as in Joulin et al., "Bag of Tricks for
Efficient Text Classification" (2017). A single task trains both layers by stochastic gradient descent on a bounded
sample. Scoring reads each text in full and requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from hubspread.llm.batches import (
    SLICE_BYTES,
    WHITE_SPACE,
    extend_hash,
    offsets_to_segment_ids,
    split_words,
    iter_text_chunks,
    to_utf8_bytes,
)
from hubspread.llm.columns import restore_input_columns, stash_input_columns
from hubspread.llm.words import chunk_at_word_boundaries

THRESHOLD = 0.5

_NUM_CLASSES = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Labelled documents are sampled in key-hash order, up to `max_examples` documents or until their features reach
    `max_sample_bytes`. Each document uses 8 bytes per distinct bucket, regardless of its length.
    """

    max_examples: int = 5_000
    max_sample_bytes: int = 128 << 20
    buckets: int = 1 << 17
    dimensions: int = 8
    ngram_lengths: tuple[int, ...] = (3, 4)
    epochs: int = 4
    # Small samples are trained for extra epochs, up to this many updates.
    min_steps: int = 8_000
    learning_rate: float = 0.5
    seed: int = 0


class QualityModel(NamedTuple):
    """An embedding for each hash bucket, and the weights and biases of the softmax layer."""

    training: TrainingConfig
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


class _Features(NamedTuple):
    """Parallel arrays mapping texts to terms, and distinct terms to hash buckets."""

    text_of_term: np.ndarray
    terms: np.ndarray
    term_of_bucket: np.ndarray
    buckets: np.ndarray


class _Example(NamedTuple):
    buckets: np.ndarray
    shares: np.ndarray
    label: int


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    key_col: str = "doc_id",
    text_col: str = "text",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on documents labelled 0 or 1, joining `labels` on `key_col`. Features come only from the text.

    Null keys and other labels are ignored, and null text is treated as empty. Rows are deduplicated, and a key with
    conflicting labels resolves to 0. With no training examples, the model scores every text 0.5. The result is
    independent of row order and partitioning.
    """
    labels_df = labels.filter(col(label_col).isin(0, 1)).select(
        col(key_col).alias("key"), col(label_col).alias("label")
    )
    labels_df = labels_df.groupBy("key").agg(F.min("label").cast("int").alias("label"))
    texts = docs.select(
        col(key_col).alias("key"), to_utf8_bytes(text_col).alias("text")
    )
    order = [xxhash64("key", lit(training.seed)), "key"]
    sampled_labels = (
        labels_df.join(texts.select("key"), "key", "left_semi")
        .orderBy(*order)
        .limit(training.max_examples)
    )
    sample = (
        texts.join(broadcast(sampled_labels), "key")
        .distinct()
        .repartition(1)
        .sortWithinPartitions(*order, "text")
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params = _train_sgd(list(_build_examples(batches, training)), training)
        yield pa.record_batch(
            [[values.tobytes()] for values in params],
            names=["embeddings", "weights", "biases"],
        )

    model_rows = sample.mapInArrow(
        fit_partition, "embeddings binary, weights binary, biases binary"
    ).collect()
    if not model_rows:
        return QualityModel(training, *_train_sgd([], training))
    embeddings, weights, biases = (
        np.frombuffer(values, np.float32) for values in model_rows[0]
    )
    return QualityModel(
        training,
        embeddings.reshape(training.buckets, -1),
        weights.reshape(-1, _NUM_CLASSES),
        biases,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `score` column with the probability of label 1, computed over the full text.

    Null texts and texts without words are scored from the biases alone. All rows are preserved, including
    duplicates, and empty input produces empty output. An existing `score` column is replaced. Very long texts are
    processed in chunks, using extra memory roughly equal to their size.
    """
    training = model.training
    # Mean pooling and the output layer are both linear, so a two-class softmax needs only one margin per bucket.
    margins = model.embeddings @ (model.weights[:, 1] - model.weights[:, 0])
    bias = float(model.biases[1] - model.biases[0])

    @arrow_udf("double")
    def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, SLICE_BYTES):
            if len(texts[0]) > SLICE_BYTES:
                buckets, bucket_counts = _count_buckets_chunked(texts[0], training)
                total = np.array([bucket_counts @ margins[buckets]])
                count = bucket_counts.sum()
            else:
                features = _extract_features(texts, training)
                term_sums = np.bincount(
                    features.term_of_bucket, margins[features.buckets]
                ), np.bincount(features.term_of_bucket)
                total, count = (
                    np.bincount(features.text_of_term, sums[features.terms], len(texts))
                    for sums in term_sums
                )
            yield pa.array(
                0.5 + 0.5 * np.tanh((total / np.maximum(count, 1) + bias) / 2)
            )

    return docs.withColumn("score", predict_proba(to_utf8_bytes(text_col)))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Keep rows that score at least `THRESHOLD`, leaving all input columns unchanged.

    Null text is scored as empty, duplicate rows are kept or dropped together, and empty input produces empty output.
    """
    return restore_input_columns(
        score_quality(stash_input_columns(docs, text=col(text_col)), model).filter(
            col("score") >= THRESHOLD
        )
    )


def _extract_features(texts: list[bytes], training: TrainingConfig) -> _Features:
    """Hash each distinct word, and the character n-grams of its space-padded form, once per batch of texts.

    Mean pooling ignores word order, so each consecutive repeat of a word also emits a special repetition term.
    """
    words = split_words(texts, lower_case=False)
    vocab_text = b"  ".join(words.vocabulary.to_numpy(zero_copy_only=False)).decode(
        errors="replace"
    )
    code_points = np.frombuffer(
        f" {vocab_text} ".encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    word_ids = (np.cumsum(code_points == ord(" ")) - 1) // 2
    repeat_term_id = len(words.vocabulary)
    term_ids = [np.arange(repeat_term_id + 1)]
    hashes = [np.append(words.vocabulary_hashes(), np.uint64(0))]
    rolling_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, max(training.ngram_lengths) + 1):
        rolling_hashes = extend_hash(rolling_hashes[:-1], code_points[length - 1 :])
        if length in training.ngram_lengths:
            is_within_word = word_ids[: len(rolling_hashes)] == word_ids[length - 1 :]
            term_ids.append(word_ids[length - 1 :][is_within_word])
            hashes.append(rolling_hashes[is_within_word])

    text_ids = offsets_to_segment_ids(words.bounds)
    repeat_text_ids = text_ids[1:][
        (np.diff(words.codes) == 0) & (np.diff(text_ids) == 0)
    ]
    return _Features(
        np.concatenate([text_ids, repeat_text_ids]),
        np.concatenate([words.codes, np.full(len(repeat_text_ids), repeat_term_id)]),
        np.concatenate(term_ids),
        (np.concatenate(hashes) % np.uint64(training.buckets)).astype(np.int32),
    )


def _count_buckets_chunked(
    text: bytes, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hash buckets and their counts, processing long texts in chunks."""
    if len(text) <= SLICE_BYTES:
        return _count_buckets(text, training)
    totals = np.zeros(training.buckets)
    last_word = b""
    for chunk in chunk_at_word_boundaries(text, WHITE_SPACE, SLICE_BYTES):
        # Prepend the previous word to detect repeats across chunks, then subtract its counts to avoid double counting.
        chunk = b" ".join([last_word, chunk])
        for sign, segment in ((1, chunk), (-1, last_word)):
            buckets, counts = _count_buckets(segment, training)
            totals[buckets] += sign * counts
        last_word = b"".join(chunk.rsplit(maxsplit=1)[-1:])
    return np.flatnonzero(totals).astype(np.int32), totals[totals > 0]


def _count_buckets(
    text: bytes, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    features = _extract_features([text], training)
    counts = np.bincount(features.terms, minlength=features.term_of_bucket.max() + 1)[
        features.term_of_bucket
    ]
    buckets, inverse = np.unique(features.buckets, return_inverse=True)
    return buckets, np.bincount(inverse, counts)


def _build_examples(
    batches: Iterable[pa.RecordBatch], training: TrainingConfig
) -> Iterator[_Example]:
    """Yield a training example for each sampled text: its distinct buckets, their relative frequencies and a label."""
    bytes_left = training.max_sample_bytes
    rows_left = training.max_examples
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            if bytes_left <= 0 or rows_left <= 0:
                break
            buckets, counts = _count_buckets_chunked(text.as_py(), training)
            frequencies = (counts / max(counts.sum(), 1)).astype(np.float32)
            bytes_left = bytes_left - buckets.nbytes - frequencies.nbytes
            rows_left = rows_left - 1
            yield _Example(buckets, frequencies, label)


def _train_sgd(
    examples: list[_Example], training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    shape = (training.buckets, training.dimensions)
    embeddings = (rng.uniform(-1, 1, shape) / training.dimensions).astype(np.float32)
    weights = np.zeros((training.dimensions, _NUM_CLASSES), np.float32)
    biases = np.zeros(_NUM_CLASSES, np.float32)
    if not examples:
        return embeddings, weights, biases

    # NumPy assigns rows much faster when each row is viewed as a single void scalar.
    row_dtype = np.dtype((np.void, embeddings.strides[0]))
    row_view = embeddings.view(row_dtype).ravel()
    epochs = max(training.epochs, training.min_steps // len(examples))
    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )
    for step, index in enumerate(example_order):
        buckets, frequencies, label = examples[index]
        rows = embeddings.take(buckets, axis=0)
        hidden = frequencies @ rows
        logits = hidden @ weights + biases
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        error *= training.learning_rate * (1 - step / len(example_order))
        rows -= np.outer(frequencies, weights @ error)
        row_view[buckets] = rows.view(row_dtype).ravel()
        weights -= np.outer(hidden, error)
        biases -= error
    return embeddings, weights, biases
