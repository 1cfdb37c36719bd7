"""An interpolated modified Kneser-Ney n-gram model, trained with Spark and memory-mapped by workers for scoring.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
No pruning is applied. One pass assigns word IDs and a second counts the highest-order n-grams. Each lower-order
table is derived from the one above it: every distinct n-gram contributes to the continuation count of its suffix
and to the context statistics of its prefix. Tables are sharded by the hash of the full n-gram, so frequent words
do not cause skew, and tasks write the shards directly to shared storage.

Scoring interpolates from these counts without a shuffle. The model is read in place if shared storage is mounted
on the executors; otherwise each executor downloads the files it needs.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, least, lit

from hubspread.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    extend_hash,
    offsets_to_segment_ids,
    split_words,
    iter_text_chunks,
    to_utf8_bytes,
)
from hubspread.llm.block_sums import (
    BLOCK_SCHEMA,
    FAN_OUT,
    ShardedSum,
    hash_keys,
    coalesce_arrays,
)
from hubspread.llm.columns import with_struct_fields
from hubspread.llm.hash_arrays import HashArrays, ShardWriter
from hubspread.llm.shared_files import qualify_path
from hubspread.sources import files
from hubspread.sources.workspace import new_scratch_path

ORDER = 3
TEXT_BYTES_PER_SHARD = 4 << 20
# Additive smoothing constant for the unigram baseline.
PSEUDO_COUNT = 0.5

# Shards are packed into about this many files per table, with a per-file cap so that a task can hold a whole file.
_FILES_PER_TABLE, _MAX_SHARDS_PER_FILE = 64, 64
# Token IDs; 0 is an unknown word. Word IDs roughly follow descending frequency, so blocks of IDs compress well.
_START, _END, _FIRST_WORD = 1, 2, 3
# Fallback discounts for counts 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]
_SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
    "perplexity": "double",
}


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: table locations, training corpus totals and per-order discounts."""

    folder: str
    version: str
    order: int
    text_bytes_per_shard: int
    shards: int
    shards_per_file: int
    texts: int
    words: int = 0
    distinct_words: int = 0
    discounts: Sequence[Sequence[float]] = ()
    empty_context: Sequence[int] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that a completed `fit_language_model` run saved in `folder`."""
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        return cls(**metadata | {"folder": qualify_path(spark, folder)})

    @property
    def tokens(self) -> int:
        """The number of training tokens: all words plus one end token per text."""
        return self.words + self.texts

    @property
    def distinct_tokens(self) -> int:
        """The number of distinct training tokens."""
        return self.distinct_words + (self.texts > 0)

    @property
    def vocabulary(self) -> HashArrays:
        """The table of word IDs and counts."""
        return self._table("words", 2, whole_hashes=True)

    def ngrams(self, length: int) -> HashArrays:
        """Return the count table for n-grams of this length. Lower orders store continuation counts.

        Lower-order n-grams also serve as contexts and have four extra columns: the total count of their
        extensions, and the number of extensions with a count of 1, 2 and 3+.
        """
        return self._table(f"{length}-grams", 1 if length == self.order else 5)

    @property
    def tables(self) -> list[HashArrays]:
        """The vocabulary table, followed by the n-gram table of each order."""
        return [self.vocabulary, *map(self.ngrams, range(1, self.order + 1))]

    def _table(self, name: str, width: int, whole_hashes: bool = False) -> HashArrays:
        folder = f"{self.folder}/{name}-{self.version}"
        return HashArrays(
            folder, self.shards, width, whole_hashes, self.shards_per_file
        )


def fit_language_model(
    docs: DataFrame,
    folder: str | None = None,
    text: str = "text",
    order: int = ORDER,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Count all n-grams in the corpus and save the model to `folder`, which must not already exist.

    Texts are split on ASCII whitespace, with A-Z lowercased, and terminated with an end token. A null or empty text
    yields only the end token, and rows are not deduplicated. A model trained on no rows scores every text as 0.

    Each task processes `text_bytes_per_shard` of text at a time, using about 50x that much memory, and partitions its
    n-grams at most `fan_out` ways. Each additional factor of `fan_out` in the shard count adds a shuffle without
    changing the model. Scoring reads from every file, each holding up to 64 shards, so for a corpus of hundreds of
    gigabytes make the shards as large as memory allows.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("order must be at least 1, and fan_out at least 2")
    spark = docs.sparkSession
    folder = qualify_path(spark, folder or new_scratch_path(spark, "language-model"))
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists")

    texts = docs.select(to_utf8_bytes(text).alias("text"))
    n_texts, total_bytes = texts.agg(F.count("*"), F.sum(F.length("text") + 1)).first()
    n_shards = math.ceil((total_bytes or 1) / text_bytes_per_shard)
    shards_per_file = min(math.ceil(n_shards / _FILES_PER_TABLE), _MAX_SHARDS_PER_FILE)
    model = LanguageModel(
        folder,
        uuid4().hex,
        order,
        text_bytes_per_shard,
        n_shards,
        shards_per_file,
        n_texts,
    )
    _write_vocabulary(texts, model, fan_out)
    _write_ngrams(texts, model, fan_out)
    model = _with_statistics(spark, model)
    files.publish_text(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add language model likelihood columns for each text.

    - `n_tokens`, the word count plus the end token, and `n_known`, how many of those tokens were seen in training;
    - `base_score`, the log10 probability under a unigram model that adds `PSEUDO_COUNT` to every count;
    - `score`, the log10 probability under the Kneser-Ney model, and the per-token `perplexity`.

    Out-of-vocabulary words share one class. A null or empty text yields only the end token. All rows are preserved,
    including duplicates, empty input gives empty output, and existing columns with these names are overwritten.
    A text larger than a shard is scored on its own, using about 50x its size in memory.
    """

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _SCORE_FIELDS.items())
    )
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        for texts in iter_text_chunks(batches, model.text_bytes_per_shard):
            yield scorer.score(split_words(texts))

    return with_struct_fields(
        docs, score_batches(to_utf8_bytes(text)), list(_SCORE_FIELDS)
    )


class _Scorer:
    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._look_up_words, *self._look_up_ngrams = (
            table.reader() for table in model.tables
        )

    def score(self, words: TokenizedTexts) -> pa.StructArray:
        model = self._model
        word_ids, counts = self._look_up_words(hash_keys(_word_keys(words)))
        vocab_ids = np.concatenate([np.arange(_FIRST_WORD), word_ids])
        indices = _pad_token_ids(
            np.arange(_FIRST_WORD, len(vocab_ids)), words, model.order
        )
        n_tokens = np.diff(words.bounds) + 1
        text_ids = offsets_to_segment_ids(lengths_to_offsets(n_tokens))
        counts = np.insert(counts[words.codes], words.bounds[1:], model.texts)
        unigram_probs = (counts + PSEUDO_COUNT) / (
            model.tokens + PSEUDO_COUNT * (model.distinct_tokens + 1)
        )
        n_known = np.bincount(text_ids[counts > 0], minlength=len(n_tokens))
        base_score = np.bincount(text_ids, np.log10(unigram_probs))
        score = np.bincount(
            text_ids,
            np.log10(self._probabilities(vocab_ids, indices)[indices[1:] != _START]),
        )
        columns = [n_tokens, n_known, base_score, score, 10 ** (-score / n_tokens)]
        return pa.StructArray.from_arrays(columns, list(_SCORE_FIELDS))

    def _ngram_rows(
        self, vocab_ids: np.ndarray, indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each order, yield the stored rows of the n-grams ending at each token of `vocab_ids[indices]`."""
        unigram_lookup, *higher_order_lookups = self._look_up_ngrams
        hashes = hash_keys(vocab_ids[None])
        yield unigram_lookup(hashes).T.take(indices, axis=0).T
        hashes = hashes[indices]
        tokens = vocab_ids[indices].view(np.uint64)
        for lookup in higher_order_lookups:
            hashes = extend_hash(np.roll(hashes, 1), tokens)
            yield lookup(hashes)

    def _probabilities(self, vocab_ids: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the probability of each token after the first, interpolating from uniform up to the highest order."""
        probs = np.full(len(indices) - 1, 1 / (self._model.distinct_tokens + 1))
        context_stats = self._model.empty_context
        for rows, discounts in zip(
            self._ngram_rows(vocab_ids, indices), np.array(self._model.discounts)
        ):
            total, n1, n2, n3_plus = context_stats
            discounted_counts = rows[0, 1:] - discounts[np.minimum(rows[0, 1:], 3)]
            backoff_mass = (
                discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
            )
            np.divide(
                discounted_counts + backoff_mass * probs,
                total,
                out=probs,
                where=total > 0,
            )
            context_stats = rows[1:, :-1]
        return probs


def _word_keys(words: TokenizedTexts) -> np.ndarray:
    return words.vocabulary_hashes().view(np.int64)[None]


def _pad_token_ids(
    word_ids: np.ndarray, words: TokenizedTexts, order: int
) -> np.ndarray:
    """Concatenate the texts' token IDs, padding each text with a full context of start tokens and one end token."""
    n_start_tokens = max(order - 1, 1)
    end_positions = (
        words.bounds[1:] + (n_start_tokens + 1) * np.arange(1, len(words.bounds)) - 1
    )
    tokens = np.full(end_positions[-1] + 1, _START)
    tokens[
        np.arange(len(words.codes))
        + (n_start_tokens + 1) * offsets_to_segment_ids(words.bounds)
        + n_start_tokens
    ] = word_ids[words.codes]
    tokens[end_positions] = _END
    return tokens


def _write_vocabulary(texts: DataFrame, model: LanguageModel, fan_out: int) -> None:
    table = model.vocabulary
    word_sum = ShardedSum(1, 2, table.shards, table.shard_of, fan_out)
    write_shard = table.writer()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (
            np.vstack([_word_keys(words), np.bincount(words.codes)])
            for words in _iter_word_chunks(batches, model)
        )
        for rows in coalesce_arrays(counts, model.text_bytes_per_shard // 4):
            yield word_sum.to_blocks(rows)

    def write_vocab_shard(
        shard: int, hashes: np.ndarray, rows: np.ndarray
    ) -> list[pa.RecordBatch]:
        ranks = np.argsort(np.argsort(-rows[1], kind="stable"))
        write_shard(
            shard,
            hashes,
            np.stack([_FIRST_WORD + ranks * table.shards + shard, rows[1]]),
        )
        return []

    _run(
        word_sum.by_shard(
            texts.mapInArrow(count_words, BLOCK_SCHEMA),
            write_vocab_shard,
            model.shards_per_file,
        )
    )


def _write_ngrams(texts: DataFrame, model: LanguageModel, fan_out: int) -> None:
    sums = {
        length: ShardedSum(
            length, length + table.width, table.shards, table.shard_of, fan_out
        )
        for length, table in enumerate(model.tables[1:], 1)
    }

    def count_highest_order_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = model.vocabulary.reader()
        for words in _iter_word_chunks(batches, model):
            tokens = _pad_token_ids(
                lookup(hash_keys(_word_keys(words)))[0], words, model.order
            )
            ngrams = np.lib.stride_tricks.sliding_window_view(tokens, model.order).T
            rows = np.vstack([ngrams, np.ones_like(ngrams[0])]).compress(
                ngrams[-1] != _START, axis=1
            )
            yield sums[model.order].to_blocks(rows)

    blocks = texts.mapInArrow(count_highest_order_ngrams, BLOCK_SCHEMA)
    for length in range(model.order, 0, -1):
        finalize_shard = partial(
            _write_shard_and_emit_lower_order,
            model.ngrams(length).writer(),
            length,
            sums.get(length - 1),
        )
        blocks = sums[length].by_shard(blocks, finalize_shard, model.shards_per_file)
    _run(blocks)


def _write_shard_and_emit_lower_order(
    write_shard: ShardWriter,
    length: int,
    next_sum: ShardedSum | None,
    shard: int,
    hashes: np.ndarray,
    rows: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Write one shard of distinct n-grams and yield their contributions to the next lower-order table."""
    write_shard(shard, hashes, rows[length:])
    if next_sum:
        counts = rows[length]
        lower_order_rows = np.zeros((length + 4, 2 * len(counts)), np.int64)
        continuation_rows, context_rows = np.hsplit(lower_order_rows, 2)
        continuation_rows[: length - 1], continuation_rows[length - 1] = (
            rows[1:length],
            counts > 0,
        )
        context_rows[: length - 1], context_rows[length] = rows[: length - 1], counts
        context_rows[length + 1 :] = counts == 1, counts == 2, counts > 2
        yield next_sum.to_blocks(lower_order_rows)


def _with_statistics(spark: SparkSession, model: LanguageModel) -> LanguageModel:
    """Derive totals and discounts from count histograms (0 to 5+) over all shards. Length 0 is the vocabulary."""

    def read_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for length, table in enumerate(model.tables):
                rows, entries = table.tally(shard)
                counts = rows[0 if length else 1].astype(np.int64)
                yield pa.record_batch(
                    [np.full(len(counts), length), counts, entries],
                    names=["length", "n", "entries"],
                )

    histograms = spark.range(model.shards).mapInArrow(
        read_histograms, "length long, n long, entries long"
    )
    sums = histograms.groupBy("length", least("n", lit(5))).agg(
        F.sum("entries"), F.sum(expr("n * entries"))
    )
    entries, totals = np.zeros((2, model.order + 1, 6), np.int64)
    for length, count, *stats in sums.collect():
        entries[length, count], totals[length, count] = stats
    return replace(
        model,
        words=int(totals[0].sum()),
        distinct_words=int(entries[0].sum()),
        discounts=[
            _estimate_discounts(histogram.tolist()) for histogram in entries[1:]
        ],
        empty_context=[
            int(stat)
            for stat in (totals[1].sum(), *entries[1, 1:3], entries[1, 3:].sum())
        ],
    )


def _estimate_discounts(histogram: list[int]) -> list[float]:
    """Estimate the discounts for one n-gram order from its count-of-counts histogram."""
    if not all(histogram[1:5]):
        return _DEFAULT_DISCOUNTS
    ratio = histogram[1] / (histogram[1] + 2 * histogram[2])
    estimates = [
        count - (count + 1) * ratio * histogram[count + 1] / histogram[count]
        for count in (1, 2, 3)
    ]
    return [0.0, *estimates] if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def _iter_word_chunks(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[TokenizedTexts]:
    return map(
        split_words,
        iter_text_chunks(
            (batch["text"] for batch in batches), model.text_bytes_per_shard
        ),
    )


def _run(df: DataFrame) -> None:
    """Force evaluation of a DataFrame whose tasks write their own output."""
    df.write.format("noop").mode("append").save()
