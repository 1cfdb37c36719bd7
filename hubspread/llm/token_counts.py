"""Cached token counting, which avoids re-encoding a text with the same tokenizer.

The cache is a Parquet directory of `(tokenizer_digest, content_digest, n_tokens)`. Each run joins its digests against
the cache, encodes one text per missing digest, and appends the new counts in its own subdirectory. Every cache entry
is valid independently of the others, so runs can safely execute concurrently or be interrupted at any point.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from hubspread.llm.batches import (
    BatchCache,
    offsets_to_segment_ids,
    split_by_size,
    split_words,
    iter_text_chunks,
    to_utf8_bytes,
)
from hubspread.sources import files
from hubspread.sources.workspace import materialize

TokenCounter = Callable[[list[bytes]], list[int]]

_CACHE_KEYS = ["tokenizer_digest", "content_digest"]
_CACHE_SCHEMA = "tokenizer_digest binary, content_digest binary, n_tokens long"
_TOKENIZER_LIBRARIES = {".json": tokenizers, ".model": sentencepiece}
_BYTES_PER_CALL = 20_000
_WHITESPACE_PROBE_TEXT = b" It's  one,\ttwo\r\n\nthree\v4\f. "


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a tokenizer file: `.json` for the tokenizers library, `.model` for SentencePiece.

    Set `ignores_spacing` if the tokenizer treats ASCII whitespace purely as a word delimiter. Texts that differ only
    in whitespace then share a cache entry, and each worker caches the token counts of the words it has encoded.
    """

    suffix: str
    content: bytes = field(repr=False)
    ignores_spacing: bool = False

    @classmethod
    def load(
        cls, path: str | os.PathLike, ignores_spacing: bool = False
    ) -> "Tokenizer":
        """Load a tokenizer file, raising `ValueError` if `ignores_spacing` is set but fails on a sample text."""
        baseline = cls(Path(path).suffix, Path(path).read_bytes())
        if baseline.suffix not in _TOKENIZER_LIBRARIES:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        tokenizer = replace(baseline, ignores_spacing=ignores_spacing)
        if ignores_spacing and tokenizer.counter()(
            [_WHITESPACE_PROBE_TEXT]
        ) != baseline.counter()([_WHITESPACE_PROBE_TEXT]):
            raise ValueError(f"The counts of {path} depend on spacing")
        return tokenizer

    @property
    def digest(self) -> bytes:
        """SHA-256 digest of everything that affects a token count, other than the text."""
        version = f"{self.suffix} {_TOKENIZER_LIBRARIES[self.suffix].__version__} {self.ignores_spacing} "
        return hashlib.sha256(version.encode() + self.content).digest()

    def normalised(self, text: str) -> Column:
        """Replace null with an empty string and, if `ignores_spacing`, normalise whitespace. Counts are unaffected."""
        text = coalesce(text, lit(""))
        return (
            trim(regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " "))
            if self.ignores_spacing
            else text
        )

    def counter(self) -> TokenCounter:
        """Return a function that counts tokens without special tokens, truncation or padding."""
        counter = (
            _make_sentencepiece_counter(self.content)
            if self.suffix == ".model"
            else _make_tokenizers_counter(self.content)
        )
        return _make_per_word_counter(counter) if self.ignores_spacing else counter


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `key`, `n_bytes` and `n_tokens`, adding any missing counts to the cache in `cache_dir`.

    Null text is treated as empty and has no tokens. Null keys and duplicate rows are preserved. Only the `key` and
    `text` columns are read. If there are no cache misses, as with empty input, the texts are scanned once and the
    cache is not written. Very long text is encoded without chunking, using roughly 20 times its size in memory.
    """
    spark = docs.sparkSession
    tokenizer_cache_dir = f"{cache_dir}/{tokenizer.digest.hex()}"
    texts_df = docs.select(
        col(key).alias("key"),
        length(to_utf8_bytes(text)).cast("long").alias("n_bytes"),
        tokenizer.normalised(text).alias("content"),
    ).withColumns(
        {
            "tokenizer_digest": lit(tokenizer.digest),
            "content_digest": unhex(sha2("content", 256)),
        }
    )
    digests_df = materialize(texts_df.drop("content"), "text-digests")

    cache_keys_df = digests_df.groupBy(_CACHE_KEYS).agg(F.min("key").alias("key"))
    lookups_df = cache_keys_df.join(
        _read_cache(spark, tokenizer_cache_dir), _CACHE_KEYS, "left"
    ).dropDuplicates(_CACHE_KEYS)
    lookups_df = materialize(lookups_df, "cache-lookups")
    counts_df = lookups_df.filter(isnotnull("n_tokens")).drop("key")
    # Materialize the misses so Spark knows their size. If small, they are used to filter the scan before the shuffle.
    misses_df = materialize(
        lookups_df.filter(isnull("n_tokens")).select("content_digest", "key"),
        "cache-misses",
    )
    miss_count, min_key, max_key = misses_df.agg(
        count("*"), F.min("key"), F.max("key")
    ).first()
    if miss_count:
        # New documents tend to have contiguous keys, so a range filter can skip old files even with many misses.
        in_range_df = texts_df.filter(
            isnull("key") | col("key").between(min_key, max_key)
        )
        distinct_df = in_range_df.select(*_CACHE_KEYS, "content").dropDuplicates(
            ["content_digest"]
        )
        run_dir = f"{tokenizer_cache_dir}/{uuid4().hex}"
        _compute_token_counts(
            distinct_df.join(misses_df, "content_digest", "left_semi"), tokenizer
        ).write.parquet(run_dir)
        counts_df = counts_df.unionByName(_read_cache(spark, run_dir))
    return digests_df.join(counts_df, _CACHE_KEYS).select(
        col("key").alias(key), "n_bytes", "n_tokens"
    )


def _read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    paths = [cache_dir] if files.exists(spark, cache_dir) else []
    return spark.read.schema(_CACHE_SCHEMA).parquet(*paths, recursiveFileLookup=True)


def _compute_token_counts(texts_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _get_cached_counter(tokenizer)
        for texts in iter_text_chunks(batches):
            yield pa.array(counter(texts), pa.int64())

    return texts_df.select(
        *_CACHE_KEYS, count_tokens_udf(to_utf8_bytes("content")).alias("n_tokens")
    )


@lru_cache(maxsize=1)
def _get_cached_counter(tokenizer: Tokenizer) -> TokenCounter:
    """Return this worker's counter. Spark reuses Python workers, so later tasks share its tokenizer and word cache."""
    return tokenizer.counter()


def _make_sentencepiece_counter(content: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [
        len(processor.encode(text.decode(errors="replace"))) for text in texts
    ]


def _make_tokenizers_counter(content: bytes) -> TokenCounter:
    encoder = tokenizers.Tokenizer.from_buffer(content)
    encoder.no_truncation()
    encoder.no_padding()

    def count_batch_tokens(texts: list[bytes]) -> list[int]:
        """Count tokens, batching short texts as one pretokenized input per call. Each is still encoded separately."""
        counts = []
        for chunk in split_by_size(
            np.array([len(text) + 1 for text in texts]), _BYTES_PER_CALL
        ):
            decoded_texts = [text.decode(errors="replace") for text in texts[chunk]]
            encoding = encoder.encode(
                decoded_texts, is_pretokenized=True, add_special_tokens=False
            )
            counts += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(decoded_texts)
            ).tolist()
        return counts

    return count_batch_tokens


def _make_per_word_counter(base_counter: TokenCounter) -> TokenCounter:
    word_cache = BatchCache(base_counter)

    def count_batch_tokens(texts: list[bytes]) -> list[int]:
        words = split_words(texts, lower_case=False)
        [counts] = word_cache.look_up(
            [words.vocabulary.to_numpy(zero_copy_only=False).tolist()]
        )
        tokens_per_word = np.fromiter(counts, np.int64)[words.codes]
        return (
            np.bincount(
                offsets_to_segment_ids(words.bounds), tokens_per_word, len(texts)
            )
            .astype(np.int64)
            .tolist()
        )

    return count_batch_tokens
