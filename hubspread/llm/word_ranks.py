"""Encode a corpus as arrays of word ranks: 1 for the most frequent word, and 0 for a rare word or a clause boundary.

A word is ranked separately in each language it occurs in, so a rank also identifies the language. Small vocabularies
are looked up locally in each task. For larger ones, the words of each text chunk are joined to their ranks.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from hubspread.llm.batches import coalesce_batches, groups, iter_text_chunks
from hubspread.llm.numbering import with_rank
from hubspread.llm.shared_files import SideTable
from hubspread.llm.words import EncodedWords, coded_words
from hubspread.sources.workspace import staged

# Maximum size of a vocabulary that every task reads, counting 16 bytes of overhead per word.
MAX_LOOKUP_BYTES = 48 << 20

_CHUNK_BYTES = 8 << 20
_CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
# Every clause delimiter is replaced by this sentinel token, which cannot otherwise occur as a word.
_BREAK_TOKEN = b"."
_BREAK_TRANSLATION_TABLE = bytes.maketrans(
    _CLAUSE_DELIMITERS, _BREAK_TOKEN * len(_CLAUSE_DELIMITERS)
)

RankMapper = Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]]


class Vocabulary(NamedTuple):
    """The frequent words (`rank`, `lang`, `word`, `uses`) and the total word count `n` for each `lang`."""

    words: DataFrame
    totals: DataFrame


def rank_words(texts: DataFrame, min_count: int, scratch: ExitStack) -> Vocabulary:
    """Count the words in a DataFrame of `lang` and `text`, and rank those that occur at least `min_count` times."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, encoded in _tokenize_chunks(batches):
            vocabulary = encoded.vocabulary.cast(pa.binary())
            frequencies = np.bincount(encoded.codes)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(frequencies)),
                    "word": vocabulary,
                    "uses": frequencies,
                }
            )

    counts = texts.mapInArrow(
        count_words, "lang string, word binary, uses long"
    ).filter(col("word") != lit(_BREAK_TOKEN))
    counts = scratch.enter_context(
        staged(counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses")), "words")
    )
    words = with_rank(
        counts.filter(col("uses") >= min_count), [desc("uses"), "lang", "word"], scratch
    )
    return Vocabulary(words, counts.groupBy("lang").agg(F.sum("uses").alias("n")))


def map_ranks(
    texts: DataFrame,
    words: DataFrame,
    mapper: RankMapper,
    schema: str,
    scratch: ExitStack,
) -> DataFrame:
    """Apply `mapper` to each partition's texts, encoded as single-language arrays of word ranks."""
    if (
        words.agg(F.sum(length("word") + length("lang") + 16)).first()[0] or 0
    ) > MAX_LOOKUP_BYTES:
        return _map_joined_ranks(texts, words, mapper, schema, scratch)
    rank_table = SideTable.store(words.select("lang", "word", "rank"), "word-ranks")
    return texts.mapInArrow(
        lambda batches: mapper(_lookup_ranks(rank_table, batches)), schema
    )


def _lookup_ranks(
    listed: SideTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield each chunk's word ranks. The table is grouped by language once, so a chunk scans only its own language."""
    by_language: dict[str, list[pa.RecordBatch]] = {}
    for block in listed.blocks(1 << 20):
        for lang, row_indices in _group_by_language(block):
            by_language.setdefault(lang.as_py(), []).append(
                block.select(["word", "rank"]).take(row_indices)
            )
    for lang, encoded in _tokenize_chunks(batches):
        # The extra slot at index -1 absorbs the ranks of words that are not in this chunk.
        ranks = np.zeros(len(encoded.vocabulary) + 1, np.int64)
        for rank_batch in by_language.get(lang.as_py(), ()):
            vocab_indices = pc.index_in(
                rank_batch["word"].cast(encoded.vocabulary.type), encoded.vocabulary
            )
            ranks[vocab_indices.fill_null(-1).to_numpy()] = rank_batch["rank"]
        yield ranks[encoded.codes]


def _map_joined_ranks(
    texts: DataFrame,
    words: DataFrame,
    mapper: RankMapper,
    schema: str,
    scratch: ExitStack,
) -> DataFrame:
    """Apply `mapper` to ranks resolved by a join. A word is joined once per chunk, which limits skew on common words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, encoded in _tokenize_chunks(batches):
            chunk_words = pa.ListArray.from_arrays(
                [0, len(encoded.vocabulary)], encoded.vocabulary.cast(pa.binary())
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, 1),
                    "words": chunk_words,
                    "codes": [encoded.codes.tobytes()],
                }
            )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for packed_codes, code_ranks in zip(batch["codes"], batch["known"]):
                codes = np.frombuffer(packed_codes.as_buffer(), np.int32)
                ranks = np.zeros(codes.max() + 1, np.int64)
                ranks[code_ranks.values.field("code").to_numpy()] = (
                    code_ranks.values.field("rank")
                )
                yield ranks[codes]

    chunks = texts.mapInArrow(encode, "lang string, words array<binary>, codes binary")
    chunks = scratch.enter_context(
        staged(chunks.withColumn("slice", monotonically_increasing_id()), "slices")
    )
    ranked = chunks.select(
        "slice", "lang", posexplode("words").alias("code", "word")
    ).join(words, ["lang", "word"])
    chunk_ranks = ranked.groupBy("slice").agg(
        collect_list(struct("code", "rank")).alias("known")
    )
    return (
        chunks.select("slice", "codes")
        .join(chunk_ranks, "slice")
        .mapInArrow(lambda batches: mapper(decode(batches)), schema)
    )


def _tokenize_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, EncodedWords]]:
    """Tokenize texts in single-language chunks, with a break token at every clause and text boundary."""
    for batch in coalesce_batches(batches, _CHUNK_BYTES):
        for lang, row_indices in _group_by_language(batch):
            for texts in iter_text_chunks(
                [batch["text"].take(row_indices)], _CHUNK_BYTES
            ):
                delimited = (
                    _BREAK_TOKEN.join(texts)
                    .translate(_BREAK_TRANSLATION_TABLE)
                    .replace(_BREAK_TOKEN, b" %s " % _BREAK_TOKEN)
                )
                yield lang, coded_words([delimited], b" \t")


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    """Yield each `lang` in a batch with its row indices."""
    languages = batch["lang"].dictionary_encode()
    return (
        (languages.dictionary[lang_index], row_indices)
        for lang_index, row_indices in groups(languages.indices.to_numpy())
    )
