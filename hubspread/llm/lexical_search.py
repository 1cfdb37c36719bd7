"""Top-k lexical search for a set of queries over a corpus, using exact integer BM25 scores.

The first pass computes corpus-wide document and term counts, and the document frequency of each query term. In the
second, each task builds an inverted index per shard and runs all queries against it with `best_documents`. A query's
running top k sets the score threshold for the next shard, so pruning improves as the task goes on, and Spark merges
only the per-task results. The index is partitioned by document rather than by term, so only those results are
shuffled and common terms do not create hot keys. Queries are read in blocks from shared storage.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    floor,
    isnotnull,
    length,
    lit,
    ln,
    regexp_extract_all,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from hubspread.llm.batches import (
    lengths_to_offsets,
    coalesce_batches,
    offsets_to_segment_ids,
    concat_ranges,
    split_by_size,
    to_utf8_bytes,
)
from hubspread.llm.columns import lower_ascii
from hubspread.llm.posting_walk import Postings, best_documents
from hubspread.llm.shared_files import SideTable
from hubspread.llm.words import coded_words
from hubspread.sources.workspace import staged

SHARD_BYTES = 16 << 20
# A posting list counts as long if it contains more than this fraction of a shard's documents.
LONG_LIST_SHARE = 0.1
# Maximum top-k entries a task retains across shards, at 24 bytes each. Queries past the limit restart in every shard.
MAX_CARRIED_LEADERS = 4_000_000

# BM25 with k1 = 0.8 and b = 0.9, scaled to integers.
_K1_TENTHS = 8
_B_PERCENT = 90
_SCORE_SCALE = 1_000_000_000
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_QUERIES_PER_BLOCK = 4096
_TERMS_PER_BLOCK = 1 << 20


def search(
    queries: DataFrame,
    docs: DataFrame,
    k: int = 10,
    query_key: str = "item_id",
    query_text: str = "text",
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    long_list_share: float = LONG_LIST_SHARE,
) -> DataFrame:
    """Return each query's top `k` documents with a positive score, as `query_id`, `rank`, `key` and `score`.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Given N documents with terms
    and L terms in total, a term with document frequency df has weight `w = floor(1000 * ln((2N + 2) / (2df + 1)))`.
    In a document of n terms, `m = 10 + 90nN // L`, and a term of frequency tf adds `w * (10**9 * tf // (1000tf + 8m))`.

    Document keys are integers, and ties go to the smaller key. Null and empty texts have no terms. Documents with a
    null key count toward the statistics but are not ranked; duplicates are counted and ranked separately. Queries
    sharing a key, including null, are merged and their terms deduplicated. No other columns are read, and the result
    is empty if either input is. A text over `shard_bytes` gets its own shard and needs about 10x its size in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus = docs.select(
        col(key).cast("long").alias("id"), to_utf8_bytes(text).alias("text")
    )
    term_col = explode(
        array_distinct(
            regexp_extract_all(lower_ascii(query_text), lit(_TERM_PATTERN), 0)
        )
    )
    terms = queries.select(col(query_key).alias("query_id"), term_col.alias("term"))
    terms = terms.withColumn("term", col("term").cast("binary")).distinct()
    weighted_queries, n_documents, n_terms = _compute_query_weights(
        terms, corpus, shard_bytes
    )
    block_size = _QUERIES_PER_BLOCK
    max_retained_blocks = MAX_CARRIED_LEADERS // (k * _QUERIES_PER_BLOCK)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collectors: dict[int, _TopKCollector] = {}
        for shard in _build_shards(batches, shard_bytes):
            for block_id, block in enumerate(weighted_queries.blocks(block_size)):
                collector = collectors.get(block_id) or _TopKCollector(
                    block["query_id"], k
                )
                collector.admit(
                    shard.search(
                        block["terms"],
                        collector.floors,
                        k,
                        n_documents,
                        n_terms,
                        long_list_share,
                    )
                )
                if block_id < max_retained_blocks:
                    collectors[block_id] = collector
                else:
                    yield collector.rows()
        yield from (collector.rows() for collector in collectors.values())

    schema = StructType(
        [terms.schema["query_id"], *StructType.fromDDL("id long, score long")]
    )
    candidates = corpus.filter(isnotnull("id")).mapInArrow(search_shards, schema)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = candidates.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", col("id").alias(key), "score")


def _compute_query_weights(
    terms: DataFrame, corpus: DataFrame, shard_bytes: int
) -> tuple[SideTable, int, int]:
    """Return each query's score-contributing terms with their IDF weights, and the corpus totals N and L."""
    query_terms = SideTable.store(terms.select("term").distinct(), "query-terms")

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _build_shards(batches, shard_bytes):
            # The empty term never occurs in a text, so it serves as the sentinel key for the totals.
            totals = {
                "documents": [np.count_nonzero(shard.lengths)],
                "terms": [shard.lengths.sum()],
            }
            yield pa.record_batch({"term": [b""], **totals})
            for block in query_terms.blocks(_TERMS_PER_BLOCK):
                doc_freqs = shard.list_sizes[shard.lists_of(block["term"])]
                yield pa.record_batch(
                    {
                        "term": block["term"],
                        "documents": doc_freqs,
                        "terms": 0 * doc_freqs,
                    }
                ).filter(doc_freqs > 0)

    counts = corpus.mapInArrow(
        count_doc_freqs, "term binary, documents long, terms long"
    ).groupBy("term")
    with staged(
        counts.agg(F.sum("documents").alias("df"), F.sum("terms").alias("terms")),
        "term-counts",
    ) as counts:
        n_documents, n_terms = counts.filter(length("term") == 0).drop(
            "term"
        ).first() or (0, 0)
        idf = floor(1000 * ln(lit(2.0 * n_documents + 2) / (2 * col("df") + 1)))
        weighted_terms = terms.join(
            counts.select("term", idf.alias("weight")).filter("weight > 0"), "term"
        )
        queries = weighted_terms.groupBy("query_id").agg(
            collect_list(struct("term", "weight")).alias("terms")
        )
        return SideTable.store(queries, "weighted-queries"), n_documents, n_terms


class _TopKCollector:
    """Tracks the running top `k` documents for each query in a block. `floors` holds the minimum qualifying scores."""

    def __init__(self, query_ids: pa.Array, k: int) -> None:
        self._query_ids, self._k = query_ids, k
        self._held = np.empty((3, 0), np.int64)
        self.floors = np.ones(len(query_ids), np.int64)

    def admit(self, found: np.ndarray) -> None:
        """Merge a `_Shard.search` result into the running top k."""
        query_indices, scores, doc_ids = merged = np.hstack([self._held, found])
        query_indices, scores, _ = merged = merged[
            :, np.lexsort([doc_ids, -scores, query_indices])
        ]
        ranks = np.arange(1, len(query_indices) + 1) - np.searchsorted(
            query_indices, query_indices
        )
        self._held = merged[:, ranks <= self._k]
        # The threshold is inclusive because a later shard may tie the k-th score with a smaller key.
        self.floors[query_indices[ranks == self._k]] = scores[ranks == self._k]

    def rows(self) -> pa.RecordBatch:
        query_indices, scores, doc_ids = np.ascontiguousarray(self._held)
        return pa.record_batch(
            {
                "query_id": self._query_ids.take(query_indices),
                "id": doc_ids,
                "score": scores,
            }
        )


class _Shard:
    """An inverted index over a batch of documents, with local document indices assigned in key order."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        rows = rows.sort_by("id")
        words = coded_words(rows["text"].to_numpy(zero_copy_only=False).tolist())
        self._ids = rows["id"]
        self._vocabulary = words.vocabulary
        self.lengths = np.diff(words.bounds)
        postings = words.codes * np.int64(len(rows)) + offsets_to_segment_ids(
            words.bounds
        )
        postings, self._frequencies = np.unique(postings, return_counts=True)
        list_ids, self._documents = np.divmod(postings, len(rows))
        # Terms missing from the shard all map to one extra, empty posting list.
        self.list_sizes = np.bincount(list_ids, minlength=len(self._vocabulary) + 1)
        self._list_starts = lengths_to_offsets(self.list_sizes)

    def lists_of(self, terms: pa.Array) -> np.ndarray:
        """Return the posting list ID of each term."""
        list_ids = pc.index_in(terms.cast(self._vocabulary.type), self._vocabulary)
        return list_ids.fill_null(len(self._vocabulary)).to_numpy()

    def search(
        self,
        queries: pa.ListArray,
        min_scores: np.ndarray,
        k: int,
        n_documents: int,
        n_terms: int,
        share: float,
    ) -> np.ndarray:
        """Return each query's top `k` hits that reach its minimum score, as three rows: query index, score and key.

        A query is skipped if its upper bound, the sum of its terms' maximum scores, is below its minimum score.
        """
        # Use Python integers because the product can overflow 64 bits on a large corpus.
        relative_lengths = (
            self.lengths.astype(object) * (_B_PERCENT * n_documents) // n_terms
        )
        length_norms = _K1_TENTHS * (
            100 - _B_PERCENT + relative_lengths.astype(np.int64)
        )
        impacts = (
            _SCORE_SCALE
            * self._frequencies
            // (1000 * self._frequencies + length_norms[self._documents])
        )
        max_impacts = np.maximum.reduceat(np.append(impacts, 0), self._list_starts[:-1])

        def score_postings(
            list_ids: np.ndarray, weights: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            indices = concat_ranges(
                self._list_starts[list_ids], self.list_sizes[list_ids]
            )
            return (
                self._documents[indices],
                np.repeat(weights, self.list_sizes[list_ids]) * impacts[indices],
            )

        @cache
        def get_long_list(list_id: int, weight: int) -> Postings:
            span = slice(*self._list_starts[list_id : list_id + 2])
            return Postings(
                self._documents[span],
                weight * impacts[span],
                weight * int(max_impacts[list_id]),
            )

        terms, weights = queries.flatten().flatten()
        weighted_terms = np.stack([self.lists_of(terms), weights.to_numpy()])
        end_offsets = np.cumsum(queries.value_lengths())
        hits = []
        for query_index, query_terms in enumerate(
            np.split(weighted_terms, end_offsets[:-1], axis=1)
        ):
            if max_impacts[query_terms[0]] @ query_terms[1] < min_scores[query_index]:
                continue
            is_long = self.list_sizes[query_terms[0]] > share * len(self._ids)
            long_lists = list(map(get_long_list, *query_terms[:, is_long].tolist()))
            top_k = best_documents(
                *score_postings(*query_terms[:, ~is_long]),
                long_lists,
                k,
                int(min_scores[query_index]),
            )
            hits += [(query_index, *hit) for hit in top_k]
        query_indices, scores, doc_indices = np.array(hits, np.int64).reshape(-1, 3).T
        return np.stack([query_indices, scores, self._ids.to_numpy()[doc_indices]])


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[_Shard]:
    for batch in coalesce_batches(batches, shard_bytes):
        for row_slice in split_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, shard_bytes
        ):
            yield _Shard(batch[row_slice])
