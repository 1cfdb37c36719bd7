"""Exact top-k search by inner product over sparse integer vectors.

Each task builds an inverted index for each block of its candidates. Tiles of queries are scored term-at-a-time by
accumulating a block's weighted postings into a dense score matrix, and partial selection extracts the top k. Each task
merges the results across its blocks and emits them once, then Spark merges these into the global top k. Candidates are
never shuffled, and queries are streamed in tiles from shared storage, so neither side has to fit in memory.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    isnotnull,
    map_from_entries,
    map_keys,
    map_values,
    row_number,
    struct,
    transform,
    when,
)

from hubspread.llm.batches import lengths_to_offsets, offsets_to_segment_ids
from hubspread.llm.shared_files import SideTable

CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_TILE = 128

_HELD_BYTES = 256 << 20
_LONG_MAX = 2**63 - 1


class _Postings(NamedTuple):
    """Inverted index. The postings for `terms[i]` are `rows[bounds[i]:bounds[i + 1]]`; `weights` aligns with `rows`."""

    ids: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    greatest_norm: float


def quantise_vector(vector: str | Column, scale: float) -> Column:
    """Quantise a dense vector into a sparse map from index to `floor(scale * x)`, omitting zeros.

    Return null if the vector is null or has a null or non-finite component. Values are clamped to the long range.
    """

    def to_map_entry(x: Column, index: Column) -> Column:
        return struct(
            index.alias("term"), floor(x.cast("double") * scale).alias("weight")
        )

    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(
        all_finite,
        map_from_entries(
            F.filter(
                transform(vector, to_map_entry), lambda entry: entry["weight"] != 0
            )
        ),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    block_rows: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `query_id`, `rank`, `key` and `score`.

    Keys are integers, and vectors are maps from integer terms to integer weights. Candidates with the same key as the
    query are excluded, and ties are broken by ascending key. Rows with a null key or vector are ignored. Missing or
    null weights count as 0, so an empty vector always scores 0. Duplicate candidates are ranked separately. Duplicate
    queries are deduplicated, and queries with the same key share one ranking. Scores are clamped to the long range.
    Only the `key` and `vector` columns are read. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_table = SideTable.store(
        _select_sparse_vectors(queries, key, vector).distinct(), "queries"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _buffer_index_blocks(batches, block_rows):
            for tile in map(
                _build_inverted_index, query_table.blocks(QUERIES_PER_TILE)
            ):
                top_hits = np.empty((3, 0), np.int64)
                for block in blocks:
                    top_hits = _first(
                        np.hstack(
                            [
                                top_hits,
                                _select_top_k_candidates(
                                    _accumulate_scores(block, tile),
                                    block.ids,
                                    tile.ids,
                                    k,
                                ),
                            ]
                        ),
                        k,
                    )
                yield pa.record_batch(
                    {
                        "query_id": tile.ids[top_hits[0]],
                        "id": top_hits[1],
                        "score": top_hits[2],
                    }
                )

    local_top_k_df = _select_sparse_vectors(candidates, key, vector).mapInArrow(
        search_partition, "query_id long, id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked_df = local_top_k_df.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked_df.select("query_id", "rank", col("id").alias(key), "score")


def _select_sparse_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return df.filter(isnotnull(key) & isnotnull(vector)).select(
        col(key).cast("long").alias("id"),
        map_keys(vector).cast("array<long>").alias("terms"),
        map_values(vector).cast("array<long>").alias("weights"),
    )


def _buffer_index_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[list[_Postings]]:
    """Buffer a task's inverted index blocks, yielding them when they reach `_HELD_BYTES` or the input ends."""
    blocks, buffered_bytes = [], 0
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            blocks.append(
                block := _build_inverted_index(batch[start : start + block_rows])
            )
            if (
                buffered_bytes := buffered_bytes + sum(field.nbytes for field in block)
            ) >= _HELD_BYTES:
                yield blocks
                blocks.clear()
                buffered_bytes = 0
    if blocks:
        yield blocks


def _build_inverted_index(vectors: pa.RecordBatch) -> _Postings:
    rows = offsets_to_segment_ids(
        lengths_to_offsets(vectors["terms"].value_lengths().to_numpy())
    )
    terms, weights = (
        vectors[name].flatten().fill_null(0).to_numpy() for name in ("terms", "weights")
    )
    order = np.argsort(terms, kind="stable")
    unique_terms, counts = np.unique(terms, return_counts=True)
    max_norm = np.sqrt(np.bincount(rows, weights.astype(float) ** 2).max(initial=0))
    rows = rows.astype(np.min_scalar_type(len(vectors)))
    weights = weights.astype(
        np.min_scalar_type(min(weights.min(initial=0), -1 - weights.max(initial=0)))
    )
    return _Postings(
        np.array(vectors["id"]),
        unique_terms,
        lengths_to_offsets(counts),
        rows[order],
        weights[order],
        max_norm,
    )


def _accumulate_scores(block: _Postings, tile: _Postings) -> np.ndarray:
    """Return the matrix of inner products, with one row per query and one column per candidate."""
    # Partial sums are bounded by the product of the norms, so the smallest dtype that holds it cannot overflow.
    score_dtype = np.min_scalar_type(
        -2 * int(block.greatest_norm * tile.greatest_norm) - 2
    )
    candidate_weights = block.weights.astype(score_dtype)
    query_weights = tile.weights.astype(score_dtype)
    scores = np.zeros((len(block.ids), len(tile.ids)), score_dtype)
    _, block_term_indices, tile_term_indices = np.intersect1d(
        block.terms, tile.terms, assume_unique=True, return_indices=True
    )
    for i, j in zip(block_term_indices, tile_term_indices):
        candidate_postings = slice(*block.bounds[i : i + 2])
        query_postings = slice(*tile.bounds[j : j + 2])
        rows = block.rows[candidate_postings]
        columns = tile.rows[query_postings]
        if 16 * len(columns) < len(tile.ids):
            scores[np.ix_(rows, columns)] += np.outer(
                candidate_weights[candidate_postings], query_weights[query_postings]
            )
        else:
            # When many queries contain the term, a zero-padded dense update is faster than indexing individual cells.
            dense_weights = np.zeros(len(tile.ids), score_dtype)
            dense_weights[columns] = query_weights[query_postings]
            scores[rows] += np.outer(
                candidate_weights[candidate_postings], dense_weights
            )
    if score_dtype == object:
        scores = scores.clip(-_LONG_MAX, _LONG_MAX)
    return scores.T.astype(np.int64, order="C")


def _select_top_k_candidates(
    scores: np.ndarray, candidate_ids: np.ndarray, query_ids: np.ndarray, k: int
) -> np.ndarray:
    """Select each query's top `k` plus ties by partial sort. Return stacked query indices, candidate IDs and scores."""
    is_eligible = query_ids[:, None] != candidate_ids
    scores[~is_eligible] = -_LONG_MAX - 1
    kth = max(len(candidate_ids) - k, 0)
    query_indices, candidate_indices = np.nonzero(
        is_eligible & (scores >= np.partition(scores, kth, axis=1)[:, kth, None])
    )
    return np.stack(
        [
            query_indices,
            candidate_ids[candidate_indices],
            scores[query_indices, candidate_indices],
        ]
    )


def _first(hits: np.ndarray, k: int) -> np.ndarray:
    query_indices, candidate_ids, scores = hits
    sorted_hits = hits[:, np.lexsort((candidate_ids, -scores, query_indices))]
    return sorted_hits[
        :,
        np.arange(len(query_indices)) - np.searchsorted(sorted_hits[0], sorted_hits[0])
        < k,
    ]
