"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

When 64 bits are split into `max_distance // 2 + 1` segments, any two fingerprints within Hamming distance
`max_distance` have a segment that differs in at most one bit. Replacing each bit of a segment in turn with a wildcard
produces signatures that match such segments in an equi-join, so there are no false negatives.

Three optimisations keep large duplicate groups cheap. Identical fingerprints are deduplicated into one node.
Fingerprints that share a segment are salted into blocks of bounded size, which spreads a skewed signature across
many tasks. Each task emits only a spanning forest of the edges it finds, rather than every pair.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from hubspread.llm.batches import (
    WHITE_SPACE,
    split_by_size,
    iter_text_chunks,
    to_utf8_bytes,
)
from hubspread.llm.columns import restore_input_columns, stash_input_columns
from hubspread.llm.words import chunk_at_word_boundaries
from hubspread.operators.components import connected_components
from hubspread.operators.joins import broadcast_if_few_rows
from hubspread.sources.workspace import materialize, staged

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 1024

_SEED = 42
# A chunk has at most half as many shingles as bytes, so its per-bit counts fit in 16 bits.
_CHUNK_BYTES = 120_000
_MAX_PAIRS_IN_JOIN = 256
_PAIRS_PER_CHUNK = 1 << 20


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in more than half
    of the shingles' XXH64 hashes, counting duplicates, so ties give 0. Text with fewer than `shingle_words` words is
    a single shingle. Null text or text with no words has fingerprint 0. Very long text is processed in chunks,
    using additional memory roughly equal to its size.
    """

    @arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            simhash_bits = [
                _compute_simhash_bits(text, shingle_words) for text in texts
            ]
            yield pa.array(np.packbits(simhash_bits).view(np.int64))

    return fingerprints(to_utf8_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id` (the minimum key in its connected component).

    Texts with no words share fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with
    null keys are matched too, but `component_id` is null only if every key in the component is null. Only the `key`
    and `text` columns are read. Empty input produces empty output.
    """
    fingerprints_df = docs.select(
        col(key).alias("key"), fingerprint(text, shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        materialize(fingerprints_df, "fingerprints"), max_distance
    ).withColumnRenamed("key", key)


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest key, nulls last.

    All columns are preserved. Rows with equal or null keys are distinguished by a hash of their text. Empty input
    produces empty output. If the keys to drop are few enough to broadcast, text is shuffled only for duplicate rows.
    """
    row_key = struct(
        isnull(key).alias("unnamed"),
        col(key).alias("name"),
        xxhash64(text).alias("content"),
    )
    stashed_df = stash_input_columns(docs, key=row_key, text=col(text))
    groups_df = find_near_duplicate_groups(
        stashed_df, "key", "text", shingle_words, max_distance
    )
    key_counts_df = groups_df.groupBy(
        "key", (col("key") == col("component_id")).alias("first")
    ).count()
    duplicate_keys_df = materialize(
        key_counts_df.filter("NOT first OR count > 1").drop("count"), "duplicates"
    )

    def filter_by_keys(keys_df: DataFrame, how: str) -> DataFrame:
        return stashed_df.drop("text").join(
            broadcast_if_few_rows(keys_df.select("key")), "key", how
        )

    unique_df = filter_by_keys(duplicate_keys_df, "left_anti")
    tied_keys_df = duplicate_keys_df.filter("first")
    return restore_input_columns(
        unique_df
        if tied_keys_df.isEmpty()
        else unique_df.union(
            filter_by_keys(tied_keys_df, "left_semi").dropDuplicates(["key"])
        )
    )


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add `component_id` to a DataFrame of `key` and `fingerprint`. The input is scanned more than once."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    nodes_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key").alias("first_key")
    )
    with staged(
        _blocks(nodes_df, max_distance, block_size), "fingerprint-blocks"
    ) as blocks_df:
        roots_df = connected_components(
            _build_edges(blocks_df, max_distance), "left", "right"
        )
    nodes_df = nodes_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes_df = nodes_df.withColumn("root", coalesce("root", "fingerprint"))
    component_ids_df = nodes_df.groupBy("root").agg(
        F.min("first_key").alias("component_id")
    )
    # Materialize the aggregate before joining so adaptive query execution can split a skewed component.
    labelled_df = nodes_df.join(materialize(component_ids_df, "group-names"), "root")
    return fingerprints_df.join(labelled_df, "fingerprint").select(
        "key", "fingerprint", "component_id"
    )


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(hashes)
    return 2 * bit_counts > shingle_count


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles in chunks, carrying trailing words over to cover shingles that span a boundary."""
    words, too_short = [], True
    for chunk in (
        chunk_at_word_boundaries(text, WHITE_SPACE, _CHUNK_BYTES)
        if len(text) > _CHUNK_BYTES
        else [text]
    ):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        too_short &= len(words) < shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if too_short and words:
        yield [b" ".join(words)]


def _blocks(nodes_df: DataFrame, max_distance: int, block_size: int) -> DataFrame:
    """Group fingerprints with the same `value` in bits `low` to `high` into blocks of roughly `block_size`."""
    num_segments = max_distance // 2 + 1
    segments = []
    for start, end in pairwise(
        64 * index // num_segments for index in range(num_segments + 1)
    ):
        value = shiftrightunsigned(shiftleft("fingerprint", 64 - end), 64 - end + start)
        segments.append(
            struct(
                lit(start).alias("low"),
                lit(end - 1).alias("high"),
                value.alias("value"),
            )
        )
    segment_keys = ["low", "high", "value"]
    segments_df = nodes_df.select("fingerprint", inline(array(*segments)))
    skewed_df = (
        segments_df.groupBy(segment_keys)
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    salt = pmod(xxhash64("fingerprint"), coalesce("blocks", lit(1))).alias("block")
    salted_df = segments_df.join(
        materialize(skewed_df, "crowded-segments"), segment_keys, "left"
    )
    return salted_df.groupBy(*segment_keys, salt).agg(
        collect_list("fingerprint").alias("members")
    )


def _build_edges(blocks_df: DataFrame, max_distance: int) -> DataFrame:
    """Return enough edges to preserve the connected components of the near-duplicate graph.

    The value of a variant's masked bit determines its join side, so segments match only on the bit where they differ.
    Identical segments would otherwise match on every variant; instead they match once, on an extra unmasked variant.
    """

    def build_variants(side: str, masked_bit: int) -> DataFrame:
        is_unmasked = col("wildcard") < 0
        mask = when(is_unmasked, 0).otherwise(expr("shiftleft(1L, wildcard)"))
        exploded_df = blocks_df.withColumn(
            "wildcard", explode(sequence(lit(-1), col("high") - col("low")))
        )
        return exploded_df.filter(
            col("value").bitwiseAND(mask) == mask * masked_bit
        ).select(
            (col("low") * 128 + col("wildcard")).alias("place"),
            col("value").bitwiseOR(mask).alias("signature"),
            col("members").alias(side),
        )

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.columns
            for chunk in split_by_size(
                left.value_lengths().to_numpy() * right.value_lengths().to_numpy(),
                _PAIRS_PER_CHUNK,
            ):
                edges = np.hstack(
                    [
                        _find_close_pairs(*pair, max_distance)
                        for pair in zip(left[chunk], right[chunk])
                    ]
                )
                yield pa.record_batch(_spanning_forest(edges), names=["left", "right"])

    def has_near_duplicate(member: Column) -> Column:
        return exists(
            "right",
            lambda other: bit_count(member.bitwiseXOR(other)).between(1, max_distance),
        )

    # Filter out false positives in the join for small blocks. Large blocks are much faster to verify in NumPy.
    joined_df = build_variants("left", 0).join(
        build_variants("right", 1).hint("merge"), ["place", "signature"]
    )
    candidates_df = joined_df.filter(
        (size("left") * size("right") > _MAX_PAIRS_IN_JOIN)
        | exists("left", has_near_duplicate)
    )
    return (
        candidates_df.select("left", "right")
        .hint("rebalance", "left")
        .mapInArrow(build_spanning_forests, "left long, right long")
    )


def _find_close_pairs(
    left: pa.ListScalar, right: pa.ListScalar, max_distance: int
) -> np.ndarray:
    left_values = left.values.to_numpy()
    right_values = right.values.to_numpy()
    rows, columns = np.nonzero(
        np.bitwise_count((left_values[:, None] ^ right_values).view(np.uint64))
        <= max_distance
    )
    return np.stack([left_values[rows], right_values[columns]])


def _spanning_forest(edges: np.ndarray) -> list[np.ndarray]:
    """Reduce `edges` to one edge from each non-root node to the minimum node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[parents]
    return [nodes[is_non_root], nodes[parents][is_non_root]]
