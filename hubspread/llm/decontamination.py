"""Detect and remove benchmark contamination in training text.

Each task splits its documents into shards and builds a word-level FM-index per shard. Benchmark windows (word
n-grams) are looked up in the index, and overlapping matches are merged into spans. The corpus is read once and
never shuffled.

The benchmark is tokenized and hashed once, then read in blocks from the shared folder, so it need not fit in memory.
A bigram filter prunes windows that cannot occur in a shard, so those cost only one lookup per word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    octet_length,
    substring,
    when,
    zip_with,
)

from hubspread.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    extend_hash,
    offsets_to_segment_ids,
    concat_ranges,
    split_by_size,
    split_words,
    iter_text_chunks,
    to_utf8_bytes,
)
from hubspread.llm.columns import (
    restore_input_columns,
    stash_input_columns,
    with_struct_fields,
)
from hubspread.llm.fm_index import FMIndex
from hubspread.llm.shared_files import SideTable
from hubspread.llm.words import ASCII_NON_ALPHANUMERIC

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20

# Index symbols: an out-of-vocabulary marker, a document separator, then the shard's vocabulary.
_ABSENT, _DOCUMENT_END, _FIRST_WORD = 0, 1, 2
_ITEM_BYTES_PER_BLOCK = 2 << 20
_NUMERIC_FIELDS = ("codes", "bounds", "pair_slots")
_ITEM_BLOCK_SCHEMA = "ids array<string>, vocabulary binary, " + ", ".join(
    f"{name} binary" for name in _NUMERIC_FIELDS
)
_BIGRAM_HASH_BITS = 22
_RESULT_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "spans": "array<struct<start: bigint, end: bigint>>",
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased. A window is
    `window_words` consecutive words of a benchmark item, or the whole item if it is shorter. The new columns are:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a matching window;
    - `item_ids`: the ids of items with a matching window, as distinct sorted strings;
    - `spans`: runs of matched words, as half-open UTF-8 byte ranges of the text.

    Null and empty texts have no words in either input. Items with the same id count as one, and items with a null
    id still match but are omitted from `item_ids`. All rows are kept, including duplicates, and existing columns with
    the same names are replaced. Empty input gives empty output, and an empty benchmark matches nothing. A document
    larger than `shard_bytes` gets its own shard and needs about 15 times its size in memory.
    """
    items_df = benchmark.select(
        col(item_id).cast("string").alias("id"), to_utf8_bytes(item_text).alias("text")
    )
    item_table = SideTable.store(
        items_df.mapInArrow(_encode_item_blocks, _ITEM_BLOCK_SCHEMA), "benchmark"
    )

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items())
    )
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, shard_bytes):
            yield _search_shard(
                split_words(texts, ASCII_NON_ALPHANUMERIC), item_table, window_words
            )

    return with_struct_fields(
        docs, search_shards(to_utf8_bytes(text)), list(_RESULT_FIELDS)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, leaving all columns unchanged.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and empty input gives empty output.
    """
    annotated_df = find_contamination(
        stash_input_columns(docs, text=col(text)), benchmark, window_words=window_words
    )
    return restore_input_columns(annotated_df.filter(col("n_hit") == 0))


def remove_spans(text: str = "text", spans: str = "spans") -> Column:
    """Return the text with the spans from `find_contamination` removed. Null text stays null."""
    text_bytes = col(text).cast("binary")
    starts = array_prepend(col(spans)["end"], 0)
    ends = array_append(col(spans)["start"], octet_length(text))
    clean_segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(text_bytes, start + 1, end - start).cast("string"),
    )
    return when(text_bytes.isNotNull(), array_join(clean_segments, ""))


def _encode_item_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize and dictionary-encode benchmark items, yielding one row per block of items."""
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 1, _ITEM_BYTES_PER_BLOCK
        ):
            words = split_words(
                batch["text"][row_slice].to_pylist(), ASCII_NON_ALPHANUMERIC
            )
            numeric_fields = zip(
                _NUMERIC_FIELDS, (words.codes, words.bounds, _hash_bigrams(words))
            )
            ids = pa.ListArray.from_arrays(
                [0, row_slice.stop - row_slice.start], batch["id"][row_slice]
            )
            block = {
                "ids": ids,
                "vocabulary": [b" ".join(words.vocabulary.to_pylist())],
            }
            yield pa.record_batch(
                block
                | {
                    name: [values.astype(np.int32).tobytes()]
                    for name, values in numeric_fields
                }
            )


def _hash_bigrams(words: TokenizedTexts) -> np.ndarray:
    """Hash each pair of adjacent words. Collisions only cause extra searches, never false matches."""
    hashes = words.vocabulary_hashes()
    left_hashes, right_hashes = (
        values >> np.uint64(64 - _BIGRAM_HASH_BITS)
        for values in (hashes, extend_hash(np.uint64(0), hashes))
    )
    return (
        left_hashes.astype(np.int32)[words.codes[:-1]]
        ^ right_hashes.astype(np.int32)[words.codes[1:]]
    )


def _search_shard(
    words: TokenizedTexts, item_table: SideTable, window_words: int
) -> pa.StructArray:
    """Index one shard, search it for every benchmark item, and return the results for each document."""
    n_words = np.diff(words.bounds)
    index = FMIndex(
        np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END)
    )
    position_to_doc = offsets_to_segment_ids(lengths_to_offsets(n_words + 1))
    match_ends = np.zeros(len(position_to_doc), np.int64)
    item_ids_by_doc = [set() for _ in n_words]
    bigram_filter = np.zeros(1 << _BIGRAM_HASH_BITS, bool)
    bigram_filter[_hash_bigrams(words)] = True
    for block in item_table.blocks(1):
        codes, item_offsets, bigram_hashes = (
            np.frombuffer(block[name][0].as_buffer(), np.int32)
            for name in _NUMERIC_FIELDS
        )
        window_to_item, starts, lengths = _find_candidate_windows(
            item_offsets, bigram_filter[bigram_hashes], window_words
        )
        if not len(starts):
            continue
        unique_codes, inverse_indices = np.unique(
            codes[concat_ranges(starts, lengths)], return_inverse=True
        )
        query_words = (
            pc.split_pattern(block["vocabulary"], b" ")
            .flatten()
            .take(unique_codes)
            .cast(words.vocabulary.type)
        )
        symbols = (
            pc.add(pc.index_in(query_words, words.vocabulary), _FIRST_WORD)
            .fill_null(_ABSENT)
            .to_numpy()[inverse_indices]
        )
        first_rows, counts = index.search(
            symbols, lengths_to_offsets(lengths)[:-1], lengths
        )

        # Deduplicate identical windows so that each phrase is located only once.
        has_match = counts > 0
        matches = np.stack([first_rows, counts, lengths])[:, has_match]
        (first_rows, counts, lengths), window_to_phrase = np.unique(
            matches, axis=1, return_inverse=True
        )
        positions = index.locate(concat_ranges(first_rows, counts))
        match_to_phrase = offsets_to_segment_ids(lengths_to_offsets(counts))
        np.maximum.at(match_ends, positions, positions + lengths[match_to_phrase])

        phrase_docs = _distinct(
            phrase=match_to_phrase, document=position_to_doc[positions]
        )
        item_ids = block["ids"][0].values.take(window_to_item[has_match])
        phrase_items = _distinct(phrase=window_to_phrase, item=item_ids).drop_null()
        pairs = phrase_docs.join(
            phrase_items, "phrase", join_type="inner", use_threads=False
        )
        for pair in _distinct(
            document=pairs["document"], item=pairs["item"]
        ).to_pylist():
            item_ids_by_doc[pair["document"]].add(pair["item"])

    hit_mask = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    n_hit = np.bincount(position_to_doc[hit_mask], minlength=len(n_words))
    item_ids = pa.array([sorted(ids) for ids in item_ids_by_doc], pa.list_(pa.string()))
    return pa.StructArray.from_arrays(
        [n_words, n_hit, item_ids, _spans(hit_mask, position_to_doc, words)],
        list(_RESULT_FIELDS),
    )


def _find_candidate_windows(
    item_offsets: np.ndarray, has_bigram: np.ndarray, window_words: int
) -> tuple[np.ndarray, ...]:
    """Return the item index, start offset and length of each window whose bigrams all pass the filter."""
    is_boundary = np.concatenate([[True], ~has_bigram, [True]])[: item_offsets[-1] + 1]
    is_boundary[item_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    long_runs = np.flatnonzero(np.diff(boundaries) >= window_words)
    starts = concat_ranges(
        boundaries[long_runs],
        boundaries[long_runs + 1] - boundaries[long_runs] - window_words + 1,
    )

    n_words = np.diff(item_offsets)
    short_items = np.flatnonzero((0 < n_words) & (n_words < window_words))
    short_candidates = short_items[
        boundaries[np.searchsorted(boundaries, item_offsets[short_items]) + 1]
        == item_offsets[short_items + 1]
    ]
    starts = np.concatenate([starts, item_offsets[short_candidates]])
    item_indices = np.searchsorted(item_offsets, starts, "right") - 1
    return item_indices, starts, np.minimum(n_words[item_indices], window_words)


def _spans(
    hit_mask: np.ndarray, position_to_doc: np.ndarray, words: TokenizedTexts
) -> pa.ListArray:
    """Convert runs of matched positions to byte ranges per document. Runs never cross a document separator."""
    run_starts, run_stops = (
        np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
    )
    doc_indices = position_to_doc[run_starts]
    starts = words.extents[run_starts - doc_indices, 0] - words.text_starts[doc_indices]
    ends = (
        words.extents[run_stops - 1 - doc_indices, 1] - words.text_starts[doc_indices]
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(words.bounds)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )


def _distinct(**columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
