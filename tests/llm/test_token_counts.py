from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from hubspread.llm.batches import BatchCache
from hubspread.llm.corpus import read_corpus, tokenizer_file
from hubspread.llm.queries import COUNTING_TOKENIZER, document_token_counts
from hubspread.llm.token_counts import Tokenizer, count_tokens
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def compute_reference_counts(tokenizer_name, texts):
    path = str(tokenizer_file(tokenizer_name))
    if tokenizer_name.endswith(".model"):
        return list(
            map(
                len, sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
            )
        )
    return list(
        map(
            len,
            tokenizers.Tokenizer.from_file(path).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


def count_cached_rows(cache_dir):
    return {
        path: pq.read_metadata(path).num_rows for path in cache_dir.rglob("*.parquet")
    }


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load(tokenizer_file(COUNTING_TOKENIZER), ignores_spacing=True)


@pytest.mark.parametrize(
    ("name", "ignores_spacing"),
    [
        (COUNTING_TOKENIZER, True),
        ("byte_bpe_50k.json", False),
        ("piece_bpe_32k.model", False),
    ],
)
def test_counts_match_tokenizer_library(spark, tmp_path, name, ignores_spacing):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    loaded_tokenizer = Tokenizer.load(tokenizer_file(name), ignores_spacing)
    expected = list(
        zip(
            range(len(texts)),
            [len(text.encode()) for text in texts],
            compute_reference_counts(name, texts),
        )
    )
    assert (
        collect_sorted_rows(
            count_tokens(
                documents(spark, EDGE_CASE_TEXTS), loaded_tokenizer, str(tmp_path)
            )
        )
        == expected
    )


def test_sample_document_counts_match_reference(spark, sample_tables):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_corpus(spark, sample_tables, "documents"), "doc_id", "text"
        )
    )
    counts = compute_reference_counts(COUNTING_TOKENIZER, list(texts))
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in zip(doc_ids, texts, counts)
    ]
    assert collect_sorted_rows(document_token_counts(spark, sample_tables)) == expected


def test_encodes_only_distinct_cache_misses_and_reuses_cached_counts(
    spark, tmp_path, tokenizer
):
    def get_token_counts(texts, active_tokenizer=tokenizer):
        return [
            row[2]
            for row in collect_sorted_rows(
                count_tokens(documents(spark, texts), active_tokenizer, str(tmp_path))
            )
        ]

    assert get_token_counts(["a b", " a\n\tb ", "a b"]) == [2, 2, 2]
    [path] = [path for path, n_rows in count_cached_rows(tmp_path).items() if n_rows]
    # Overwrite the cached count with a sentinel value to verify that later runs read from the cache.
    pq.write_table(
        pq.read_table(path).set_column(2, "n_tokens", pa.array([99])),
        path.with_name("altered.parquet"),
    )
    path.unlink()
    initial_row_counts = count_cached_rows(tmp_path)
    assert get_token_counts(["a  b"]) == [99]
    assert count_cached_rows(tmp_path) == initial_row_counts
    assert get_token_counts(["a b", "c", "c"]) == [99, 1, 1]
    assert sum(count_cached_rows(tmp_path).values()) == 2
    assert get_token_counts(
        ["a b"], replace(tokenizer, content=tokenizer.content + b"\n")
    ) == [2]


@pytest.mark.parametrize("copies", [0, 3])
def test_handles_duplicates_null_keys_conflicting_columns_and_empty_input(
    spark, tmp_path, tokenizer, copies
):
    docs = make_df(spark, "doc_id long, text string", [(None, "hi")] * copies)
    result = count_tokens(
        with_conflicting_columns(docs, ["n_tokens", "content", "content_digest"]),
        tokenizer,
        str(tmp_path),
    )
    assert collect_sorted_rows(result) == [(None, 2, 1)] * copies


def test_whitespace_sensitive_tokenizer_rejects_ignores_spacing():
    with pytest.raises(ValueError, match="spacing"):
        Tokenizer.load(tokenizer_file("byte_bpe_50k.json"), ignores_spacing=True)


def test_batch_cache_is_cleared_when_full():
    computed_keys = []
    cache = BatchCache(
        lambda keys: computed_keys.extend(keys) or [-key for key in keys], capacity=2
    )
    for keys in ([1, 2, 1], [2, 3], [3, 1]):
        assert list(cache.look_up([keys])[0]) == [-key for key in keys]
    assert sorted(computed_keys) == [1, 1, 2, 3, 3]
