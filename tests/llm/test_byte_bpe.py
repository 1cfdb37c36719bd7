import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from hubspread.llm import byte_bpe
from hubspread.llm.corpus import read_corpus, tokenizer_file
from hubspread.llm.queries import RANK_FILE, byte_bpe_round_trip
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def make_reference_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("rank_file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, rank_file):
    characters = [chr(code) for code in range(0x3100)]
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(characters + list(" \n'ast1") * 1500, k=400))
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " ".join(f"a{char}  {char}!" for char in characters),
    ]
    tokens = byte_bpe.read_ranks(tokenizer_file(rank_file))
    result = byte_bpe.decode(
        byte_bpe.encode(documents(spark, texts).coalesce(2), tokens), tokens
    )
    assert get_executed_plan(result).count("encode_texts") == 1
    encode = make_reference_encoder(tokens)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result, "doc_id", "token_ids", "decoded") == expected


def test_long_texts_covering_all_code_points_match_tiktoken_and_round_trip(spark):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{char}'s 1{char}1 " for char in characters[start::24])
        for start in range(24)
    ]
    tokens = byte_bpe.read_ranks(tokenizer_file(RANK_FILE))
    encode = make_reference_encoder(tokens)
    result = byte_bpe.round_trip(documents(spark, texts), tokens).toArrow()
    assert result.num_rows == len(texts)
    for text, ids, decoded in zip(
        result["text"].to_pylist(), result["token_ids"], result["decoded"].to_pylist()
    ):
        assert np.array_equal(ids.values, encode(text)) and decoded == text.encode()


def test_sample_document_digests_match_reference(spark, sample_tables):
    encode = make_reference_encoder(byte_bpe.read_ranks(tokenizer_file(RANK_FILE)))
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_corpus(spark, sample_tables, "documents"), "doc_id", "text"
    ):
        ids = encode(text)
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    result = byte_bpe_round_trip(spark, sample_tables)
    assert get_executed_plan(result).count(
        "there_and_back"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    assert collect_sorted_rows(result) == expected


def test_merge_ties_break_leftmost_and_in_vocabulary_pre_tokens_skip_merging(spark):
    encoded = byte_bpe.encode(
        documents(spark, ["aaa", "xyz", "xyzz"]), [*SINGLE_BYTES, b"aa", b"xyz"]
    )
    assert collect_sorted_rows(encoded, "doc_id", "token_ids") == [
        (0, [256, 97]),
        (1, [257]),
        (2, list(b"xyzz")),
    ]


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[255, 0], [], None, [97, None], [256], [-1]]
    decoded = byte_bpe.decode(
        make_df(spark, "n long, token_ids array<int>", enumerate(id_lists)).coalesce(1),
        SINGLE_BYTES,
    )
    assert [content for _, content in collect_sorted_rows(decoded, "n", "decoded")] == [
        b"\xff\0",
        b"",
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("copies", [0, 3])
def test_handles_duplicates_null_keys_column_conflicts_and_empty_input(spark, copies):
    docs = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", [(None, "hi")] * copies),
        ["token_ids", "decoded"],
    )
    two_step_result = byte_bpe.decode(byte_bpe.encode(docs, SINGLE_BYTES), SINGLE_BYTES)
    for result in (two_step_result, byte_bpe.round_trip(docs, SINGLE_BYTES)):
        assert (
            collect_sorted_rows(result, "doc_id", "row", "token_ids", "decoded")
            == [(None, "mine", [104, 105], b"hi")] * copies
        )


@pytest.mark.parametrize(
    "ranks", [range(255), [*range(255), 300]], ids=["missing byte", "gap"]
)
def test_rejects_incomplete_rank_file(tmp_path, ranks):
    lines = [
        base64.b64encode(token) + b" %d\n" % rank
        for token, rank in zip(SINGLE_BYTES, ranks)
    ]
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    with pytest.raises(ValueError):
        byte_bpe.read_ranks(tmp_path / "ranks")
