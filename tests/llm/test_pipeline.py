from pathlib import Path

import pytest

import corpus_pipeline
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, prose, with_conflicting_columns

QUESTION = prose(500, 15)


def make_corpus(spark, rows, labels=()):
    docs = make_df(spark, "doc_id long, text string", rows)
    return {
        "documents": with_conflicting_columns(
            docs, ["score", "fingerprint", "component_id", "n_hit", "token_ids"]
        ),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(spark, "item_id long, text string", [(1, QUESTION)]),
    }


def test_each_stage_drops_expected_rows_and_preserves_schema(spark):
    clean = [(doc_id, prose(doc_id, 400)) for doc_id in range(20)]
    # Synthetic texts, deliberately corrupted to fail the quality filter.
    low_quality = [
        (doc_id, prose(doc_id).replace(" ", "### ")) for doc_id in range(20, 40)
    ]
    duplicates = [
        (40, clean[0][1]),
        (41, clean[1][1] + " ba"),
        clean[2],
        (None, clean[3][1]),
    ]
    contaminated = [(50, f"{prose(50, 200)} {QUESTION} {prose(51, 200)}")]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(5, 35)]
    source = make_corpus(spark, clean + low_quality + duplicates + contaminated, labels)
    docs = source["documents"]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES,
        [clean + duplicates + contaminated, clean + contaminated, clean],
    ):
        docs = stage(spark, docs, source)
        assert docs.dtypes == source["documents"].dtypes
        assert collect_sorted_rows(docs, "doc_id", "text") == collect_sorted_rows(
            make_df(spark, "doc_id long, text string", expected)
        )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_run_encodes_remaining_documents(spark, texts):
    result = corpus_pipeline.run(spark, make_corpus(spark, enumerate(texts)))
    # The first three texts contain no words, so they are treated as duplicates.
    expected = [(doc_id, True) for doc_id in range(len(texts)) if doc_id not in (1, 2)]
    assert collect_sorted_rows(result, "doc_id", "round_trip") == expected
    remaining_checkpoints = {
        path.name.partition("-")[0]
        for path in Path(spark.conf.get("spark.checkpoint.dir")).iterdir()
    }
    assert [
        name for name, _ in corpus_pipeline.STAGES if name in remaining_checkpoints
    ] == ["byte_bpe_encoding"]
