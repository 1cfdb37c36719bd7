"""Prepare training tokens from raw documents: quality filtering, near-deduplication, decontamination, tokenization.

Each stage consumes the previous stage's output, and every stage but the last preserves the input schema. Null text
is treated as empty throughout, and an empty input produces an empty output. Text is never truncated, so during
decontamination a task needs up to fifteen times the size of its longest document in memory.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from hubspread.llm import byte_bpe
from hubspread.llm.corpus import is_held_out, read_corpus, tokenizer_file
from hubspread.llm.decontamination import drop_contaminated
from hubspread.llm.quality import drop_low_quality, fit_quality_model
from hubspread.llm.queries import QUALITY_FOLDS, RANK_FILE
from hubspread.llm.simhash import drop_near_duplicates
from hubspread.sources.tables import Source
from hubspread.sources.workspace import materialize, staged


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Fit the quality classifier on the labelled subset of `docs` and drop the documents that it rejects.

    One third of the labels is held out from training. Documents scoring exactly 0.5 are kept, so nothing is dropped
    when there are no labels. Duplicate rows are kept or dropped together.
    """
    labels = read_corpus(spark, sf_dir, "labels").filter(~is_held_out(QUALITY_FOLDS))
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest `doc_id` (nulls last) in each near-duplicate cluster.

    Exact duplicates fall into the same cluster, as do all documents with no words.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark.

    The entire document is dropped because the text around a question may contain its answer. Documents with no
    words are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Tokenize documents with byte-level BPE, returning `doc_id`, `token_ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if the tokens decode to the original text. Duplicate rows are preserved, and any extra
    input columns are ignored regardless of their names.
    """
    bpe_ranks = byte_bpe.read_ranks(tokenizer_file(RANK_FILE))
    return byte_bpe.round_trip(docs, bpe_ranks).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded").cast("string") == coalesce("text", lit(""))).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: Source) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output to shared storage.

    Each intermediate output is deleted once the next stage has written its own, so at most two exist at a time.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in filter_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    staged(stage(spark, docs, sf_dir), name)
                )
        return materialize(last_stage(spark, docs, sf_dir), last_name)
