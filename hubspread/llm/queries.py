"""Queries that run each corpus operator on its full input table and return a compact result per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    size,
    transform,
    when,
)

from hubspread.llm import byte_bpe
from hubspread.llm.batches import to_utf8_bytes
from hubspread.llm.collocations import find_collocations, top_collocations
from hubspread.llm.corpus import is_held_out, read_corpus, tokenizer_file
from hubspread.llm.decontamination import find_contamination
from hubspread.llm.html_extraction import extract_main_text
from hubspread.llm.language_model import fit_language_model, score_texts
from hubspread.llm.lexical_search import search
from hubspread.llm.license_texts import BASE_PHRASES
from hubspread.llm.licenses import find_licenses, distinct_labels
from hubspread.llm.quality import THRESHOLD, fit_quality_model, score_quality
from hubspread.llm.sharding import assign_shards
from hubspread.llm.simhash import find_near_duplicate_groups
from hubspread.llm.token_counts import Tokenizer, count_tokens
from hubspread.llm.top_k import quantise_vector, top_k
from hubspread.llm.url_filter import ALLOW, BLOCK, ListedRule, classify_urls, mine_rules
from hubspread.sources.tables import Source
from hubspread.sources.workspace import materialize, new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
COUNTING_TOKENIZER = "word_bpe_49k.json"
QUALITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
LISTED_RULES = (
    ListedRule("net", "/", BLOCK),
    ListedRule("example.net", "/en/", ALLOW),
    ListedRule("example.com", "/de/", BLOCK),
    ListedRule("org", "/fr/", ALLOW),
)


def document_shards(
    spark: SparkSession, source: Source, num_shards: int = 8
) -> DataFrame:
    """Assign documents to shards of equal row count along a space-filling curve over language, source and size."""
    metadata_df = read_corpus(spark, source, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(
        materialize(metadata_df, "document-sizes"),
        ["lang", "source", "size"],
        num_shards,
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded bytes."""
    tokens = byte_bpe.read_ranks(tokenizer_file(RANK_FILE, tokenizer_dir))
    return byte_bpe.round_trip(read_corpus(spark, source, "documents"), tokens).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(_join_with_spaces(col("token_ids")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(
    spark: SparkSession,
    source: Source,
    rules: Sequence[ListedRule] = LISTED_RULES,
    labelled_df: DataFrame | None = None,
) -> DataFrame:
    """Allow or block each page using the explicit `rules`, falling back to rules mined from `labelled_df`.

    `labelled_df` has `url` and `verdict` columns. It defaults to the pages matched by the explicit rules, so the
    mined rules generalise them to similar URLs.
    """
    pages = read_corpus(spark, source, "pages")
    labelled_df = (
        classify_urls(pages, rules).filter(isnotnull("rule"))
        if labelled_df is None
        else labelled_df
    )
    verdicts = classify_urls(pages, rules, mine_rules(labelled_df)).withColumn(
        "mined_rule", array_join("mined_rule", " ")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def document_token_counts(
    spark: SparkSession,
    source: Source,
    limit: int = 2048,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over `limit` tokens. Uses a fresh cache by default."""
    tokenizer = Tokenizer.load(
        tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir), ignores_spacing=True
    )
    docs = read_corpus(spark, source, "documents")
    counts = count_tokens(
        docs, tokenizer, cache_dir or new_scratch_path(spark, "token-counts")
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def embedding_top_k(
    spark: SparkSession, source: Source, k: int = 20, every: int = 20, scale: int = 64
) -> DataFrame:
    """For each vector whose ID is divisible by `every`, find the top `k` other vectors by quantised inner product."""
    vectors = read_corpus(spark, source, "embeddings").select(
        "vec_id", quantise_vector("embedding", scale).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % every == 0), vectors, k)


def simhash_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest document ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, source, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of the labels from training."""
    docs = read_corpus(spark, source, "documents")
    model = fit_quality_model(
        docs, read_corpus(spark, source, "labels").filter(~is_held_out(QUALITY_FOLDS))
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained with a fifth of the corpus held out."""
    docs = read_corpus(spark, source, "documents").withColumn(
        "held_out", is_held_out(LANGUAGE_MODEL_FOLDS)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = extract_main_text(read_corpus(spark, source, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of words per document that overlap benchmark passages, and a digest of the matched item IDs."""
    overlap_df = find_contamination(
        read_corpus(spark, source, "documents"), read_corpus(spark, source, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the positions and labels of each document's base phrase matches, and all its license notice labels.

    `score` is the highest template containment among the notices, or 0 if there are none.
    """
    notices = col("notices")
    base_notices = F.filter(
        notices, lambda notice: notice["template"] < len(BASE_PHRASES)
    )
    return find_licenses(read_corpus(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["start"]).alias("first_word"),
        array_max(base_notices["start"]).alias("last_word"),
        array_join(distinct_labels(base_notices), ",").alias("base_labels"),
        array_join(distinct_labels(notices), ",").alias("labels"),
        coalesce(array_max(notices["containment"]), lit(0.0)).alias("score"),
    )


def language_collocations(
    spark: SparkSession, source: Source, limit: int = 2000
) -> DataFrame:
    """Return the top `limit` collocations of two to four words for each language."""
    top_df = top_collocations(
        find_collocations(read_corpus(spark, source, "documents")), limit
    )
    return top_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def benchmark_search(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Retrieve the top `k` documents for each benchmark item by lexical search, for example to find paraphrases."""
    matches_df = search(
        read_corpus(spark, source, "benchmark"),
        read_corpus(spark, source, "documents"),
        k,
    )
    return matches_df.withColumnRenamed("query_id", "item_id")


def _join_with_spaces(numbers: Column, chunk_size: int = 1 << 16) -> Column:
    """Join a numeric array with spaces. Long arrays are joined in chunks because each element allocates an object."""

    def join_values(values: Column) -> Column:
        return array_join(values.cast("array<string>"), " ")

    starts = sequence(lit(1), size(numbers), lit(chunk_size))
    joined_chunks = join_values(
        transform(
            starts, lambda start: join_values(F.slice(numbers, start, chunk_size))
        )
    )
    return when(size(numbers) > chunk_size, joined_chunks).otherwise(
        join_values(numbers)
    )
