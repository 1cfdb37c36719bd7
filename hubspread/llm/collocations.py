"""Extract collocations for each language in a corpus.

Words are counted and ranked (`word_ranks`), all frequent phrases are counted exactly in tiles of ranks (`pair_tiles`),
and Spark then scores each phrase against its subphrases. Every subphrase of a frequent phrase is also frequent, so
all counts needed for scoring are already available.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from hubspread.llm.batches import to_utf8_bytes
from hubspread.llm.numbering import with_rank
from hubspread.llm.pair_tiles import BLOCK_SCHEMA, FAN_OUT, WINDOWS_PER_TASK, Tiling
from hubspread.llm.word_ranks import map_ranks, rank_words
from hubspread.operators.joins import broadcast_if_few_rows
from hubspread.sources.workspace import materialize, staged

UNKNOWN_LANGUAGE = "und"
# Maximum score, reached when the two parts of a phrase only ever occur together.
PERFECT_SCORE = 1_000_000

_OUTPUT_SCHEMA = (
    "lang string, phrase string, a long, l long, r long, n long, score long"
)


def find_collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_count: int = 30,
    max_words: int = 4,
    subsumption_percent: int = 80,
    windows_per_task: int = WINDOWS_PER_TASK,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return every `phrase` of 2 to `max_words` words that occurs at least `min_count` times in a `lang`.

    ASCII letters are lowercased. Words are delimited by spaces and tabs, and phrases never span a line break or any
    of `.,;:!?`. `a` is the phrase count, including overlaps, and `n` is the language's total word count. Each split
    of a phrase into two parts with counts `l` and `r` has a Dice coefficient of `2a / (l + r)`, in integer
    millionths. `score` is the minimum over all splits, with ties going to the leftmost split. A phrase is dropped if
    a longer phrase accounts for at least `subsumption_percent` percent of its occurrences.

    Null text is treated as empty and a null language as `und`. Duplicate rows are counted separately. No other
    columns are read, and empty input gives empty output. Very long texts are loaded in full, using about 6x their
    size in memory. `windows_per_task` and `fan_out` do not affect the result; see `Tiling`.
    """
    if min_count < 1 or max_words < 2 or windows_per_task < 2 or fan_out < 2:
        raise ValueError(
            "min_count must be at least 1, and max_words, windows_per_task and fan_out at least 2"
        )
    language = coalesce(col(lang).cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(language.alias("lang"), to_utf8_bytes(text).alias("text"))
    with ExitStack() as stack:
        words, totals = rank_words(texts, min_count, stack)
        if words.isEmpty():
            return docs.sparkSession.createDataFrame([], _OUTPUT_SCHEMA)
        tiling = Tiling.of(words, max_words, min_count, windows_per_task, fan_out)
        blocks = map_ranks(texts, words, tiling.to_blocks, BLOCK_SCHEMA, stack)
        phrases = stack.enter_context(staged(tiling.count(blocks, stack), "phrases"))
        scored = _score_candidates(
            _drop_subsumed_phrases(phrases, subsumption_percent),
            phrases,
            words,
            max_words,
        )
        scored = scored.join(broadcast_if_few_rows(totals), "lang")
        return materialize(
            scored.select("lang", "phrase", "a", "l", "r", "n", "score"), "collocations"
        )


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` collocations per language with their `rank`.

    Rows are ranked by `score` descending, `a` descending and `phrase` ascending. All languages share one distributed
    sort, so a language with most of the phrases does not cause partition skew.
    """
    with ExitStack() as stack:
        ranked = with_rank(
            collocations, ["lang", desc("score"), desc("a"), "phrase"], stack
        )
        offsets = ranked.groupBy("lang").agg((F.min("rank") - 1).alias("before"))
        ranked = ranked.join(broadcast_if_few_rows(offsets), "lang").withColumn(
            "rank", col("rank") - col("before")
        )
        return materialize(
            ranked.filter(col("rank") <= limit).drop("before"), "top-collocations"
        )


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases where a longer phrase accounts for at least the given percentage of occurrences.

    Only one-word extensions need checking, since each is at least as frequent as any longer phrase containing it.
    """
    size = F.size("ranks")
    subphrase = explode(
        array(F.slice("ranks", 1, size - 1), F.slice("ranks", 2, size - 1))
    )
    extensions = phrases.filter(size > 2).select(
        subphrase.alias("ranks"), col("uses").alias("longer_uses")
    )
    counts = phrases.unionByName(extensions, allowMissingColumns=True).groupBy("ranks")
    counts = counts.agg(
        F.max("uses").alias("a"), F.max("longer_uses").alias("longer_uses")
    )
    return counts.filter(
        isnull("longer_uses") | (100 * col("longer_uses") < percent * col("a"))
    ).drop("longer_uses")


def _score_candidates(
    candidates: DataFrame, phrases: DataFrame, words: DataFrame, max_words: int
) -> DataFrame:
    """Build each candidate's text and score, using a single join to look up its words and both sides of each split."""
    size = F.size("ranks")
    spans = [
        (start, end)
        for start in range(max_words)
        for end in range(start + 1, max_words + 1)
    ]
    span_array = array(
        *[
            struct(lit(start).alias("start"), lit(end).alias("end"))
            for start, end in spans
        ]
    )
    start, end = col("start"), col("end")
    is_required_span = (end <= size) & (
        (end - start == 1) | ((start == 0) != (end == size))
    )
    subphrases = candidates.select("*", inline(span_array)).filter(is_required_span)
    lookup = words.select(
        array("rank").alias("part"), "uses", "lang", col("word").cast("string")
    )
    lookup = lookup.unionByName(
        phrases.withColumnRenamed("ranks", "part"), allowMissingColumns=True
    )
    subphrases = subphrases.withColumn(
        "part", F.slice("ranks", start + 1, end - start)
    ).join(lookup, "part")

    def score_split(index: int) -> Column:
        left = F.max(when((start == 0) & (end == index), col("uses")))
        right = F.max(when((start == index) & (end == size), col("uses")))
        score = call_function(
            "div", col("a").cast("decimal(20, 0)") * (2 * PERFECT_SCORE), left + right
        )
        return when(
            size > index,
            struct(score.alias("score"), lit(index), left.alias("l"), right.alias("r")),
        )

    phrase_words = sort_array(
        collect_list(when(end - start == 1, struct("start", "word")))
    )["word"]
    return (
        subphrases.groupBy("ranks", "a")
        .agg(
            F.max("lang").alias("lang"),
            array_join(phrase_words, " ").alias("phrase"),
            array_min(array(*map(score_split, range(1, max_words)))).alias("cut"),
        )
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
