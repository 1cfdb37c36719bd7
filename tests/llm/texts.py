"""Synthetic texts and helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

_SYLLABLES = "ba ke lo mi nu ra se ti vo zu ñé öß".split()
WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in ["", *_SYLLABLES]
    for third in ("", "n", "s")
]


def prose(seed: int, length: int = 60) -> str:
    """Generate synthetic text whose word frequencies follow a Zipf distribution."""
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    return " ".join(random.Random(seed).choices(WORDS, weights, k=length))


# Synthetic edge cases: null, blank, Unicode, control characters, special tokens and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ e\u0301 \u0301x 漢字かな 🙂👍🏽",
    "nul\0inside \x1c\x1f\x7f\x85\xa0\u2003\u2028\u2581\ufeff\ufffd end",
    "It's they'll I'M 12,345.67 <|endoftext|> <|ENDOFTEXT|> <s> </s> <unk>   trailing   ",
    "a" * 3_000,
    "again " * 2_000,
    prose(0, 70_000),
]


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def extract_terms(text: str | None) -> list[str]:
    """Tokenize text into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add dummy columns with the given names and with names that operators use internally."""
    return df.withColumns(
        {name: lit("mine") for name in (*names, "row", "key", "a.b", "input:key")}
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
