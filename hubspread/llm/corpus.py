"""Read corpus tables and locate tokenizer files."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from hubspread.sources.tables import Source


def read_corpus(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read all columns of a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return (
        source[table]
        if isinstance(source, Mapping)
        else spark.read.parquet(f"{os.fspath(source)}/{table}.parquet")
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return Path(tokenizer_dir) / name


def is_held_out(num_folds: int, key: str = "doc_id") -> Column:
    """Return whether a row is in the holdout fold, one of `num_folds`. Rows with a null key are never held out."""
    return (crc32(col(key).cast("string").cast("binary")) % num_folds).eqNullSafe(1)
