"""Scratch space on shared storage that all executors can access and that survives executor loss."""

import logging
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hubspread.sources import files

logger = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}/hubspread-{context.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/{purpose}-{uuid4().hex}"
    logger.info("Using %s for %s", scratch_dir, purpose)
    return scratch_dir


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write `frame` to the checkpoint directory and read it back, truncating its lineage.

    The files are not deleted, because a lazily evaluated result may still depend on them.
    """
    spark = frame.sparkSession
    scratch_dir = new_scratch_path(spark, purpose)
    frame.write.parquet(scratch_dir)
    return spark.read.schema(frame.schema).parquet(scratch_dir)


@contextmanager
def staged(
    frame: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like `materialize`, but as a context manager that deletes the scratch directory on exit."""
    spark = frame.sparkSession
    scratch_dir = new_scratch_path(spark, purpose)
    # The write fails if the directory exists, so the cleanup below can only delete files that it created.
    frame.write.partitionBy(*partition_by).parquet(scratch_dir)
    try:
        yield spark.read.schema(frame.schema).parquet(scratch_dir)
    finally:
        file_system, path = files.locate(spark, scratch_dir)
        file_system.delete(path, True)
