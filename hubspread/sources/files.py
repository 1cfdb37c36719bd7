"""Helpers for control files and file metadata on any file system that Spark can access."""

import re
from itertools import islice
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow.fs
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_WILDCARD = re.compile(r"[\\*?\[\]{}]")


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def resolve(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a path with a scheme. Use instead of `locate` in Python workers."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe="/:@=")
    )


def escaped(path: str) -> str:
    """Escape glob characters in `path`, since Spark readers treat every path as a glob pattern."""
    return _WILDCARD.sub(r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def input_files(df: DataFrame, limit: int | None = None) -> list[str]:
    """Return the sorted input file paths of `df`, or an arbitrary subset of at most `limit` paths."""
    return sorted(map(unquote, islice(df._jdf.inputFiles(), limit)))


def input_file_count(df: DataFrame) -> int:
    """Count the input files of `df`, including empty files."""
    return len(df._jdf.inputFiles())


def input_file_names(df: DataFrame) -> DataFrame:
    """Return one row per input file of `df`, including empty files, with `name` in `input_file_name` format."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    names = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        names, getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("name")


def get_file_signature(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Return a file's path, size and modification time, used to detect changes without opening it."""
    fs, hadoop_path = locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return path, status.getLen(), status.getModificationTime()


def read_tail(spark: SparkSession, path: str, count: int) -> bytes:
    """Return the last `count` bytes of a file, or the whole file if it is shorter."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - count, 0))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small text file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")
