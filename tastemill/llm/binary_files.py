"""Helpers for writing and listing raw binary files on shared storage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_records(
    df: DataFrame,
    record_col: Column | str,
    path: str,
    terminator: bytes,
    per_file: int = 0,
) -> None:
    """Write a binary column to a new directory as raw bytes, with ``terminator`` after each value.

    Spark's text writer copies bytes without validation, so the output can use its commit protocol on any file system.
    """
    writer = df.select(F.coalesce(record_col, F.lit(b"")).cast("string")).write.option(
        "maxRecordsPerFile", per_file
    )
    writer.option("encoding", "ISO-8859-1").text(
        path, compression="none", lineSep=terminator.decode("latin-1")
    )


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` and ``length`` of every non-empty file under a glob pattern, without reading contents."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(pattern)
        .select("path", "length")
    )
