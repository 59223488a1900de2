"""Read raw text files into a DataFrame of ``line_id``, ``file_name`` and ``line``.

Parsing starts from raw lines instead of Spark's JSON and CSV readers so that malformed lines can be quarantined with
their text and position. A Parquet table of these lines is accepted wherever text files are.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.operators.joins import broadcast_if_small
from tastemill.schemas import LINES_SCHEMA, REVIEWS_SCHEMA
from tastemill.sources import filesystem
from tastemill.sources.scratch import materialize


def is_parquet(spark: SparkSession, path: str) -> bool:
    return path.rstrip("/").endswith(".parquet") or filesystem.exists(
        spark, f"{path}/*.parquet"
    )


def read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read the lines of a file, directory or glob, numbered from 1 across all files in name order.

    If given, ``separator`` replaces the newline as the line delimiter.
    """
    filesystem.require_input(spark, path)
    if is_parquet(spark, path):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    # Materialize first, because monotonically_increasing_id depends on how this particular scan is partitioned.
    raw_lines = materialize(
        spark.read.text(path, lineSep=separator).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("counter"),
            F.col("value").alias("line"),
        )
    )
    # The unpartitioned window is safe: it has one row per input split, which Spark already lists on the driver.
    splits = raw_lines.groupBy("file_name", "split").agg(
        F.max("counter").alias("last"), F.count("*").alias("size")
    )
    cumulative_lines = F.sum("size").over(Window.orderBy("file_name", "split"))
    offsets = materialize(
        splits.select(
            "file_name", "split", (cumulative_lines - F.col("last")).alias("shift")
        )
    )
    with_offsets = raw_lines.join(broadcast_if_small(offsets), ["file_name", "split"])
    return with_offsets.select(
        (F.col("counter") + F.col("shift")).alias("line_id"), "file_name", "line"
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but skips the numbering pass: ``line_id`` only identifies each file's first line."""
    filesystem.require_input(spark, path)
    if is_parquet(spark, path):
        return spark.read.schema(LINES_SCHEMA).parquet(path)
    line_id = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    return (
        spark.read.text(path)
        .select(line_id, "_metadata.file_path", "value")
        .toDF("line_id", "file_name", "line")
    )


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read raw reviews in no particular order, as Parquet archive rows or one ``line`` per JSON Lines record."""
    filesystem.require_input(spark, path)
    if not is_parquet(spark, path):
        return spark.read.text(path).toDF("line")
    return spark.read.schema(
        LINES_SCHEMA if "line" in spark.read.parquet(path).columns else REVIEWS_SCHEMA
    ).parquet(path)
