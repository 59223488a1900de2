"""Read and write the plain-text summary report for a cleaned dataset."""

import math
import re

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tastemill.operators.frames import literal_rows
from tastemill.schemas import ENCODED_RATINGS_SCHEMA
from tastemill.sources import filesystem


def write_summary_report(
    spark: SparkSession, summary: Row, data_file: str, path: str
) -> None:
    """Write the ``profiling.summarize`` row to a single text file with locale-independent number formatting."""
    mean_rating = math.nan if summary.mean_rating is None else summary.mean_rating
    columns = (
        f"{field.name} ({field.dataType.simpleString()})"
        for field in StructType.fromDDL(ENCODED_RATINGS_SCHEMA)
    )
    lines = [
        f"users: {summary.n_users:,}",
        f"products: {summary.n_products:,}",
        f"interactions: {summary.n_interactions:,}",
        f"mean_rating: {mean_rating:.2f}",
        "",
        f"Delivered file: {data_file}",
        f"Its columns: {', '.join(columns)}",
    ]
    filesystem.write_text(spark, path, "\n".join(lines) + "\n")


def read_summary_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse the report's metrics into rows of ``line_no``, ``metric`` and ``shown`` (the formatted value)."""
    lines = enumerate(filesystem.read_text(spark, path).splitlines(), 1)
    metrics = [
        (line_no, *match.groups())
        for line_no, line in lines
        if (match := re.fullmatch(r"(\w+): (\S+)", line))
    ]
    return literal_rows(spark, metrics, "line_no int, metric string, shown string")
