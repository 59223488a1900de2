"""Loaders for shared query inputs derived from the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs.publishing import serving_table
from tastemill.operators.ratings import get_rated_pairs, ratings_matrix
from tastemill.operators.reviews import get_distinct_triples, filter_activity
from tastemill.sources.stored_table import KeyedTable
from tastemill.sources.tables import read_table


def load_archive_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_triples(read_table(spark, data_dir, "reviews"))


def load_active_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_activity(load_archive_triples(spark, data_dir))


def load_ratings_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_matrix(read_table(spark, data_dir, "interactions"))


def load_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_rated_pairs(read_table(spark, data_dir, "interactions"))


def init_serving_table(spark: SparkSession, data_dir: str, path: str) -> KeyedTable:
    """Return the serving table at ``path``, seeding it from ``stored_docs`` if missing. Never modifies ``data_dir``."""
    table = serving_table(spark, path)
    if not table.exists():
        table.append(read_table(spark, data_dir, "stored_docs"))
    return table
