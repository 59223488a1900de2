"""Queries for ratings CSV files, the ratings matrix and its train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs.training import load_ratings, quarantine_ratings
from tastemill.operators import rating_csv, splits
from tastemill.operators.frames import cast_to_float
from tastemill.operators.ratings import ratings_matrix, valid_ratings
from tastemill.plans.inputs import load_ratings_matrix
from tastemill.schemas import RATING_COLUMNS
from tastemill.sources import csv_export
from tastemill.sources.lines import read_lines
from tastemill.sources.scratch import new_scoped_scratch_path
from tastemill.sources.tables import read_table, table_path


def prepare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per user-product pair from the valid rows of the input CSV files."""
    return load_ratings(spark, table_path(data_dir, "rating_lines"))


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input CSV file's header names and missing required columns."""
    return rating_csv.parse_headers(read_table(spark, data_dir, "rating_lines")).drop(
        "header"
    )


def scan_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three required fields from accepted files as strings, regardless of column order."""
    fields = rating_csv.extract_text_fields(
        read_lines(spark, table_path(data_dir, "rating_lines"))
    )
    return fields.filter("accepted").select("file_name", *RATING_COLUMNS)


def cast_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fields of every data line in accepted files. Failed casts produce null."""
    typed = rating_csv.cast_and_validate_fields(
        rating_csv.extract_text_fields(read_table(spark, data_dir, "rating_lines"))
    )
    return typed.filter("accepted").select("line_id", *RATING_COLUMNS)


def quarantine_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CSV row that training would reject, with the invalid field and the reason."""
    return quarantine_ratings(
        spark,
        table_path(data_dir, "rating_lines"),
        new_scoped_scratch_path(spark, "rejected"),
    ).drop("line")


def ratings_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CSV rows after reading, validation and aggregation."""
    typed = rating_csv.cast_and_validate_fields(
        rating_csv.extract_text_fields(read_table(spark, data_dir, "rating_lines"))
    )
    return rating_csv.line_funnel(rating_csv.aggregate_pairs(typed))


def export_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid ratings as CSV, read them back without a schema and describe the inferred columns."""
    path = new_scoped_scratch_path(spark, "ratings")
    csv_export.write_ratings_csv(
        valid_ratings(read_table(spark, data_dir, "interactions")), path
    )
    return csv_export.describe_columns(csv_export.read_csv(spark, path))


def average_repeat_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings matrix, with the number of rows averaged for each pair."""
    matrix = ratings_matrix(
        read_table(spark, data_dir, "interactions"), F.count("*").alias("n_rows")
    )
    return cast_to_float(matrix, "rating")


def split_train_test(
    spark: SparkSession, data_dir: str, test_ratio: float = 0.2, seed: int = 42
) -> DataFrame:
    """Return the ratings matrix with a reproducible random ``test_ratio`` fraction flagged as the test set."""
    return cast_to_float(
        splits.random_split(
            load_ratings_matrix(spark, data_dir), test_ratio, seed
        ).ratings,
        "rating",
    )


def split_leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings matrix with each user's most recently rated product flagged as the test set."""
    return cast_to_float(
        splits.leave_last_out(read_table(spark, data_dir, "interactions")), "rating"
    )
