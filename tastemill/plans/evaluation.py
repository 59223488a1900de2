"""Queries that evaluate the saved model against the current ratings."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import evaluation
from tastemill.operators.frames import cast_to_float, literal_rows
from tastemill.plans.inputs import load_ratings_matrix, load_rated_pairs
from tastemill.sources.tables import read_saved_model, read_table


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction for every rated pair that the model can score."""
    predictions = read_saved_model(spark, data_dir).predict(
        load_ratings_matrix(spark, data_dir)
    )
    return cast_to_float(predictions, "rating", "prediction")


def evaluate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's RMSE with the total and scored pair counts."""
    metrics = evaluation.evaluate(
        read_saved_model(spark, data_dir), load_ratings_matrix(spark, data_dir)
    )
    return literal_rows(
        spark, [metrics], "n_pairs bigint, n_scored bigint, rmse double"
    )


def rmse_by_history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE for users bucketed by the size of their rating history."""
    return evaluation.error_by_history_size(
        read_saved_model(spark, data_dir), load_ratings_matrix(spark, data_dir)
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated pairs by whether their user and product are present in the model."""
    return evaluation.cold_start_counts(
        read_saved_model(spark, data_dir), load_rated_pairs(spark, data_dir)
    )


def next_product_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-5 hit rate on each user's last rated product, for the model and a popularity baseline."""
    return evaluation.next_product_hits(
        read_saved_model(spark, data_dir), read_table(spark, data_dir, "interactions")
    )
