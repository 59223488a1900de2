"""Profiling queries for the reviews and ratings."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs.cleaning import CleaningOutputs
from tastemill.operators import graph, profiling, ratings, reviews, sketches
from tastemill.plans.inputs import load_active_triples, load_archive_triples
from tastemill.sources.scratch import new_scoped_scratch_path
from tastemill.sources.tables import read_table
from tastemill.sources.text_report import read_summary_report, write_summary_report


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user, product and interaction counts and rating statistics for the cleaned archive."""
    return profiling.summarize(load_active_triples(spark, data_dir))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text report for the cleaned archive and read its metrics back from the file."""
    outputs = CleaningOutputs(new_scoped_scratch_path(spark, "report"))
    write_summary_report(
        spark,
        dataset_summary(spark, data_dir).first(),
        outputs.ratings,
        outputs.summary,
    )
    return read_summary_report(spark, outputs.summary)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned reviews by rating value."""
    return profiling.rating_counts(load_active_triples(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated products in the cleaned archive."""
    return profiling.most_rated(load_active_triples(spark, data_dir)).withColumnRenamed(
        "product_id", "asin"
    )


def review_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, users and products remaining after each cleaning stage."""
    return profiling.cleaning_funnel(
        reviews.to_triples(read_table(spark, data_dir, "reviews"))
    )


def activity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, users and products that pass the activity filters at thresholds from 1 to 20."""
    return profiling.threshold_sweep(load_archive_triples(spark, data_dir))


def review_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-product graph. Model scores across components are meaningless."""
    return graph.connected_components(
        reviews.get_complete_triples(read_table(spark, data_dir, "reviews"))
    )


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and distinct products per user, and ratings and distinct users per product."""
    return ratings.activity(read_table(spark, data_dir, "interactions"))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and product counts, by month and overall."""
    return sketches.estimate_monthly_reach(read_table(spark, data_dir, "reviews"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of products per user and users per product, for choosing activity thresholds."""
    return sketches.estimate_activity_quantiles(
        ratings.get_rated_pairs(read_table(spark, data_dir, "interactions"))
    )


def approx_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with at least 0.5% of all raw reviews, with estimated counts."""
    return sketches.find_frequent_products(read_table(spark, data_dir, "reviews"))
