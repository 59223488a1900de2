"""Approximate data profiling with known error bounds, using fixed-size mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import all_not_null, total
from tastemill.operators.ratings import count_pairs_per_id

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_MERGE_TASKS = 512


def estimate_monthly_reach(reviews: DataFrame) -> DataFrame:
    """Estimate distinct users and products per month, plus an 'all' row computed by merging the monthly sketches."""

    def build_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(F.xxhash64(column), _REGISTER_BITS)

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column)).alias(f"approx_{column}")

    monthly_sketches = (
        reviews.filter(all_not_null("reviewer_id", "asin", "review_time"))
        .groupBy(F.trunc(F.to_date("review_time"), "month").alias("month"))
        .agg(
            F.count("*").alias("n"),
            build_sketch("reviewer_id").alias("users"),
            build_sketch("asin").alias("products"),
        )
    )
    periods = monthly_sketches.withColumn(
        "period", F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    )
    default_total_row = reviews.sparkSession.sql("SELECT 'all' AS period")
    return (
        periods.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            total("n").alias("n_reviews"),
            estimate_distinct("users"),
            estimate_distinct("products"),
        )
    )


def estimate_activity_quantiles(
    pairs: DataFrame,
    quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99, 0.999),
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate quantiles of products per user and users per product, with relative rank error up to ``rank_error``."""
    stats_by_side = (
        count_pairs_per_id(pairs)
        .groupBy("side")
        .agg(
            F.percentile_approx(
                "n_pairs", list(quantiles), math.ceil(1 / rank_error)
            ).alias("activity"),
            F.count("*").alias("n_ids"),
            F.max("n_pairs").alias("max_activity"),
        )
        .withColumn("quantile", F.lit(list(quantiles)))
    )
    return stats_by_side.select(
        "side", F.inline(F.arrays_zip("quantile", "activity")), "n_ids", "max_activity"
    )


def find_frequent_products(reviews: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all products with at least ``min_share`` of the reviews, in a single pass that shuffles only sketches.

    Counts are never underestimated, and are overestimated by less than ``min_share / 10`` of the total, so products
    just below the threshold may appear as false positives.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0001 and 1, not {min_share}")
    # A sketch that tracks m products has an error of at most 3.5 / m of the total count.
    max_tracked = math.ceil(35 / min_share)
    top_k = math.ceil(2 / min_share)
    # Merge in two stages so that no single task has to merge a sketch from every input partition.
    partial_sketches = (
        reviews.select("asin", (F.spark_partition_id() % _MERGE_TASKS).alias("merger"))
        .filter(all_not_null("asin"))
        .groupBy("merger")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(asin, {max_tracked})").alias("sketch"),
        )
    )
    return (
        partial_sketches.groupBy(F.lit("all").alias("scope"))
        .agg(
            F.sum("n").alias("total_reviews"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (asin, approx_reviews)",
            "total_reviews",
        )
        .filter(F.col("approx_reviews") / F.col("total_reviews") >= min_share)
    )
