"""Operations on typed ratings and on the ratings matrix, which has one rating per user-product pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import explode_sides, is_finite, all_not_null
from tastemill.schemas import PAIR_COLUMNS


def valid_ratings(interactions: DataFrame) -> DataFrame:
    """Return the rows with non-null ids and a finite rating. The rating scale is not validated."""
    return interactions.filter(all_not_null(*PAIR_COLUMNS) & is_finite("rating"))


def ratings_matrix(interactions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the mean ``rating`` and any extra aggregates per rated pair. Duplicate rows count toward the mean."""
    return (
        valid_ratings(interactions)
        .groupBy(PAIR_COLUMNS)
        .agg(F.avg("rating").alias("rating"), *extra_aggs)
    )


def get_rated_pairs(interactions: DataFrame) -> DataFrame:
    return valid_ratings(interactions).select(PAIR_COLUMNS).distinct()


def count_pairs_per_id(pairs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``n_pairs`` and any extra aggregates per ``side`` and ``id`` from a table of distinct pairs."""
    return (
        pairs.select("*", explode_sides())
        .groupBy("side", "id")
        .agg(F.count("*").alias("n_pairs"), *extra_aggs)
    )


def activity(interactions: DataFrame) -> DataFrame:
    """Count each user's ratings and distinct products, and each product's ratings and distinct users."""
    pairs = valid_ratings(interactions).groupBy(PAIR_COLUMNS).count()
    counts = count_pairs_per_id(pairs, F.sum("count").alias("n_rows"))
    return counts.select("side", "id", "n_rows", F.col("n_pairs").alias("n_partners"))


def get_max_history_size(interactions: DataFrame) -> DataFrame:
    """Return one row with the maximum number of distinct products rated by any user, or 0 if there are no ratings."""
    history_sizes = get_rated_pairs(interactions).groupBy("user_id").count()
    return history_sizes.agg(F.coalesce(F.max("count"), F.lit(0)).alias("max_history"))
