"""Quality reports for the serving table: document audits, refresh diffs, score stats, coverage and ranking metrics."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.columns import is_finite, array_or_empty, total
from tastemill.operators.documents import (
    first_per_user,
    recommended_product_ids,
    served_pairs,
)
from tastemill.operators.joins import HotKeys
from tastemill.operators.ratings import valid_ratings
from tastemill.operators.recommend import explode_with_rank
from tastemill.schemas import PAIR_COLUMNS
from tastemill.validation import require_positive


def audit_documents(
    stored_docs: DataFrame, interactions: DataFrame, top_n: int = 5
) -> DataFrame:
    """Report each document's violations of the export rules.

    Each user should have one document with at most ``top_n`` distinct, unrated products in descending score order.
    A product counts as already rated unless all of its ratings are dated on or after a non-null ``generated_at``.
    """
    scores = F.filter(
        array_or_empty("recommendations.score"), lambda score: is_finite(score)
    )
    document_checks = stored_docs.select(
        "store_id",
        "user_id",
        (F.size(array_or_empty("recommendations")) > top_n).alias("too_long"),
        (
            recommended_product_ids() != F.array_distinct(recommended_product_ids())
        ).alias("repeated_product"),
        (scores != F.sort_array(scores, asc=False)).alias("out_of_order"),
    )
    duplicate_users = (
        stored_docs.groupBy("user_id")
        .agg((F.count("*") > 1).alias("repeated_user"))
        .filter("repeated_user")
    )
    first_rated = (
        valid_ratings(interactions)
        .groupBy(PAIR_COLUMNS)
        .agg(
            F.when(
                F.count("rated_at") == F.count("*"), F.to_date(F.min("rated_at"))
            ).alias("rated_on")
        )
    )
    entries = stored_docs.select(
        "store_id",
        "user_id",
        "generated_at",
        F.explode(F.array_distinct(recommended_product_ids())).alias("product_id"),
    )
    already_rated = (
        HotKeys.of(entries, PAIR_COLUMNS)
        .join(entries, first_rated)
        .filter(F.coalesce(F.col("rated_on") < F.col("generated_at"), F.lit(True)))
        .groupBy("store_id")
        .agg(F.count("*").cast("int").alias("n_already_rated"))
    )
    return (
        HotKeys.of(stored_docs, "user_id")
        .join(document_checks, duplicate_users, "left")
        .join(already_rated, "store_id", "left")
        .fillna({"repeated_user": False, "n_already_rated": 0})
        .select(
            "store_id",
            "repeated_user",
            "too_long",
            "repeated_product",
            "out_of_order",
            "n_already_rated",
        )
    )


def compute_refresh_diff(stored_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Diff each user's served products against ``new_docs`` (one document per user), ignoring scores."""
    served = first_per_user(stored_docs, recommended_product_ids().alias("old"))
    joined = served.join(
        new_docs.select("user_id", recommended_product_ids().alias("new")),
        "user_id",
        "full",
    )
    old_ids = array_or_empty("old")
    new_ids = array_or_empty("new")
    n_added = F.size(F.array_except(new_ids, old_ids))
    n_dropped = F.size(F.array_except(old_ids, new_ids))
    status = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(old_ids == new_ids, "same")
        .when(n_added + n_dropped == 0, "reordered")
        .otherwise("changed")
    )
    return joined.select(
        "user_id",
        status.alias("status"),
        F.size(F.array_intersect(old_ids, new_ids)).alias("n_kept"),
        n_added.alias("n_added"),
        n_dropped.alias("n_dropped"),
    )


def summarize_scores_by_rank(stored_docs: DataFrame) -> DataFrame:
    """Return the entry count and summary statistics of the finite scores at each rank."""
    finite_score = F.when(is_finite("score"), F.col("score"))
    return (
        explode_with_rank(stored_docs.select("recommendations"))
        .groupBy("rank")
        .agg(
            F.count("*").alias("n_entries"),
            F.count(finite_score).alias("n_scores"),
            F.avg(finite_score).alias("mean_score"),
            F.min(finite_score).alias("min_score"),
            F.max(finite_score).alias("max_score"),
        )
    )


def coverage(stored_docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row with ``catalog`` coverage (ids served to any user) and the Gini index of product exposure.

    The Gini index requires sorting products by exposure. Grouping equal exposures means only a histogram is sorted,
    which has at most sqrt(2 * number of served entries) rows.
    """
    exposures = (
        served_pairs(stored_docs)
        .groupBy("product_id")
        .agg(F.count("*").alias("exposure"))
    )
    catalog_products = catalog.select(
        F.col("id").alias("product_id"), F.lit(True).alias("known")
    )
    histogram = (
        exposures.join(catalog_products, "product_id", "full")
        .groupBy(F.coalesce("exposure", F.lit(0)).alias("exposure"))
        .agg(
            F.count("known").alias("n"),
            F.count_if(F.col("known").isNull()).alias("unknown"),
        )
        .withColumn("last_place", F.sum("n").over(Window.orderBy("exposure")))
    )
    n = F.col("n")
    bin_exposure = F.col("n") * F.col("exposure").cast("double")
    n_covered = total(F.when(F.col("exposure") > 0, n))
    # The mean rank of the products in a histogram bin is (2 * last_place - n + 1) / 2.
    gini = (
        F.try_divide(
            F.sum(bin_exposure * (2 * F.col("last_place") - n)),
            F.sum(bin_exposure) * F.sum(n),
        )
        - 1
    )
    return histogram.agg(
        total(n).alias("n_catalog"),
        n_covered.alias("n_covered"),
        total("unknown").alias("n_unknown"),
        F.try_divide(n_covered, F.sum(n)).alias("coverage"),
        gini.alias("gini"),
    )


def compute_ranking_metrics(
    stored_docs: DataFrame, interactions: DataFrame, k: int = 5
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` per user. Products rated after the generation date are relevant."""
    require_positive("k", k)
    discounts = [1 / math.log2(position + 1) for position in range(1, k + 1)]
    served = first_per_user(
        stored_docs,
        F.slice(array_or_empty("recommendations.product_id"), 1, k).alias("head"),
        "generated_at",
    )
    last_rated = (
        valid_ratings(interactions)
        .groupBy(PAIR_COLUMNS)
        .agg(F.to_date(F.max("rated_at")).alias("rated_on"))
    )
    user_stats = (
        HotKeys.of(interactions, "user_id")
        .join(last_rated, served)
        .filter("rated_on > generated_at")
        .select(
            "user_id",
            (F.array_position("head", F.col("product_id")).cast("int") - 1).alias(
                "place"
            ),
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_relevant"),
            F.count_if(F.col("place") >= 0).cast("int").alias("n_hits"),
            total(F.get(F.lit(discounts), "place")).alias("gain"),
        )
    )
    ideal_dcg = F.element_at(
        F.lit(list(accumulate(discounts))), F.least("n_relevant", F.lit(k)).cast("int")
    )
    return user_stats.select(
        "user_id",
        "n_relevant",
        "n_hits",
        (F.col("n_hits") / k).alias(f"precision_at_{k}"),
        (F.col("n_hits") / F.col("n_relevant")).alias(f"recall_at_{k}"),
        (F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )
