"""Queries on the serving table, which may contain unvalidated documents and multiple documents per user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import is_finite, array_or_empty, all_not_null
from tastemill.operators.documents import (
    PUBLIC_COLUMNS,
    rejection_reason,
    first_per_user,
    served_lists,
)
from tastemill.operators.frames import combine_summaries
from tastemill.operators.joins import HotKeys
from tastemill.operators.ordering import (
    first_rows,
    collect_in_rank_order,
    top_per_group,
)
from tastemill.operators.recommend import fill_missing_users
from tastemill.schemas import PAIR_COLUMNS

COLLECTION_NAME = "recommendations"


def lookup_user(stored_docs: DataFrame, user_id: int) -> DataFrame:
    """Return one user's response: a row with ``status`` 'ok' or 'invalid', or no row if the user is unknown."""
    return _build_responses(stored_docs.filter(F.col("user_id") == user_id))


def lookup_requests(stored_docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each distinct request with its ``status`` ('ok', 'invalid' or 'not_found') and recommendations if 'ok'."""
    responses = HotKeys.of(requests, "user_id").join(
        requests.distinct(), _build_responses(stored_docs), "left"
    )
    return responses.fillna("not_found", "status").select(
        *requests.columns, "status", "recommendations"
    )


def compute_daily_hit_rate(stored_docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the daily hit rate and count distinct requests by outcome: not found, invalid, empty or answered."""
    is_empty = F.size("recommendations") == 0
    outcome = (
        F.when(rejection_reason().isNotNull(), "invalid")
        .when(is_empty, "empty")
        .otherwise("answered")
    )
    # Pre-aggregate to avoid join skew: even the most active user has only one row per day.
    request_counts = (
        requests.select(
            "request_id", "user_id", F.to_date("requested_at").alias("request_date")
        )
        .distinct()
        .groupBy("request_date", "user_id")
        .count()
    )
    outcomes = request_counts.join(
        first_per_user(stored_docs, outcome.alias("outcome")), "user_id", "left"
    )
    outcome_counts = [
        F.sum(F.when(F.col("outcome") == name, F.col("count")).otherwise(0)).alias(
            f"n_{name}"
        )
        for name in ("not_found", "invalid", "empty", "answered")
    ]
    by_day = outcomes.fillna("not_found", "outcome").groupBy("request_date")
    daily_counts = by_day.agg(F.sum("count").alias("n_requests"), *outcome_counts)
    return daily_counts.withColumn(
        "hit_rate", F.col("n_answered") / F.col("n_requests")
    )


def list_documents(stored_docs: DataFrame, limit: int | None = 100) -> DataFrame:
    """Return the first ``limit`` valid documents in user order, numbered by ``doc_no``. 0 or None means no limit."""
    valid_docs = stored_docs.filter(rejection_reason().isNull()).select(
        "store_id", *PUBLIC_COLUMNS
    )
    return first_rows(valid_docs, ["user_id", "store_id"], limit, "doc_no").select(
        "doc_no", *PUBLIC_COLUMNS
    )


def count_documents(stored_docs: DataFrame) -> DataFrame:
    return stored_docs.agg(F.count("*").alias("total_users"))


def compute_table_stats(
    stored_docs: DataFrame, sample_size: int = 10, name: str = COLLECTION_NAME
) -> DataFrame:
    """Return the document count and the mean entry score of the first ``sample_size`` documents (nulls count as 0)."""
    sample = stored_docs.orderBy(F.asc_nulls_last("user_id"), "store_id").limit(
        sample_size
    )
    mean_score = F.coalesce(F.avg(F.coalesce("score", F.lit(0.0))), F.lit(0.0))
    score_stats = sample.select(F.inline("recommendations")).agg(
        F.bround(mean_score, 2).alias("avg_score_sample")
    )
    return combine_summaries(count_documents(stored_docs), score_stats).withColumn(
        "collection_name", F.lit(name)
    )


def get_served_users(stored_docs: DataFrame) -> DataFrame:
    return first_per_user(
        stored_docs,
        F.size(array_or_empty("recommendations")).alias("list_size"),
        "generated_at",
    )


def aggregate_recommendations_by_product(
    stored_docs: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the user count, mean score and ``top_users`` by score for each served product."""
    candidates = get_scored_candidates(served_lists(stored_docs))
    stats = candidates.groupBy("product_id").agg(
        F.count("*").alias("n_users"), F.avg("score").alias("mean_score")
    )
    top_users = top_per_group(
        candidates, ["product_id"], [F.desc("score"), "user_id"], top_n
    )
    return stats.join(
        top_users.groupBy("product_id").agg(
            collect_in_rank_order(F.col("user_id")).alias("top_users")
        ),
        "product_id",
    )


def get_scored_candidates(documents: DataFrame) -> DataFrame:
    """Return each distinct recommended user-product pair with its highest finite ``score``."""
    entries = documents.select("user_id", F.inline("recommendations")).filter(
        all_not_null(*PAIR_COLUMNS) & is_finite("score")
    )
    return entries.groupBy(PAIR_COLUMNS).agg(F.max("score").alias("score"))


def exclude_rated_pairs(candidates: DataFrame, rated_pairs: DataFrame) -> DataFrame:
    return candidates.join(rated_pairs, PAIR_COLUMNS, "left_anti")


def get_top_candidates_per_user(candidates: DataFrame, top_n: int = 5) -> DataFrame:
    return top_per_group(
        candidates, ["user_id"], [F.desc("score"), "product_id"], top_n
    )


def collect_recommendations(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("user_id").agg(
        collect_in_rank_order(F.struct("product_id", "score")).alias("recommendations")
    )


def rerank(stored_docs: DataFrame, rated_pairs: DataFrame, top_n: int = 5) -> DataFrame:
    """Build one document per stored user by reranking entries from all their documents, excluding ``rated_pairs``."""
    reranked = collect_recommendations(
        get_top_candidates_per_user(
            exclude_rated_pairs(get_scored_candidates(stored_docs), rated_pairs), top_n
        )
    )
    return fill_missing_users(
        stored_docs.select("user_id").filter(all_not_null("user_id")).distinct(),
        reranked,
    )


def _build_responses(stored_docs: DataFrame) -> DataFrame:
    """Build each user's response from their first document, with no fallback to later ones if it is invalid."""
    is_valid = rejection_reason().isNull()
    status = F.when(is_valid, "ok").otherwise("invalid").alias("status")
    responses = first_per_user(
        stored_docs,
        status,
        F.when(is_valid, F.col("recommendations")).alias("recommendations"),
    )
    return responses.drop("n_documents")
