"""Loading, querying and validating the serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs import publishing
from tastemill.operators import documents, serving, serving_quality
from tastemill.operators.recommend import explode_with_rank
from tastemill.plans.inputs import load_rated_pairs, init_serving_table
from tastemill.sources.scratch import new_scoped_scratch_path
from tastemill.sources.tables import read_table, table_path


def load_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the serving table with the pending export and return its documents."""
    table = init_serving_table(
        spark, data_dir, new_scoped_scratch_path(spark, "serving")
    )
    publishing.load_export(
        spark,
        table_path(data_dir, "export_lines"),
        table.path,
        new_scoped_scratch_path(spark, "rejected"),
    )
    return table.read().select(documents.PUBLIC_COLUMNS)


def upsert_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending export into the serving table and return each user's recommendations and merge action."""
    table = init_serving_table(
        spark, data_dir, new_scoped_scratch_path(spark, "serving")
    )
    export_path = table_path(data_dir, "export_lines")
    return publishing.merge_export(
        spark, export_path, table.path, new_scoped_scratch_path(spark, "rejected")
    )


def serving_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's served recommendations with those in the pending export."""
    valid_docs = documents.valid_documents(
        documents.parse_export(read_table(spark, data_dir, "export_lines"))
    )
    return serving_quality.compute_refresh_diff(
        _read_stored_documents(spark, data_dir), documents.latest_per_user(valid_docs)
    )


def conform_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid stored documents in the public schema, and quarantine the rest with a reason."""
    return publishing.conform(
        _read_stored_documents(spark, data_dir),
        new_scoped_scratch_path(spark, "rejected"),
    )


def lookup_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged lookup request."""
    requests = read_table(spark, data_dir, "lookups").select("request_id", "user_id")
    return serving.lookup_requests(_read_stored_documents(spark, data_dir), requests)


def lookup_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily hit rate of lookups against the serving table."""
    return serving.compute_daily_hit_rate(
        _read_stored_documents(spark, data_dir), read_table(spark, data_dir, "lookups")
    )


def list_recommendations(
    spark: SparkSession, data_dir: str, limit: int | None = 100
) -> DataFrame:
    """Return the first ``limit`` valid documents, ordered by user id."""
    return serving.list_documents(
        _read_stored_documents(spark, data_dir), limit
    ).withColumn("doc_no", F.col("doc_no").cast("int"))


def serving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stored documents and the mean score of the first ten."""
    return serving.compute_table_stats(_read_stored_documents(spark, data_dir))


def list_served_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users in the serving table, with the size and generation date of their served list."""
    return serving.get_served_users(_read_stored_documents(spark, data_dir))


def flatten_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored lists into one row per recommendation."""
    return explode_with_rank(_read_stored_documents(spark, data_dir)).select(
        "store_id", "rank", "user_id", "product_id", "score"
    )


def recommendations_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each served product, count the users it is recommended to and list the top ten by score."""
    return serving.aggregate_recommendations_by_product(
        _read_stored_documents(spark, data_dir)
    )


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored candidate that its user has not rated, with its highest score."""
    return serving.exclude_rated_pairs(
        serving.get_scored_candidates(_read_stored_documents(spark, data_dir)),
        load_rated_pairs(spark, data_dir),
    )


def top_n_per_user(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return each user's ``top_n`` stored candidates by score, ignoring stored order and including rated products."""
    return serving.get_top_candidates_per_user(
        serving.get_scored_candidates(_read_stored_documents(spark, data_dir)), top_n
    )


def rerank_stored_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each user's top five from the stored candidates, excluding rated products, without retraining."""
    return serving.rerank(
        _read_stored_documents(spark, data_dir), load_rated_pairs(spark, data_dir)
    )


def audit_stored_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which export constraints each stored document violates."""
    return serving_quality.audit_documents(
        _read_stored_documents(spark, data_dir),
        read_table(spark, data_dir, "interactions"),
    )


def score_stats_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score statistics for each rank over the whole serving table."""
    return serving_quality.summarize_scores_by_rank(
        _read_stored_documents(spark, data_dir)
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage of the model's catalog and the Gini coefficient of product exposure."""
    return serving_quality.coverage(
        _read_stored_documents(spark, data_dir),
        read_table(spark, data_dir, "item_factors"),
    )


def served_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@5, recall@5 and NDCG@5 of the served lists against each user's subsequent ratings."""
    return serving_quality.compute_ranking_metrics(
        _read_stored_documents(spark, data_dir),
        read_table(spark, data_dir, "interactions"),
    )


def _read_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_docs")
