"""Queries that transform raw reviews into clean, encoded ratings."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs import cleaning as job
from tastemill.operators import dictionaries, graph, reviews
from tastemill.plans.inputs import load_active_triples, load_archive_triples
from tastemill.schemas import ENCODED_RATINGS_SCHEMA, RATING_COLUMNS
from tastemill.sources.csv_export import read_csv
from tastemill.sources.scratch import materialize, new_scoped_scratch_path
from tastemill.sources.tables import read_table, table_path


def clean_reviews(
    spark: SparkSession, data_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Run the cleaning job on the incoming JSON lines and return the encoded ratings from its CSV output."""
    outputs = job.run_cleaning(
        spark,
        table_path(data_dir, "review_lines"),
        keep_at or new_scoped_scratch_path(spark, "clean"),
    )
    return read_csv(spark, outputs.ratings, ENCODED_RATINGS_SCHEMA)


def scan_reviews_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status, user, product and rating of each incoming line. Malformed lines are also quarantined."""
    parsed = job.scan_reviews(
        read_table(spark, data_dir, "review_lines"),
        new_scoped_scratch_path(spark, "malformed"),
    )
    return parsed.select("line_id", "status", *RATING_COLUMNS)


def limit_ingest(
    spark: SparkSession, data_dir: str, limit: int | None = 1_000_000
) -> DataFrame:
    """Return the first ``limit`` raw lines in arrival order, for a bounded run or a preview."""
    return reviews.limit_lines(read_table(spark, data_dir, "review_lines"), limit)


def union_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive with the incoming batches, matching columns by name."""
    return reviews.union_deliveries(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "review_lines"),
    )


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive's complete (user, product, rating) triples and count the occurrences of each."""
    return reviews.count_duplicates(
        reviews.get_complete_triples(read_table(spark, data_dir, "reviews"))
    )


def filter_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the triples of users with at least five ratings, without filtering products."""
    return reviews.rename_to_archive_columns(
        reviews.filter_by_min_count(
            materialize(load_archive_triples(spark, data_dir)), "user_id"
        )
    )


def filter_active_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the triples to active users and then to active products, as the cleaning job does."""
    return reviews.rename_to_archive_columns(load_active_triples(spark, data_dir))


def k_core_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core: the largest set of triples in which every user and product has at least five ratings."""
    return reviews.rename_to_archive_columns(
        graph.k_core(load_archive_triples(spark, data_dir))
    )


def sample_reviewers(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return the full rating histories of a deterministic sample of users (10% by default), for trial runs."""
    return reviews.rename_to_archive_columns(
        reviews.sample_users(load_archive_triples(spark, data_dir), share, seed)
    )


def build_id_dictionaries(
    spark: SparkSession, data_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Build and save dictionaries that map the cleaned archive's users and products to dense integer ids."""
    return job.save_dictionaries(
        load_active_triples(spark, data_dir),
        keep_at or new_scoped_scratch_path(spark, "dictionaries"),
    )


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned archive with its raw ids encoded as dense integers."""
    triples = load_active_triples(spark, data_dir)
    return dictionaries.encode(triples, dictionaries.build_dictionaries(triples))


def extend_id_dictionaries(
    spark: SparkSession, data_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Add new ids from the incoming batches to the saved dictionaries, leaving existing ids unchanged.

    The dictionaries are initialized from the archive if they do not exist.
    """
    path = keep_at or new_scoped_scratch_path(spark, "dictionaries")
    if not job.dictionary_table(spark, path).exists():
        job.save_dictionaries(
            reviews.get_complete_triples(read_table(spark, data_dir, "reviews")), path
        )
    return job.extend_dictionaries(
        reviews.get_complete_triples(read_table(spark, data_dir, "review_lines")), path
    )


def merge_review_deliveries(
    spark: SparkSession, data_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Merge the incoming batches into the saved table and return each pair's mean rating and merge action.

    The table is initialized from the archive if it does not exist.
    """
    table = job.triples_table(
        spark, keep_at or new_scoped_scratch_path(spark, "ratings")
    )
    if not table.exists():
        table.replace(load_archive_triples(spark, data_dir))
    merged = job.merge_reviews(read_table(spark, data_dir, "review_lines"), table.path)
    return merged.withColumnsRenamed({"user_id": "reviewer_id", "product_id": "asin"})
