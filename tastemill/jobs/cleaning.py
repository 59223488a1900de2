"""Cleaning job: convert raw reviews into an encoded ratings CSV for training, plus id dictionaries and reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tastemill.concurrency import concurrently
from tastemill.functions.columns import total
from tastemill.operators import profiling, reviews
from tastemill.operators.dictionaries import (
    build_dictionaries,
    encode,
    build_new_entries,
    assign_dense_ids,
)
from tastemill.schemas import (
    DICTIONARY_SCHEMA,
    ENCODED_RATINGS_SCHEMA,
    PAIR_COLUMNS,
    RATING_COLUMNS,
    TRIPLES_SCHEMA,
)
from tastemill.sources import filesystem
from tastemill.sources.csv_export import read_csv, write_ratings_csv
from tastemill.sources.lines import read_lines, read_reviews
from tastemill.sources.scratch import drop_scratch_tables, materialize
from tastemill.sources.stored_table import AppendTable
from tastemill.sources.text_report import write_summary_report
from tastemill.validation import require_positive

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningSettings:
    """Minimum review counts per user and product, and the number of leading raw lines to read (0 reads all)."""

    min_user_reviews: int = reviews.MIN_REVIEWS
    min_product_reviews: int = reviews.MIN_REVIEWS
    max_lines: int = 0

    def __post_init__(self) -> None:
        require_positive("min_user_reviews", self.min_user_reviews)
        require_positive("min_product_reviews", self.min_product_reviews)


class CleaningOutputs:
    """Output paths that the cleaning job overwrites. Other files in the directory are left untouched."""

    def __init__(self, output_dir: str):
        self.ratings = f"{output_dir}/ratings.csv"
        self.dictionaries = f"{output_dir}/dictionaries"
        self.summary = f"{output_dir}/summary.txt"
        self.rating_distribution = f"{output_dir}/rating_distribution.csv"
        self.top_products = f"{output_dir}/top_products.csv"


def run_cleaning(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: CleaningSettings = CleaningSettings(),
) -> CleaningOutputs:
    """Clean the JSON Lines files or the Parquet archive at ``input_path``, and verify the CSV by reading it back."""
    outputs = CleaningOutputs(output_dir)
    observation = Observation()
    triple_counts = reviews.count_duplicates(
        reviews.to_triples(_read_raw_lines(spark, input_path, settings.max_lines))
    )
    loaded = materialize(
        triple_counts.observe(
            observation, total("copies"), F.count_if(reviews.is_complete())
        )
    )
    n_loaded, n_cleaned = observation.get.values()
    log.info("Rows loaded: %d", n_loaded)
    log.info("Rows after cleaning: %d", n_cleaned)

    cleaned = loaded.filter(reviews.is_complete()).drop("copies")
    filtered = reviews.filter_by_min_count(
        cleaned, "user_id", settings.min_user_reviews
    )
    filtered = materialize(
        reviews.filter_by_min_count(
            filtered, "product_id", settings.min_product_reviews
        )
    )
    drop_scratch_tables(loaded)
    # Aggregate the triples once and reuse the result for the summary, dictionaries and top ten products.
    id_stats = materialize(
        assign_dense_ids(
            profiling.compute_id_stats(filtered).withColumnRenamed("id", "raw_id")
        )
    )
    summary = profiling.summarize_ids(id_stats).first()
    log.info(
        "Rows after filtering: %d, of %d users and %d products",
        summary.n_interactions,
        *summary[:2],
    )

    concurrently(
        spark,
        lambda: _write_verified_csv(
            encode(filtered, id_stats), outputs.ratings, summary.n_interactions
        ),
        lambda: dictionary_table(spark, outputs.dictionaries).replace(id_stats),
        lambda: _write_report_table(
            profiling.rating_counts(filtered).orderBy("rating"),
            outputs.rating_distribution,
        ),
        lambda: _write_report_table(_top_ten_products(id_stats), outputs.top_products),
    )
    drop_scratch_tables(filtered, id_stats)
    write_summary_report(spark, summary, outputs.ratings, outputs.summary)
    return outputs


def scan_reviews(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse JSON lines once, quarantine malformed ones with their source file and raw text, and return all rows."""
    parsed = materialize(reviews.parse_review_lines(lines))
    malformed = parsed.filter("status = 'malformed'").select(lines.columns)
    filesystem.get_overwrite_writer(malformed, quarantine_path).parquet(quarantine_path)
    return parsed


def dictionary_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, DICTIONARY_SCHEMA)


def save_dictionaries(triples: DataFrame, path: str) -> DataFrame:
    """Rebuild the user and product id dictionaries from the triples, overwrite the stored ones and return them."""
    table = dictionary_table(triples.sparkSession, path)
    table.replace(build_dictionaries(triples))
    return table.read()


def extend_dictionaries(triples: DataFrame, path: str) -> DataFrame:
    """Append unseen ids from the triples to the stored dictionaries, and return all entries with an ``is_new`` flag.

    Users and products are appended in one atomic write, so a rerun never assigns the same id twice.
    """
    table = dictionary_table(triples.sparkSession, path)
    existing = table.read()
    return _union_with_new_flag(
        existing, table.append(build_new_entries(existing, triples))
    )


def triples_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, TRIPLES_SCHEMA)


def merge_reviews(raw_reviews: DataFrame, path: str) -> DataFrame:
    """Upsert raw reviews into the stored table of distinct triples, with the same result as a full rebuild.

    The table stores triples rather than means so that the merge is idempotent. Returns every user-product pair with
    the mean and count of its distinct ratings, and the merge ``action``: 'inserted', 'updated' or 'unchanged'.
    """
    table = triples_table(raw_reviews.sparkSession, path)
    existing = table.read()
    appended = table.append(
        reviews.get_distinct_triples(raw_reviews).join(
            existing, RATING_COLUMNS, "left_anti"
        )
    )
    merged = _union_with_new_flag(existing, appended)
    action = (
        F.when(F.every("is_new"), "inserted")
        .when(F.some("is_new"), "updated")
        .otherwise("unchanged")
    )
    return merged.groupBy(PAIR_COLUMNS).agg(
        F.avg("rating").alias("rating"),
        F.count("*").alias("n_ratings"),
        action.alias("action"),
    )


def _union_with_new_flag(existing: DataFrame, appended: DataFrame) -> DataFrame:
    return existing.withColumn("is_new", F.lit(False)).unionByName(
        appended.withColumn("is_new", F.lit(True))
    )


def _read_raw_lines(spark: SparkSession, path: str, max_lines: int) -> DataFrame:
    raw_reviews = read_reviews(spark, path)
    if not max_lines:
        return raw_reviews
    if "line" not in raw_reviews.columns:
        raise ValueError(
            "max_lines needs JSON Lines input, because an archive table has no line order"
        )
    return reviews.limit_lines(read_lines(spark, path), max_lines)


def _top_ten_products(id_stats: DataFrame) -> DataFrame:
    products = id_stats.filter("side = 'product'").selectExpr(
        "id AS product_id", "raw_id AS asin", "n AS n_ratings"
    )
    return profiling.rank_products(products, 10)


def _write_verified_csv(ratings: DataFrame, path: str, expected_rows: int) -> None:
    write_ratings_csv(ratings, path)
    # This read fails if any file's header does not match the schema.
    written = read_csv(ratings.sparkSession, path, ENCODED_RATINGS_SCHEMA)
    n_rows = written.dropna().count()
    if n_rows != expected_rows:
        raise RuntimeError(f"{path} holds {n_rows} complete rows, not {expected_rows}")
    log.info("Verified %d rows of %s in %s", n_rows, ",".join(written.columns), path)


def _write_report_table(df: DataFrame, path: str) -> None:
    filesystem.get_overwrite_writer(df, path).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
