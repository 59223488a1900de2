"""Cleaning raw reviews into triples of ``user_id``, ``product_id`` and ``rating``.

Raw ids are strings compared verbatim: case, whitespace and leading zeros matter, and the empty string is a valid id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import hash_uniform, has_text, all_not_null
from tastemill.functions.parsing import parse_json_object, parse_number
from tastemill.operators.frames import with_column_computed_once, union_batches
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import first_rows
from tastemill.schemas import RATING_COLUMNS
from tastemill.sources.scratch import materialize
from tastemill.validation import require_positive

MIN_REVIEWS = 5
ARCHIVE_COLUMNS = ["reviewer_id", "asin", "overall"]

# Read every field as a string and cast it later, so a type mismatch in one field does not affect the others.
_RATING_SCHEMA = "reviewerID string, asin string, overall string"
_DETAIL_SCHEMA = f"{_RATING_SCHEMA}, verified string, vote string"


def is_complete() -> Column:
    """Check that both ids are non-null and the rating is neither null nor NaN. The rating scale is not validated."""
    return all_not_null(*RATING_COLUMNS) & ~F.isnan("rating")


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line, adding a ``status`` and the triple columns.

    The status is 'ok' or 'incomplete' for a single well-formed JSON object, and 'malformed' otherwise. The raw text
    accounts for most of a row's size, so it is set to null for 'ok' lines.
    """
    review = F.col("review")
    parsed = with_column_computed_once(
        lines.filter(has_text("line")),
        "review",
        parse_json_object("line", _RATING_SCHEMA),
    ).withColumns(
        {
            "user_id": review.reviewerID,
            "product_id": review.asin,
            "rating": parse_number(review.overall, "double"),
        }
    )
    status = (
        F.when(review.isNull(), "malformed")
        .when(is_complete(), "ok")
        .otherwise("incomplete")
    )
    with_status = parsed.select(*lines.columns, status.alias("status"), *RATING_COLUMNS)
    return with_status.withColumn(
        "line", F.when(F.col("status") != "ok", F.col("line"))
    )


def limit_lines(lines: DataFrame, limit: int | None = 1_000_000) -> DataFrame:
    """Return the first ``limit`` non-blank lines in delivery order with their ``row_no``. 0 or None means no limit."""
    return first_rows(
        lines.filter(has_text("line")), ["line_id"], limit, "row_no"
    ).select("row_no", *lines.columns)


def union_deliveries(archive: DataFrame, lines: DataFrame) -> DataFrame:
    """Union the archive with all delivered JSON objects, tagging each row with its source ``batch``."""
    review = F.col("review")
    delivered = with_column_computed_once(
        lines, "review", parse_json_object("line", _DETAIL_SCHEMA)
    ).filter(review.isNotNull())
    return union_batches(
        [
            archive.select(
                F.lit("archive").alias("batch"),
                "reviewer_id",
                "asin",
                F.nanvl("overall", F.lit(None)).alias("overall"),
                "verified",
                F.to_date("received_at").alias("received_on"),
            ),
            delivered.select(
                F.col("file_name").alias("batch"),
                review.reviewerID.alias("reviewer_id"),
                review.asin.alias("asin"),
                parse_number(review.overall, "double").alias("overall"),
                review.verified.try_cast("boolean").alias("verified"),
                review.vote.alias("vote"),
            ),
        ]
    ).select("batch", *ARCHIVE_COLUMNS, "verified", "vote", "received_on")


def to_triples(reviews: DataFrame) -> DataFrame:
    """Convert each archive row or non-blank JSON line to a triple, which may be incomplete."""
    if "line" in reviews.columns:
        return parse_review_lines(reviews).select(RATING_COLUMNS)
    return reviews.select(ARCHIVE_COLUMNS).toDF(*RATING_COLUMNS)


def rename_to_archive_columns(triples: DataFrame) -> DataFrame:
    return triples.select(RATING_COLUMNS).toDF(*ARCHIVE_COLUMNS)


def count_duplicates(triples: DataFrame) -> DataFrame:
    return triples.groupBy(RATING_COLUMNS).agg(F.count("*").alias("copies"))


def get_complete_triples(reviews: DataFrame) -> DataFrame:
    return to_triples(reviews).filter(is_complete())


def get_distinct_triples(reviews: DataFrame) -> DataFrame:
    """Return the deduplicated complete triples. A pair with two different ratings keeps both rows."""
    return get_complete_triples(reviews).distinct()


def filter_by_min_count(
    triples: DataFrame, id_column: str, min_count: int = MIN_REVIEWS
) -> DataFrame:
    """Filter the distinct triples to ids with at least ``min_count`` rows.

    ``triples`` is scanned several times, so it should be cheap to read. The result is also cheap to read.
    """
    require_positive("min_count", min_count)
    active_ids = materialize(
        triples.groupBy(id_column)
        .count()
        .filter(F.col("count") >= min_count)
        .select(id_column)
    )
    return lookup_join(
        triples, active_ids, id_column, "left_semi", rescan=True, reused=True
    ).select(triples.columns)


def filter_activity(
    triples: DataFrame, min_user: int = MIN_REVIEWS, min_product: int = MIN_REVIEWS
) -> DataFrame:
    """Filter to active users, then filter the remaining rows to active products.

    Each filter runs once, so a user may end up below the threshold. Use ``graph.k_core`` to iterate to convergence.
    """
    return filter_by_min_count(
        filter_by_min_count(materialize(triples), "user_id", min_user),
        "product_id",
        min_product,
    )


def sample_users(triples: DataFrame, share: float = 0.1, seed: int = 42) -> DataFrame:
    """Return all triples for a random sample of users. For a given seed, a larger sample contains every smaller one."""
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    return triples.filter(hash_uniform(seed, "user_id") < share)
