"""Recommendation documents: a ``user_id`` and a list of ``recommendations``, each a ``product_id`` and a ``score``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import has_text, array_or_empty, all_not_null
from tastemill.functions.parsing import parse_json_object
from tastemill.operators.frames import with_column_computed_once
from tastemill.schemas import DOCUMENT_SCHEMA

PUBLIC_COLUMNS = ["user_id", "recommendations"]


def rejection_reason() -> Column:
    """Return a document's first validation failure, or null if it can be served.

    An empty list is valid, but a single invalid entry rejects the whole document.
    """
    return (
        F.when(F.col("user_id").isNull(), "bad_user_id")
        .when(F.col("recommendations").isNull(), "bad_list")
        .when(F.exists("recommendations", lambda entry: entry.isNull()), "bad_entry")
        .when(
            F.exists("recommendations", lambda entry: entry.product_id.isNull()),
            "bad_product_id",
        )
        .when(
            F.exists("recommendations", lambda entry: entry.score.isNull()), "bad_score"
        )
    )


def recommended_product_ids() -> Column:
    """Return a document's non-null product ids in list order, including duplicates."""
    return F.array_compact(array_or_empty("recommendations.product_id"))


def parse_export(lines: DataFrame) -> DataFrame:
    """Parse each non-blank JSON line into document columns, with a rejection ``reason`` if it is invalid.

    Fields of the wrong JSON type are treated as missing, as is a ``generated_at`` that is not a valid date. Extra
    fields are dropped. The raw text is retained only for invalid lines.
    """
    document = parse_json_object("line", f"{DOCUMENT_SCHEMA}, generated_at string")
    parsed = with_column_computed_once(
        lines.filter(has_text("line")), "document", document
    )
    reason = F.when(F.col("document").isNull(), "malformed").otherwise(
        rejection_reason()
    )
    validated = (
        parsed.select("*", "document.*").withColumn("reason", reason).drop("document")
    )
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line"))
    return validated.withColumns(
        {"line": rejected_line, "generated_at": F.col("generated_at").try_cast("date")}
    )


def invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").select("line_id", "reason", "line")


def valid_documents(parsed: DataFrame) -> DataFrame:
    """Return the valid documents of a parsed export, with a ``store_id`` that preserves ``line_id`` order."""
    unsigned_id = F.col("line_id").bitwiseXOR(-(2**63))
    store_id = F.lpad(F.lower(F.hex(unsigned_id)), 16, "0")
    return parsed.filter("reason IS NULL").select(
        store_id.alias("store_id"), "line_id", *PUBLIC_COLUMNS, "generated_at"
    )


def latest_per_user(documents: DataFrame) -> DataFrame:
    return (
        documents.groupBy("user_id")
        .agg(F.max_by(F.struct("*"), "line_id").alias("newest"))
        .select("newest.*")
    )


def first_per_user(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each non-null user's ``n_documents`` and the given columns of their served (first stored) document."""
    first = F.min_by(F.struct(*columns), "store_id").alias("first")
    users = (
        documents.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.count("*").alias("n_documents"), first)
    )
    return users.select("user_id", "n_documents", "first.*")


def served_lists(documents: DataFrame, *columns: str) -> DataFrame:
    """Return each user's served recommendations (empty if null) and the given columns of that document."""
    return first_per_user(
        documents, array_or_empty("recommendations").alias("recommendations"), *columns
    ).drop("n_documents")


def served_pairs(documents: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``product_id`` pairs across all served recommendations."""
    user_products = first_per_user(
        documents, F.array_distinct(recommended_product_ids()).alias("products")
    )
    return user_products.select("user_id", F.explode("products").alias("product_id"))
