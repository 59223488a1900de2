"""Exact statistics on the reviews and on the effect of each cleaning stage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import explode_sides, total
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import first_rows
from tastemill.operators.reviews import MIN_REVIEWS, count_duplicates, is_complete
from tastemill.sources.scratch import materialize
from tastemill.validation import require_positive

STAGES = ["loaded", "complete", "distinct", "active_users", "active_products"]


def summarize(triples: DataFrame) -> DataFrame:
    """Return one row with the user, product and interaction counts and the mean, minimum and maximum rating."""
    return summarize_ids(compute_id_stats(triples))


def compute_id_stats(triples: DataFrame) -> DataFrame:
    """Compute the row count ``n`` and the sum, minimum and maximum of the ratings per ``side`` and ``id``."""
    return (
        triples.select(explode_sides(), "rating")
        .groupBy("side", "id")
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("stars"),
            F.min("rating").alias("low"),
            F.max("rating").alias("high"),
        )
    )


def summarize_ids(id_stats: DataFrame) -> DataFrame:
    """Aggregate the output of ``compute_id_stats`` into the summary row that ``summarize`` returns."""
    return id_stats.agg(
        F.count_if(_is_user()).alias("n_users"),
        F.count_if(~_is_user()).alias("n_products"),
        _user_total("n").alias("n_interactions"),
        F.try_divide(_user_total("stars"), _user_total("n")).alias("mean_rating"),
        F.min("low").alias("min_rating"),
        F.max("high").alias("max_rating"),
    )


def rating_counts(triples: DataFrame) -> DataFrame:
    return triples.groupBy("rating").agg(F.count("*").alias("n_ratings"))


def most_rated(triples: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most-rated products with their ``rank`` and ``n_ratings``, breaking ties by id."""
    return rank_products(
        triples.groupBy("product_id").agg(F.count("*").alias("n_ratings")), top_n
    )


def rank_products(counts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by ``n_ratings`` with their ``rank``, breaking ties by ``product_id``."""
    require_positive("top_n", top_n)
    ranked = first_rows(
        counts.withColumn("order", -F.col("n_ratings")),
        ["order", "product_id"],
        top_n,
        "rank",
    )
    return ranked.select(F.col("rank").cast("int"), *counts.columns)


def cleaning_funnel(
    raw_triples: DataFrame, min_user: int = MIN_REVIEWS, min_product: int = MIN_REVIEWS
) -> DataFrame:
    """Count the rows, users and products that remain after each stage of cleaning the raw triples.

    Each distinct triple is tagged with the stages it passes, so a single aggregation covers all stages.
    """
    triples = materialize(count_duplicates(raw_triples))
    triples = _with_threshold_level(triples, "user_id", [min_user], [is_complete()])
    is_active_user = is_complete() & (F.col("user_id_level") > 0)
    triples = _with_threshold_level(
        triples, "product_id", [min_product], [is_active_user]
    )
    stage_counts = [
        F.sum("copies"),
        total(F.when(is_complete(), F.col("copies"))),
        F.count_if(is_complete()),
        F.count_if(is_active_user),
        F.count_if(is_active_user & (F.col("product_id_level") > 0)),
    ]
    labels = [
        [F.lit(stage_no).alias("stage_no"), F.lit(stage).alias("stage")]
        for stage_no, stage in enumerate(STAGES, 1)
    ]
    stats = [F.struct(*label, *_sizes(f"n{i}")) for i, label in enumerate(labels)]
    return (
        _aggregate_per_id(triples, stage_counts)
        .agg(F.array(*stats).alias("stages"))
        .select(F.inline("stages"))
    )


def threshold_sweep(
    triples: DataFrame, thresholds: Sequence[int] = (1, 2, 3, 5, 10, 20)
) -> DataFrame:
    """Count what remains of the distinct triples after both activity filters, for all thresholds in a single run.

    A triple that passes a threshold also passes every lower one, so it is enough to track the highest threshold that
    each user and product passes.
    """
    thresholds = sorted(set(thresholds))
    require_positive("threshold", thresholds[0])
    user_level = F.col("user_id_level")
    triples = _with_threshold_level(
        materialize(triples), "user_id", thresholds, [F.lit(True)] * len(thresholds)
    )
    triples = _with_threshold_level(
        triples, "product_id", thresholds, [user_level >= t for t in thresholds]
    )
    retained_counts = [
        F.count_if(F.least(user_level, F.col("product_id_level")) >= t)
        for t in thresholds
    ]
    stats = [
        F.struct(
            F.lit(t).alias("min_count"),
            *_sizes(f"n{i}"),
            F.count_if(_is_user() & F.col(f"n{i}").between(1, t - 1)).alias(
                "n_users_below"
            ),
        )
        for i, t in enumerate(thresholds)
    ]
    return (
        _aggregate_per_id(triples, retained_counts)
        .agg(F.array(*stats).alias("sweep"))
        .select(F.inline("sweep"))
    )


def _with_threshold_level(
    triples: DataFrame,
    id_column: str,
    thresholds: Sequence[int],
    conditions: Sequence[Column],
) -> DataFrame:
    """Add ``<id_column>_level``: the highest threshold met by the id's count of rows matching its condition, or 0."""
    level_column = f"{id_column}_level"
    passed = [
        F.when(F.count_if(condition) >= t, t)
        for t, condition in zip(thresholds, conditions, strict=True)
    ]
    levels = (
        triples.groupBy(id_column)
        .agg(F.greatest(F.lit(0), *passed).alias(level_column))
        .filter(F.col(level_column) > 0)
    )
    return lookup_join(
        triples, materialize(levels), id_column, "left", rescan=True, reused=True
    ).fillna(0, level_column)


def _aggregate_per_id(triples: DataFrame, counts: Sequence[Column]) -> DataFrame:
    aggs = (count.alias(f"n{i}") for i, count in enumerate(counts))
    return triples.select("*", explode_sides()).groupBy("side", "id").agg(*aggs)


def _sizes(count_column: str) -> list[Column]:
    is_present = F.col("id").isNotNull() & (F.col(count_column) > 0)
    return [
        _user_total(count_column).alias("n_rows"),
        F.count_if(_is_user() & is_present).alias("n_users"),
        F.count_if(~_is_user() & is_present).alias("n_products"),
    ]


def _is_user() -> Column:
    return F.col("side") == "user"


def _user_total(column: str) -> Column:
    return total(F.when(_is_user(), F.col(column)))
