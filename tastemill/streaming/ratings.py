"""Streaming jobs for ratings. Valid rows are never dropped for arriving late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.functions.columns import all_not_null
from tastemill.operators.evaluation import squared_error
from tastemill.operators.joins import filter_by_keys
from tastemill.operators.model import FactorModel, infer_rank
from tastemill.operators.ordering import collect_in_rank_order, top_per_group
from tastemill.operators.ratings import ratings_matrix, valid_ratings
from tastemill.operators.running_solver import (
    SUMS_SCHEMA,
    added_sums,
    solve_normal_equations,
)
from tastemill.schemas import PAIR_COLUMNS, RATING_COLUMNS
from tastemill.sources import filesystem
from tastemill.sources.scratch import materialize
from tastemill.sources.stored_table import KeyedTable
from tastemill.streaming.runner import (
    StreamOptions,
    is_new_group,
    process_batches,
    with_batch_time,
    write_batches,
)
from tastemill.validation import require_positive

_PAIR_MEANS = "user_id bigint, product_id bigint, rating double"


def open_matrix_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "user_id bigint, product_id bigint, rating float, n_rows bigint, last_rated_on date"
    return KeyedTable(spark, path, schema, key=PAIR_COLUMNS)


def aggregate_pair_ratings(interactions: DataFrame) -> DataFrame:
    """Return the running mean, count and latest rating date for each user-product pair updated by a batch."""
    last_rated_on = F.to_date(F.max("rated_at")).alias("last_rated_on")
    return ratings_matrix(interactions, F.count("*").alias("n_rows"), last_rated_on)


def start_ratings_matrix_stream(
    interactions: DataFrame, matrix_table: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    return write_batches(aggregate_pair_ratings(interactions), matrix_table, options)


def open_weekly_top_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "week_start date, products array<struct<product_id:bigint,n_ratings:bigint>>"
    )
    return KeyedTable(spark, path, schema, key=["week_start"])


def start_weekly_top_stream(
    interactions: DataFrame,
    weekly_top_table: KeyedTable,
    options: StreamOptions,
    top_n: int = 10,
) -> StreamingQuery:
    """Maintain the ``top_n`` products by rating count for each week. Weeks start on Monday.

    Counts only increase, so the only candidates are the week's previous top products and those rated in this batch.
    """
    require_positive("top_n", top_n)
    counts = (
        _get_dated_ratings(interactions)
        .groupBy(F.trunc("rated_on", "week").alias("week_start"), "product_id")
        .agg(F.count("*").alias("n_ratings"))
    )

    def handle_batch(batch_df: DataFrame, tag: str) -> None:
        previous_top = weekly_top_table.read(
            before=tag, matching=batch_df.select("week_start")
        )
        combined_counts = previous_top.select("week_start", F.inline("products")).union(
            batch_df
        )
        candidates = combined_counts.groupBy("week_start", "product_id").agg(
            F.max("n_ratings").alias("n_ratings")
        )
        top_products = top_per_group(
            candidates, ["week_start"], [F.desc("n_ratings"), "product_id"], top_n
        )
        products = collect_in_rank_order(F.struct("product_id", "n_ratings")).alias(
            "products"
        )
        weekly_top_table.upsert(top_products.groupBy("week_start").agg(products), tag)

    return process_batches(counts, handle_batch, options)


def open_model_error_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "rated_on date, n_ratings bigint, n_cold bigint, squared_error double, rmse double"
    return KeyedTable(spark, path, schema, key=["rated_on"])


def start_model_error_stream(
    interactions: DataFrame,
    model: FactorModel,
    error_table: KeyedTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain the daily rating count, cold-start count and model error on the ratings that can be scored."""

    def handle_batch(batch_df: DataFrame, tag: str) -> None:
        row_count = F.col("count")
        batch_totals = materialize(
            model.predict(batch_df.groupBy(batch_df.columns).count(), keep_cold=True)
            .groupBy("rated_on")
            .agg(
                F.sum(row_count).alias("n_ratings"),
                F.sum(
                    F.when(F.col("prediction").isNull(), row_count).otherwise(0)
                ).alias("n_cold"),
                F.sum(row_count * squared_error()).alias("squared_error"),
            )
        )
        previous_totals = error_table.read(
            before=tag, matching=batch_totals.select("rated_on")
        ).select(batch_totals.columns)
        totals = (
            batch_totals.union(previous_totals)
            .groupBy("rated_on")
            .agg(*(F.sum(name).alias(name) for name in batch_totals.columns[1:]))
        )
        rmse = F.sqrt(
            F.try_divide("squared_error", F.col("n_ratings") - F.col("n_cold"))
        )
        error_table.upsert(totals.withColumn("rmse", rmse), tag)

    return process_batches(_get_dated_ratings(interactions), handle_batch, options)


def open_user_vectors_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "user_id bigint, n_pairs bigint, features array<float>, loss double"
    return KeyedTable(spark, path, schema, key=["user_id"])


def start_user_vectors_stream(
    interactions: DataFrame,
    product_factors: DataFrame,
    vectors: KeyedTable,
    options: StreamOptions,
    reg_param: float = 0.1,
) -> StreamingQuery:
    """Incrementally refit each user's vector to all their ratings, holding the product vectors fixed.

    A vector depends on the rating history only through the normal equation sums. Each batch updates its users' stored
    sums, so history is never rescanned. Only previously rated pairs are looked up, to retract their previous mean.

    The sums are valid for one set of product vectors. Restarting with different vectors requires a new checkpoint and
    fails otherwise.
    """
    spark = interactions.sparkSession
    rank = infer_rank(product_factors)
    _require_same_vectors(product_factors, f"{options.checkpoint}/product_vectors")
    sorted_factors = materialize(product_factors.select("id", "features").orderBy("id"))
    means_table = KeyedTable(
        spark, f"{options.checkpoint}/means", _PAIR_MEANS, key=PAIR_COLUMNS
    )
    sums_table = KeyedTable(
        spark, f"{options.checkpoint}/sums", SUMS_SCHEMA, key=["id"]
    )

    def handle_batch(batch_df: DataFrame, tag: str) -> None:
        previous_means = means_table.read(
            before=tag, matching=batch_df.filter("NOT is_new").select(PAIR_COLUMNS)
        )
        deltas = batch_df.selectExpr(*RATING_COLUMNS, "1 AS sign").union(
            previous_means.selectExpr(*RATING_COLUMNS, "-1")
        )
        rated_factors = filter_by_keys(
            sorted_factors,
            materialize(batch_df.selectExpr("product_id AS id").distinct()),
        )
        previous_sums = sums_table.read(
            before=tag, matching=batch_df.selectExpr("user_id AS id")
        )
        solutions = materialize(
            solve_normal_equations(
                previous_sums.union(added_sums(deltas, "user_id", rated_factors, rank)),
                rank,
                reg_param,
            )
        )
        vectors.upsert(solutions.withColumnRenamed("id", "user_id"), tag)
        sums_table.upsert(solutions, tag)
        means_table.upsert(batch_df, tag)

    return process_batches(
        ratings_matrix(with_batch_time(interactions), is_new_group()),
        handle_batch,
        options,
    )


def _require_same_vectors(vectors: DataFrame, path: str) -> None:
    """Save a digest of the vectors on the first run, and raise if it differs on a later run."""
    spark = vectors.sparkSession
    digest = str(vectors.agg(F.bit_xor(F.xxhash64("id", "features"))).first()[0])
    if filesystem.read_or_init_text(spark, path, digest) != digest:
        raise ValueError(
            f"The job was started with other vectors, as noted in {path}. Use a new checkpoint"
        )


def _get_dated_ratings(interactions: DataFrame) -> DataFrame:
    dated_ratings = valid_ratings(interactions).filter(all_not_null("rated_at"))
    return dated_ratings.select(
        F.to_date("rated_at").alias("rated_on"), *RATING_COLUMNS
    )
