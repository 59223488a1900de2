"""Streaming jobs that update the serving layer from incoming documents, requests and ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.functions.columns import array_or_empty, all_not_null
from tastemill.operators import documents
from tastemill.operators.frames import union_batches
from tastemill.operators.joins import filter_by_keys, salted_join
from tastemill.operators.model import FactorModel
from tastemill.operators.ratings import get_rated_pairs, valid_ratings
from tastemill.operators.recommend import recommend_for_users
from tastemill.schemas import PAIR_COLUMNS
from tastemill.search.index import VectorIndex
from tastemill.sources.scratch import materialize, get_table_size
from tastemill.sources.stored_table import AppendTable, KeyedTable
from tastemill.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    process_batches,
    write_batches,
)
from tastemill.validation import require_positive

_IMPRESSIONS_SCHEMA = "request_id bigint, user_id bigint, product_id bigint, period bigint, at timestamp_ntz"
_RATING_SPANS_SCHEMA = "user_id bigint, product_id bigint, period bigint, first_at timestamp_ntz, last_at timestamp_ntz"
_PERIOD_KEY_COLUMNS = ["period", *PAIR_COLUMNS]


def open_rejected_lines_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, "line_id bigint, reason string, line string")


def apply_documents(
    lines: DataFrame, serving: KeyedTable, rejected: AppendTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert each user's latest valid document by ``line_id``, ignoring older lines that arrive out of order.

    The state store holds the latest line per user, so the table is written but never read. Any incoming line is treated
    as newer than rows written before the job first started. A separate query quarantines invalid lines.
    """
    parsed = documents.parse_export(lines.select("line_id", "line"))
    write_batches(documents.invalid_lines(parsed), rejected, options.step("quarantine"))

    # Batch timestamps are stable across replays. Ties go to the earlier batch, so duplicates are not emitted again.
    valid_docs = documents.valid_documents(parsed).withColumn(
        "batch_time", F.unix_micros(F.current_timestamp())
    )
    latest_doc = F.max_by(
        F.struct("*"), F.struct("line_id", -F.col("batch_time"))
    ).alias("newest")
    latest_per_user = valid_docs.groupBy("user_id").agg(
        latest_doc, F.max("batch_time").alias("now")
    )
    return write_batches(
        latest_per_user.filter("newest.batch_time = now").select("newest.*"),
        serving,
        options.step("upsert"),
    )


def retire_rated(
    interactions: DataFrame, serving: KeyedTable, options: StreamOptions
) -> StreamingQuery:
    """Remove products from a user's recommendations when they rate them, and count the removals in ``n_removed``."""

    def handle_batch(batch_df: DataFrame, tag: str) -> None:
        current_docs = serving.read(before=tag, matching=batch_df.select("user_id"))
        served_lists = materialize(
            documents.served_lists(
                current_docs, "store_id", "generated_at", "line_id", "n_removed"
            )
        )
        # Collect only recommended products, so row size is bounded by the list length regardless of rating volume.
        served_pairs = served_lists.select(
            "user_id",
            F.explode(documents.recommended_product_ids()).alias("product_id"),
        )
        rated_pairs = served_pairs.join(batch_df.distinct(), PAIR_COLUMNS)
        removals = rated_pairs.groupBy("user_id").agg(
            F.collect_set("product_id").alias("retired")
        )
        remaining = F.filter(
            "recommendations",
            lambda rec: ~F.array_contains("retired", rec.product_id).eqNullSafe(True),
        )
        n_removed = (
            F.coalesce("n_removed", F.lit(0))
            + F.size("recommendations")
            - F.size(remaining)
        )
        updates = served_lists.join(removals, "user_id").withColumns(
            {"recommendations": remaining, "n_removed": n_removed}
        )
        serving.upsert(updates, tag)

    return process_batches(
        valid_ratings(interactions).select(PAIR_COLUMNS), handle_batch, options
    )


def open_responses_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(
        spark,
        path,
        "request_id bigint, user_id bigint, user_known boolean, product_ids array<bigint>",
    )


def start_recommendation_stream(
    requests: DataFrame,
    model: FactorModel,
    interactions: DataFrame,
    responses_table: AppendTable,
    options: StreamOptions,
    top_n: int = 5,
) -> StreamingQuery:
    """Respond once to each distinct request with the user's top unrated products, searching once per user per batch.

    Rating histories and user vectors are sorted by user at startup, so each batch reads only the data for its users.
    """
    require_positive("top_n", top_n)
    product_index = VectorIndex(model.products)
    rated_pairs = materialize(get_rated_pairs(interactions).orderBy(PAIR_COLUMNS))
    user_factors = materialize(
        model.users.toDF("user_id", "features").orderBy("user_id")
    )

    def handle_batch(batch_df: DataFrame, tag: str) -> None:
        users = materialize(
            batch_df.select("user_id").filter(all_not_null("user_id")).distinct()
        )
        batch_model = FactorModel(
            filter_by_keys(user_factors, users).toDF("id", "features"),
            model.products,
            model.rank,
        )
        recommendations = recommend_for_users(
            batch_model, users, filter_by_keys(rated_pairs, users), top_n, product_index
        )
        responses = salted_join(
            batch_df, recommendations, "user_id", "left"
        ).withColumns(
            {
                "user_known": F.col("recommendations").isNotNull(),
                "product_ids": array_or_empty("recommendations.product_id"),
            }
        )
        responses_table.append(responses, tag)

    return process_batches(
        deduplicate_stream(requests.select("request_id", "user_id")),
        handle_batch,
        options,
    )


def open_conversions_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(
        spark,
        path,
        "request_id bigint, product_id bigint, user_id bigint, period bigint",
        _PERIOD_KEY_COLUMNS,
    )


def start_conversions_stream(
    requests: DataFrame,
    interactions: DataFrame,
    stored_docs: DataFrame,
    conversions_table: AppendTable,
    options: StreamOptions,
    within_hours: int = 168,
) -> StreamingQuery:
    """Record one conversion per request and served product that the user rated within ``within_hours`` afterwards.

    Requests and ratings may arrive in either order and arbitrarily late. Time is bucketed into periods the length of
    the attribution window, so a request converts if and only if the last rating in its period or the first in the next
    falls within its window. Ratings therefore reduce to two timestamps per pair and period, which avoids pairing a
    heavy user's requests with all of their ratings as a stream-stream join would.
    """
    require_positive("within_hours", within_hours)
    spark = requests.sparkSession
    window = F.make_dt_interval(hours=F.lit(within_hours))
    served_pairs = materialize(documents.served_pairs(stored_docs))
    impressions_table = AppendTable(
        spark, f"{options.checkpoint}/offers", _IMPRESSIONS_SCHEMA, _PERIOD_KEY_COLUMNS
    )
    spans_table = AppendTable(
        spark,
        f"{options.checkpoint}/rating_spans",
        _RATING_SPANS_SCHEMA,
        _PERIOD_KEY_COLUMNS,
    )

    def handle_batch(batch_df: DataFrame, tag: str) -> None:
        if not get_table_size(batch_df).n_rows:
            return
        batch_requests = materialize(
            batch_df.filter(all_not_null("request_id")).drop("product_id").distinct()
        )
        batch_ratings = batch_df.filter(all_not_null("product_id")).selectExpr(
            "*", "at AS first_at", "at AS last_at"
        )
        new_impressions = impressions_table.append(
            salted_join(batch_requests, served_pairs, "user_id"), tag
        )
        new_spans = spans_table.append(
            _merge_spans(batch_ratings).join(served_pairs, PAIR_COLUMNS), tag
        )

        # The stored tables are sorted by period, so this filter skips history that cannot match the batch.
        periods = materialize(
            batch_df.selectExpr(
                "explode(sequence(period - 1, period + 1)) AS period"
            ).distinct()
        )
        old_impressions, old_spans, old_conversions = (
            table.read(tag, matching=periods)
            for table in (impressions_table, spans_table, conversions_table)
        )
        conversions = _find_conversions(
            new_impressions, old_spans.union(new_spans), window
        )
        conversions = conversions.union(
            _find_conversions(old_impressions, new_spans, window)
        )
        conversions_table.append(
            conversions.distinct().join(
                old_conversions, ["request_id", "product_id"], "left_anti"
            ),
            tag,
        )

    events = union_batches(
        [
            requests.select("request_id", "user_id", F.col("requested_at").alias("at")),
            valid_ratings(interactions).select(
                *PAIR_COLUMNS, F.col("rated_at").alias("at")
            ),
        ]
    ).filter(all_not_null("user_id", "at"))
    period = F.call_function("div", F.expr("at - TIMESTAMP_NTZ '0001-01-01'"), window)
    return process_batches(events.withColumn("period", period), handle_batch, options)


def _merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*PAIR_COLUMNS, "period").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def _find_conversions(
    impressions: DataFrame, spans: DataFrame, window: Column
) -> DataFrame:
    exploded = impressions.withColumn(
        "reach", F.explode(F.array("period", F.col("period") + 1))
    )
    candidates = salted_join(
        exploded,
        _merge_spans(spans).withColumnRenamed("period", "reach"),
        [*PAIR_COLUMNS, "reach"],
    )
    in_window = (F.col("last_at") > F.col("at")) & (
        F.col("first_at") <= F.col("at") + window
    )
    return candidates.filter(in_window).select(
        "request_id", "product_id", "user_id", "period"
    )
