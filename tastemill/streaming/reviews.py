"""Streaming jobs for reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.functions.columns import array_or_empty, all_not_null
from tastemill.operators.joins import lookup_join
from tastemill.operators.reviews import (
    MIN_REVIEWS,
    is_complete,
    parse_review_lines,
    to_triples,
)
from tastemill.schemas import RATING_COLUMNS
from tastemill.sources.scratch import materialize
from tastemill.sources.stored_table import AppendTable, KeyedTable
from tastemill.streaming.runner import (
    StreamOptions,
    deduplicate_stream,
    read_parquet_stream,
    process_batches,
    start,
    write_batches,
)
from tastemill.validation import require_positive

_PARSED_LINES_SCHEMA = "file_name string, line string, user_id string, product_id string, rating double, status string"
_USER_BUFFER_SCHEMA = "user_id string, is_active boolean, held array<struct<product_id:string,rating:double>>"


def ingest_reviews(
    lines: DataFrame, triples: AppendTable, landing_path: str, options: StreamOptions
) -> StreamingQuery:
    """Append complete rating triples from JSON lines to ``triples``, dropping duplicates however late they arrive.

    The first query parses the lines into a landing table that retains raw text only for invalid lines; see
    ``read_quarantined_lines``. The second streams its valid rows, so lines are parsed once and the state store holds
    only triples.
    """
    spark = lines.sparkSession
    parsed = parse_review_lines(lines.select("file_name", "line"))
    writer = (
        parsed.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", landing_path)
    )
    start(writer, spark, options.step("parse"))
    valid_rows = read_parquet_stream(
        spark, landing_path, _PARSED_LINES_SCHEMA, options
    ).filter("status = 'ok'")
    return write_batches(
        deduplicate_stream(valid_rows.select(RATING_COLUMNS)),
        triples,
        options.step("distinct"),
    )


def read_quarantined_lines(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read the malformed and incomplete lines quarantined by ``ingest_reviews``."""
    landing_df = spark.read.schema(_PARSED_LINES_SCHEMA).parquet(landing_path)
    return landing_df.filter("status != 'ok'").select("file_name", "status", "line")


def start_active_users_stream(
    reviews: DataFrame,
    output_table: AppendTable,
    options: StreamOptions,
    min_count: int = MIN_REVIEWS,
) -> StreamingQuery:
    """Buffer each user's distinct triples until there are ``min_count``, then append them and all later ones.

    Only users below the threshold have buffered triples, so per-user state stays small even for very active users.
    """
    require_positive("min_count", min_count)
    state_table = KeyedTable(
        reviews.sparkSession,
        f"{options.checkpoint}/users",
        _USER_BUFFER_SCHEMA,
        key=["user_id"],
    )

    def handle_batch(batch_df: DataFrame, tag: str) -> None:
        counts = materialize(batch_df.groupBy("user_id").count())
        user_state = counts.join(
            state_table.read(before=tag, matching=counts.select("user_id")),
            "user_id",
            "left",
        )
        user_state = materialize(
            user_state.fillna(False, "is_active").select(
                "user_id",
                array_or_empty("held").alias("held"),
                F.col("is_active").alias("was_active"),
                (
                    F.col("is_active")
                    | (F.size(array_or_empty("held")) + F.col("count") >= min_count)
                ).alias("is_active"),
            )
        )
        buffered = user_state.select("user_id", F.inline("held"), "is_active")
        triples = lookup_join(
            batch_df, user_state.select("user_id", "is_active"), "user_id", reused=True
        ).unionByName(buffered)
        output_table.append(triples.filter("is_active"), tag)

        pending_users = triples.filter("NOT is_active").groupBy("user_id", "is_active")
        pending_users = pending_users.agg(
            F.collect_list(F.struct("product_id", "rating")).alias("held")
        )
        activated_users = user_state.filter("is_active AND NOT was_active").select(
            "user_id", "is_active"
        )
        state_table.upsert(
            pending_users.unionByName(activated_users, allowMissingColumns=True), tag
        )

    return process_batches(
        deduplicate_stream(to_triples(reviews).filter(is_complete())),
        handle_batch,
        options,
    )


def open_daily_stats_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "review_date date, n_reviews bigint, mean_rating double, n_late bigint"
    return KeyedTable(spark, path, schema, key=["review_date"])


def start_daily_stats_stream(
    reviews: DataFrame,
    stats_table: KeyedTable,
    options: StreamOptions,
    late_after_hours: int = 24,
) -> StreamingQuery:
    """Maintain the daily review count and mean rating. Late reviews update the row for their event date."""
    is_late = F.col("received_at") > F.col("review_time") + F.make_dt_interval(
        hours=F.lit(late_after_hours)
    )
    daily_stats = (
        reviews.filter(
            all_not_null("reviewer_id", "asin", "overall", "review_time")
            & ~F.isnan("overall")
        )
        .groupBy(F.to_date("review_time").alias("review_date"))
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg("overall").alias("mean_rating"),
            F.count_if(is_late).alias("n_late"),
        )
    )
    return write_batches(daily_stats, stats_table, options)
