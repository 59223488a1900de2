"""Tests for the streaming jobs with multiple micro-batches and injected mid-batch failures."""

import os
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tastemill.jobs.cleaning import triples_table
from tastemill.operators.frames import literal_rows
from tastemill.operators.joins import filter_by_keys
from tastemill.operators.recommend import build_recommendation_documents
from tastemill.plans.cleaning_sql import SCAN_REVIEWS_JSONL
from tastemill.schemas import (
    FACTORS_SCHEMA,
    INTERACTIONS_SCHEMA,
    LOOKUPS_SCHEMA,
    STORED_DOCUMENTS_SCHEMA,
)
from tastemill.sources import filesystem
from tastemill.sources.scratch import get_app_scratch_dir
from tastemill.sources.stored_table import AppendTable
from tastemill.streaming import ratings, reviews, serving
from tastemill.streaming.runner import (
    StreamOptions,
    read_parquet_stream,
    read_text_stream,
)
from tests.odd_tables import make_rows, write_table, write_tables
from tests.support import assert_same_rows, get_executed_plan, rows

# One week later, this local time falls in the daylight saving time gap of the test session's time zone.
BASE_TIMESTAMP = datetime(2025, 3, 2, 2, 30)


@pytest.fixture(scope="module")
def arriving(spark, tmp_path_factory):
    return write_tables(
        make_rows(seed=2), tmp_path_factory.mktemp("arriving"), n_files=3
    )


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "state"), files_per_batch=1)


@pytest.fixture
def stops(monkeypatch):
    """Inject a failure after each table write in the second micro-batch and record the affected table paths."""
    original_write = AppendTable._write
    failure_paths = []

    def write_then_fail(table, new_rows, kind, tag):
        result = original_write(table, new_rows, kind, tag)
        if tag.endswith("-1"):
            failure_paths.append(table.path)
            raise OSError("stopped by the test")
        return result

    monkeypatch.setattr(AppendTable, "_write", write_then_fail)
    return failure_paths


def run_with_restarts(job, *args):
    for _ in range(5):
        try:
            return job(*args)
        except StreamingQueryException as error:
            if "stopped by the test" not in str(error):
                raise
    pytest.fail("The job kept writing the same batch")


def test_user_vector_updates_incrementally_from_changed_pairs(
    spark, options, tmp_path, monkeypatch
):
    product_factors_df = literal_rows(
        spark, [(product, [1.0]) for product in range(1_000)], FACTORS_SCHEMA
    )
    vectors_table = ratings.open_user_vectors_table(spark, str(tmp_path / "vectors"))
    original_added_sums = ratings.added_sums
    change_counts = []
    monkeypatch.setattr(
        ratings,
        "added_sums",
        lambda *args: change_counts.append(args[0].count())
        or original_added_sums(*args),
    )
    initial_ratings = [(1, product, 4.0, None) for product in range(999)]
    new_repeat_and_unknown_ratings = [
        (1, 999, 1.0, None),
        (1, 0, 2.0, None),
        (2, -1, 5.0, None),
    ]
    (tmp_path / "inbox").mkdir()
    for batch_id, batch in enumerate([initial_ratings, new_repeat_and_unknown_ratings]):
        write_table(batch, "interactions", tmp_path / "inbox" / f"{batch_id}.parquet")
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), INTERACTIONS_SCHEMA, options
        )
        ratings.start_user_vectors_stream(
            stream_df, product_factors_df, vectors_table, options, reg_param=0.25
        )

    assert change_counts == [999, 4]
    mean_rating = (998 * 4.0 + 3.0 + 1.0) / 1_000
    assert_same_rows(
        rows(vectors_table.read().drop("loss")),
        [(1, 1_000, [mean_rating / 1.25])],
        tolerance=1e-6,
    )
    with pytest.raises(ValueError, match="other vectors"):
        ratings.start_user_vectors_stream(
            stream_df, product_factors_df.filter("id > 0"), vectors_table, options
        )


def test_conversions_respect_attribution_window_regardless_of_arrival_order(
    spark, options, tmp_path
):
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    delays = {
        1: timedelta(0),
        2: microsecond,
        3: week,
        4: week + microsecond,
        5: -microsecond,
    }
    recommendations = [(product, 1.0) for product in delays]
    documents_df = literal_rows(
        spark,
        [(f"s{user}", user, recommendations, date(2025, 1, 1)) for user in (1, 2)],
        STORED_DOCUMENTS_SCHEMA,
    )
    conversions_table = serving.open_conversions_table(
        spark, str(tmp_path / "conversions")
    )
    for name in ("lookups", "interactions"):
        (tmp_path / name).mkdir()

    for lookup_user, rating_user in ((1, 2), (2, 1), (1, 1)):
        file_name = f"{lookup_user}{rating_user}.parquet"
        write_table(
            [(10 * lookup_user, lookup_user, BASE_TIMESTAMP)],
            "lookups",
            tmp_path / "lookups" / file_name,
        )
        interaction_rows = [
            (rating_user, product, 1.0, BASE_TIMESTAMP + delay)
            for product, delay in delays.items()
        ]
        write_table(
            interaction_rows, "interactions", tmp_path / "interactions" / file_name
        )
        lookups_df = read_parquet_stream(
            spark, str(tmp_path / "lookups"), LOOKUPS_SCHEMA, options
        )
        interactions_df = read_parquet_stream(
            spark, str(tmp_path / "interactions"), INTERACTIONS_SCHEMA, options
        )
        serving.start_conversions_stream(
            lookups_df, interactions_df, documents_df, conversions_table, options
        )
    assert rows(conversions_table.read().drop("period")) == [
        (10, 2, 1),
        (10, 3, 1),
        (20, 2, 2),
        (20, 3, 2),
    ]


def test_running_stream_ingests_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_table = triples_table(spark, str(tmp_path / "triples"))
    input_dir.mkdir()
    options = StreamOptions(str(tmp_path / "state"), interval="100 milliseconds")
    lines_df = read_text_stream(spark, str(input_dir), options)
    final_query = reviews.ingest_reviews(
        lines_df, output_table, str(tmp_path / "landing"), options
    )
    queries = [
        *(query for query in spark.streams.active if query.id != final_query.id),
        final_query,
    ]
    try:
        for batch_id, rating in enumerate((4, 4.0, 5)):
            staged_file = tmp_path / f"{batch_id}.jsonl"
            staged_file.write_text(
                f'{{"reviewerID": "u", "asin": "0012", "overall": {rating}}}\n'
            )
            (input_dir / staged_file.name).hardlink_to(staged_file)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert rows(output_table.read()) == [("u", "0012", 4.0), ("u", "0012", 5.0)]


def test_stream_does_not_leak_session_config_or_scratch_tables(
    spark, odd, options, tmp_path
):
    conf_before = spark.conf.getAll
    scratch_entries_before = filesystem.list_directory(
        spark, get_app_scratch_dir(spark)
    )
    stream_df = read_parquet_stream(
        spark, f"{odd}/interactions.parquet", INTERACTIONS_SCHEMA, options
    )
    weekly_top_table = ratings.open_weekly_top_table(spark, str(tmp_path / "weeks"))
    ratings.start_weekly_top_stream(stream_df, weekly_top_table, options)
    assert spark.conf.getAll == conf_before
    assert (
        filesystem.list_directory(spark, get_app_scratch_dir(spark))
        == scratch_entries_before
    )


def test_filter_by_keys_pushes_down_all_key_columns_for_small_key_set(spark, tmp_path):
    n_products = 1_000
    path = str(tmp_path / "history")
    spark.range(n_products).selectExpr(
        "1L AS user_id", "id AS product_id"
    ).write.parquet(path)
    keys = [(1, 5), (1, n_products - 5)]
    filtered_df = filter_by_keys(
        spark.read.parquet(path),
        literal_rows(spark, keys, "user_id bigint, product_id bigint"),
    )
    assert rows(filtered_df) == keys
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(product_id", get_executed_plan(filtered_df)
    )
