"""Tests that bound data movement in training, scoring and search, since it determines their scalability."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastemill.kernels import vector_tree
from tastemill.kernels.batches import from_matrix
from tastemill.limits import BROADCAST_BYTES, SHARD_VECTORS
from tastemill.operators.als import AlsSettings, fit_model
from tastemill.operators.baseline import fit_biases
from tastemill.operators.model import FactorModel
from tastemill.operators.recommend import build_recommendation_documents
from tastemill.operators.similarity import find_nearest_neighbours
from tastemill.operators.training import grid_search, train_with_holdout
from tastemill.search.matcher import Matcher
from tastemill.sources.scratch import materialize
from tastemill.sources.stored_table import KeyedTable
from tests.support import rows, create_isolated_session, traffic


def generate_random_vectors(spark, count):
    feature_exprs = ", ".join(f"float(rand({dim}))" for dim in range(10))
    return materialize(
        spark.range(count, numPartitions=2).selectExpr(
            "id", f"array({feature_exprs}) AS features"
        )
    )


def generate_ratings(spark, n_users, per_user=8):
    columns = (
        f"id div {per_user} AS user_id",
        "id % 499 AS product_id",
        "double(pmod(hash(id), 5) + 1) AS rating",
    )
    return materialize(
        spark.range(n_users * per_user, numPartitions=2).selectExpr(*columns)
    )


def test_fit_model_does_not_shuffle_individual_ratings_or_vectors(spark):
    ratings_df = generate_ratings(spark, 20_000)
    with traffic(spark) as metrics:
        model = fit_model(ratings_df, AlsSettings(iterations=2))
    assert model.users.count() == 20_000
    assert 0 < metrics["shuffled_rows"] < 1_000


def test_read_derived_returns_latest_digests_without_shuffling_full_rows(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "id bigint, scores array<bigint>", ["id"])
    digest = F.xxhash64("scores").alias("digest")
    assert rows(table.read_derived(digest)) == []
    for version in range(4):
        scores_expr = f"transform(sequence(1, 50), place -> xxhash64(id, place, {version})) AS scores"
        table.upsert(
            spark.range(100 * version, 2_000, numPartitions=1).selectExpr(
                "id", scores_expr
            ),
            f"v{version}",
        )
    with traffic(spark) as full_read_metrics:
        expected = rows(table.read(before="v3").select("id", digest))
    with traffic(spark) as metrics:
        assert rows(table.read_derived(digest, before="v3")) == expected
    assert metrics["shuffled_bytes"] < full_read_metrics["shuffled_bytes"] / 5


def test_fit_model_does_not_write_errors_to_factor_files(spark):
    model = fit_model(generate_ratings(spark, 100), AlsSettings(iterations=1))
    assert spark.read.parquet(*model.users.inputFiles()).columns == [
        "id",
        "features",
        "wanted_by",
    ]


def measure_peak_search_memory(n_queries):
    """Return the peak memory usage of a search in bytes, excluding its result."""
    rng = np.random.default_rng(0)
    tree = vector_tree.build(np.arange(20), rng.random((20, 10), np.float32))
    constant_columns = {
        "stretch": 1.0,
        "floor_score": -np.inf,
        "floor_id": vector_tree.NO_ID,
        "excluded": [3],
    }
    columns = {
        "id": np.arange(n_queries),
        "features": from_matrix(rng.random((n_queries, 10), np.float32)),
    }
    queries = pa.table(
        columns
        | {
            name: pa.repeat(value, n_queries)
            for name, value in constant_columns.items()
        }
    )
    tracemalloc.start()
    try:
        matches = Matcher(1).match(tree, queries)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches["id"] == queries["id"]
    return peak_bytes - retained_bytes


def test_search_working_memory_does_not_grow_with_query_count():
    assert measure_peak_search_memory(240_000) < 1.5 * measure_peak_search_memory(
        60_000
    )


def test_fit_biases_total_collected_bytes_stay_within_broadcast_limit(spark):
    limit = 3_000_000
    session = create_isolated_session(
        spark, {BROADCAST_BYTES.key: str(limit), "spark.sql.shuffle.partitions": "2"}
    )
    ratings_df = generate_ratings(session, 100_000, per_user=2)
    with traffic(spark) as metrics:
        assert fit_biases(ratings_df).count() == 100_000 + 499
    assert metrics["collected_bytes"] < limit


def test_sharded_neighbour_search_has_bounded_data_movement_per_vector(spark):
    vectors_df = generate_random_vectors(
        create_isolated_session(
            spark, {BROADCAST_BYTES.key: "1", SHARD_VECTORS.key: "8000"}
        ),
        20_000,
    )
    with traffic(spark) as metrics:
        assert find_nearest_neighbours(vectors_df).count() == 5 * 20_000
    assert metrics["shuffled_rows"] < 8 * 20_000
    assert metrics["shuffled_bytes"] + metrics["written_bytes"] < 1_500 * 20_000


def test_neighbour_search_with_many_shards_and_duplicate_vectors_matches_single_tree(
    spark,
):
    def collect_neighbours(session):
        duplicates_df = session.range(1_000, 1_100).selectExpr(
            "id", "array_repeat(float(0.3), 10) AS features"
        )
        return rows(
            find_nearest_neighbours(
                generate_random_vectors(session, 300).union(duplicates_df.coalesce(1))
            )
        )

    sharded_session = create_isolated_session(
        spark, {BROADCAST_BYTES.key: "1", SHARD_VECTORS.key: "40"}
    )
    assert collect_neighbours(sharded_session) == collect_neighbours(spark)


def test_sharded_recommendations_match_broadcast_with_bounded_data_movement(spark):
    def recommend(session):
        model = FactorModel.of(
            generate_random_vectors(session, 20_000),
            generate_random_vectors(session, 4_000),
        )
        ratings_df = generate_ratings(session, 20_000)
        with traffic(spark) as metrics:
            recommendations_df = materialize(
                build_recommendation_documents(model, ratings_df)
            )
        return (
            rows(recommendations_df),
            metrics["shuffled_bytes"] + metrics["written_bytes"],
        )

    expected, broadcast_bytes = recommend(spark)
    actual, sharded_bytes = recommend(
        create_isolated_session(
            spark, {BROADCAST_BYTES.key: "120000", SHARD_VECTORS.key: "1000"}
        )
    )
    assert actual == expected
    assert sharded_bytes < 3 * broadcast_bytes
