import math

import numpy as np
import pytest

from tastemill.llm import queries, queries_sql
from tastemill.llm.hnsw import NO_NODE, Graph
from tastemill.llm.nearest_neighbours import build_index, measure_recall, search_index
from tastemill.operators.frames import literal_rows
from tests.llm.corpus import connect_corpus_duckdb, add_conflicting_columns
from tests.support import assert_same_rows, rows

SCHEMA = "vec_id bigint, embedding array<float>"


def generate_embeddings(distribution, n_vectors):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(n_vectors, 48))
    if distribution == "clusters":
        vectors = (
            0.15 * vectors + rng.normal(size=(30, 48))[rng.integers(30, size=n_vectors)]
        )
    if distribution == "crowd":
        vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    norms = (
        rng.lognormal(0, 0.7, (n_vectors, 1)) * 1e25
        if distribution == "uneven lengths"
        else np.ones((n_vectors, 1))
    )
    if distribution == "outliers":
        norms[-3:] = [[1e30], [1e-30], [1e4]]
    return (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * norms)
        .astype(np.float32)
        .astype(float)
    )


@pytest.mark.parametrize(
    "shape", ["spread", "clusters", "crowd", "uneven lengths", "outliers"]
)
def test_single_hnsw_graph_meets_target_recall(shape):
    vectors = generate_embeddings(shape, 4_200)
    query_vectors = vectors[:200]
    graph = Graph.build(vectors[200:], degree=32, beam=64)
    exact_top_k = np.argsort(-query_vectors @ vectors[200:].T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(
                    exact_top_k, graph.search(query_vectors, 192)
                )
            ]
        )
        > 0.95
    )
    assert graph.levels.max() >= 2
    assert all(
        len(set(row) - {NO_NODE}) == (row != NO_NODE).sum() for row in graph.neighbours
    )


def test_sharded_search_meets_target_recall_with_exact_scores(spark, tmp_path):
    vectors = generate_embeddings("spread", 3_000)
    embeddings_df = literal_rows(spark, list(enumerate(vectors.tolist())), SCHEMA)
    build_index(embeddings_df, shard_size=1_000).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    queries_df = embeddings_df.filter("vec_id < 100")
    result_df = search_index(index_df, queries_df, k=10, beam=24, query_block=40)

    neighbours = np.array(rows(result_df)).reshape(100, 10, 4)
    scores = vectors[:100] @ vectors.T - 9 * np.eye(100, 3_000)
    ids = neighbours[..., 2].astype(int)
    assert np.allclose(
        neighbours[..., 3], np.take_along_axis(scores, ids, axis=1), rtol=0, atol=1e-14
    )
    recall = np.mean(
        [
            np.isin(expected, actual).mean()
            for expected, actual in zip(np.argsort(-scores, axis=1)[:, :10], ids)
        ]
    )
    assert 0.9 <= recall < 1
    assert measure_recall(index_df, queries_df, result_df, k=10) == pytest.approx(
        recall
    )


def test_query_matches_brute_force_on_small_table(spark, sample):
    expected = (
        connect_corpus_duckdb(sample)
        .execute(queries_sql.EXACT_NEAREST_EMBEDDINGS)
        .fetchall()
    )
    assert_same_rows(
        rows(queries.nearest_embeddings(spark, sample)), expected, tolerance=1e-12
    )


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    records = [
        (vec_id, [1.0, 1.0] if vec_id % 3 == 0 else [vec_id / 1_000, -1.0])
        for vec_id in range(600)
    ]
    embeddings_df = literal_rows(spark, records, SCHEMA)
    result_df = search_index(
        build_index(embeddings_df, shard_size=250),
        embeddings_df.filter("vec_id = 3"),
        k=3,
    )
    assert rows(result_df) == [(3, 1, 0, 2.0), (3, 2, 6, 2.0), (3, 3, 9, 2.0)]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    records = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    records += [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [-2.0, 1.0]), (3, [1.0])]
    embeddings_df = add_conflicting_columns(
        literal_rows(spark, records, SCHEMA),
        "shard score rank query_id block dimensions",
    )
    assert rows(search_index(build_index(embeddings_df), embeddings_df, k=20)) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]
    assert (
        rows(search_index(build_index(embeddings_df.limit(0)), embeddings_df, k=20))
        == []
    )
