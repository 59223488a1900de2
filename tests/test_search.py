import numpy as np
import pytest

from tastemill.limits import BROADCAST_BYTES, SHARD_VECTORS
from tastemill.operators.frames import literal_rows
from tastemill.operators.recommend import round_scores
from tastemill.plans import recommending
from tastemill.schemas import FACTORS_SCHEMA
from tastemill.search.index import VectorIndex
from tastemill.sources import filesystem
from tastemill.sources.scratch import get_app_scratch_dir
from tests import brute_force
from tests.odd_tables import write_table
from tests.support import TINY_LIMITS, get_executed_plan, rows, create_isolated_session


@pytest.fixture(scope="module", params=["broadcast", "sharded"])
def session(request, spark):
    sharded_config = TINY_LIMITS | {
        SHARD_VECTORS.key: "100",
        "spark.sql.shuffle.partitions": "3",
    }
    return (
        spark
        if request.param == "broadcast"
        else create_isolated_session(spark, sharded_config)
    )


def make_shuffle_config(n_partitions):
    return {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def table(session, vectors):
    return literal_rows(
        session,
        [(key, vector.tolist()) for key, vector in vectors.items()],
        FACTORS_SCHEMA,
    )


def test_exact_search_matches_brute_force(session):
    rng = np.random.default_rng(0)
    targets = dict(
        zip(
            (rng.permutation(700) * 2**40 - 2**45).tolist(),
            rng.integers(0, 9, (700, 4)) / 8,
        )
    )
    # A third of the targets are duplicates of one high-scoring vector, and query 0 is the zero vector.
    targets |= dict.fromkeys(list(targets)[::3], np.array([1, 1, 0.75, 0.75]))
    queries = dict(enumerate(rng.integers(0, 9, (60, 4)) / 8)) | {0: np.zeros(4)}
    excluded = [(1, target) for target in targets] + [
        (2, target) for target in list(targets)[3:]
    ]
    excluded += [
        (int(rng.integers(70)), int(rng.choice(list(targets)))) for _ in range(2_000)
    ] + [(3, 12345)] * 50

    excluded_df = literal_rows(
        session, excluded, "query bigint, target bigint"
    ).distinct()
    index = VectorIndex(table(session, targets))
    n_scratch_tables = len(
        filesystem.list_directory(session, get_app_scratch_dir(session))
    )
    actual = dict(rows(index.best_matches(table(session, queries), 5, excluded_df)))
    assert actual == brute_force.best_matches(queries, targets, 5, excluded)
    assert actual[1] == []
    assert (
        len(filesystem.list_directory(session, get_app_scratch_dir(session)))
        <= n_scratch_tables + 1
    )


@pytest.mark.parametrize("exclusions", ["none", "some", "required"])
def test_search_finds_low_norm_targets_when_high_norm_targets_are_misaligned_tied_or_excluded(
    spark, exclusions
):
    session = create_isolated_session(
        spark, {BROADCAST_BYTES.key: "2000", SHARD_VECTORS.key: "40"}
    )
    rng = np.random.default_rng(2)
    high_norm_targets = {
        key: np.append(rng.integers(16, 32, 2), [0, 0]) / 8 for key in range(300, 330)
    }
    targets = dict(enumerate(rng.integers(-8, 9, (300, 4)) / 8)) | high_norm_targets
    queries = dict(enumerate(rng.integers(-8, 9, (60, 4)) / 8))
    queries |= {
        0: np.zeros(4),
        1: np.ones(4),
        2: np.ones(4),
        3: np.array([0, 0, 1.0, 1.0]),
    }
    excluded = [(1, target) for target in targets] + [
        (2, target) for target in list(high_norm_targets)[2:]
    ]
    excluded += [
        (query, target)
        for query in (0, *range(3, 40))
        for target in range(query % 7, 330, 7)
    ]
    excluded_df = literal_rows(session, excluded, "query bigint, target bigint")
    if exclusions == "none":
        excluded, excluded_df = [], None

    index = VectorIndex(table(session, targets))
    actual = dict(
        rows(
            index.best_matches(
                table(session, queries),
                5,
                excluded_df,
                only_excluding=exclusions == "required",
            )
        )
    )
    expected_queries = (
        {query: queries[query] for query, _ in excluded}
        if exclusions == "required"
        else queries
    )
    assert actual == brute_force.best_matches(expected_queries, targets, 5, excluded)


def test_approximate_search_with_varying_norms_is_independent_of_partitioning(spark):
    points = np.random.default_rng(3).normal(size=(3_500, 6)).astype(np.float32)
    queries, targets = points[:500], points[500:]

    def search(n_partitions):
        session = create_isolated_session(
            spark, {BROADCAST_BYTES.key: "8000"} | make_shuffle_config(n_partitions)
        )
        dfs = (
            table(session, dict(enumerate(vectors))) for vectors in (queries, targets)
        )
        query_df, target_df = (df.repartition(n_partitions) for df in dfs)
        return np.array(
            [
                matches
                for _, matches in rows(
                    VectorIndex(target_df).best_matches(query_df, 5, recall=0.9)
                )
            ]
        )

    actual = search(1)
    assert np.array_equal(actual, search(3))
    fifth_best_scores = np.partition(queries @ targets.T, -5, axis=1)[:, -5:-4]
    assert np.mean(actual[..., 1] >= fifth_best_scores - 1e-5) >= 0.9


def test_empty_index_returns_empty_match_lists(session):
    assert rows(
        VectorIndex(table(session, {})).best_matches(table(session, {1: np.ones(3)}), 5)
    ) == [(1, [])]


@pytest.mark.parametrize("sharded", [False, True])
def test_approximate_search_meets_recall_target_with_exact_scores(spark, sharded):
    config = TINY_LIMITS | {SHARD_VECTORS.key: "20000"} if sharded else {}
    points = np.random.default_rng(0).normal(size=(33_000, 6)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    queries, targets = points[:3_000], points[3_000:]

    def search(n_partitions):
        session = create_isolated_session(
            spark, config | make_shuffle_config(n_partitions)
        )
        dfs = (
            table(session, dict(enumerate(vectors))) for vectors in (queries, targets)
        )
        query_df, target_df = (df.repartition(n_partitions) for df in dfs)
        return np.array(
            [
                matches
                for _, matches in rows(
                    VectorIndex(target_df).best_matches(query_df, 5, recall=0.9)
                )
            ]
        )

    actual = search(1)
    assert np.array_equal(actual, search(6))
    assert actual.shape == (3_000, 5, 2)
    assert np.allclose(
        actual[..., 1],
        np.einsum("qi,qki->qk", queries, targets[actual[..., 0].astype(int)]),
        atol=1e-6,
    )
    fifth_best_scores = np.partition(queries @ targets.T, -5, axis=1)[:, -5:-4]
    assert 0.87 < np.mean(actual[..., 1] >= fifth_best_scores - 1e-6) < 1


@pytest.mark.parametrize(
    ("query", "promised"),
    [("approx_recommend_unseen", 0.9), ("approx_similar_users", 0.8)],
)
def test_approximate_query_pruning_is_independent_of_partitioning(
    spark, tmp_path, query, promised
):
    rng = np.random.default_rng(1)
    run_query = getattr(recommending, query)
    for name, count in (("user_factors", 9_000), ("item_factors", 20_000)):
        vectors = rng.random((count, 6)) ** 2
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        write_table(
            list(enumerate(vectors.tolist())), name, tmp_path / f"{name}.parquet"
        )
    write_table(
        [(key, key, 5.0, None) for key in range(9_000)],
        "interactions",
        tmp_path / "interactions.parquet",
    )

    baseline, repartitioned = (
        rows(
            run_query(
                create_isolated_session(spark, make_shuffle_config(count)),
                str(tmp_path),
            )
        )
        for count in (4, 32)
    )
    exact_pairs = {
        (row[0], row[2]) for row in rows(run_query(spark, str(tmp_path), recall=1.0))
    }
    assert baseline == repartitioned
    assert (
        promised <= np.mean([(row[0], row[2]) in exact_pairs for row in baseline]) < 1
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_approx_recommend_unseen_excludes_rated_products_and_meets_recall_target(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    seen = {(user, product) for user, product, _ in brute_force.read_pairs(data_dir)}
    users, products = (
        brute_force.read_vectors(data_dir, name)
        for name in ("user_factors", "item_factors")
    )
    exact = brute_force.best_matches(
        {user: users[user] for user, _ in seen if user in users}, products, 5, seen
    )

    actual = rows(recommending.approx_recommend_unseen(spark, data_dir))
    expected_ranks = [
        (user, rank + 1) for user in sorted(exact) for rank in range(len(exact[user]))
    ]
    assert [row[:2] for row in actual] == expected_ranks
    assert not any((user, product) in seen for user, _, product, _ in actual)
    assert all(
        score == pytest.approx(users[user] @ products[product])
        for user, _, product, score in actual
    )
    assert np.mean([score >= exact[user][-1][1] for user, _, _, score in actual]) >= 0.9


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_approx_similar_users_excludes_self_and_meets_recall_target(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    vectors = brute_force.read_vectors(data_dir, "user_factors")
    unit_vectors = {
        user: vector / np.linalg.norm(vector)
        for user, vector in vectors.items()
        if vector.any()
    }
    exact = brute_force.best_matches(
        unit_vectors, unit_vectors, 5, zip(unit_vectors, unit_vectors)
    )

    actual = rows(recommending.approx_similar_users(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (user, rank) for user in sorted(unit_vectors) for rank in range(1, 6)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for user, _, neighbor, cosine in actual:
        assert user != neighbor
        assert cosine == pytest.approx(unit_vectors[user] @ unit_vectors[neighbor])
    assert (
        np.mean([cosine >= exact[user][-1][1] - 1e-6 for user, _, _, cosine in actual])
        >= 0.8
    )


def test_recommend_unseen_scans_ratings_once_with_filter_pushdown_and_column_pruning(
    spark, sample
):
    plan = get_executed_plan(recommending.recommend_unseen(spark, sample))
    (scan,) = (
        line for line in plan.splitlines() if "FileScan" in line and "rating" in line
    )
    assert "IsNotNull(user_id)" in scan
    assert "rated_at" not in scan


def test_scores_are_rounded_half_to_even_without_reordering(spark):
    df = literal_rows(
        spark,
        [([(9, 0.03125), (4, 0.09375)],)],
        "recommendations array<struct<id:int,score:float>>",
    )
    assert rows(round_scores(df)) == [([(9, 0.0312), (4, 0.0938)],)]


def test_recommend_unseen_rejects_top_n_below_one(spark, odd):
    with pytest.raises(ValueError, match="top_n"):
        recommending.recommend_unseen(spark, odd, top_n=0)
