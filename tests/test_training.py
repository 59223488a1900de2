import logging
import math
from collections import Counter

import numpy as np
import pytest

from tastemill.limits import TASK_ROWS
from tastemill.operators.als import AlsSettings, fit_model
from tastemill.operators.frames import literal_rows
from tastemill.operators.segments import cluster_vectors
from tastemill.operators.training import train_with_holdout
from tastemill.plans import training
from tastemill.plans.inputs import load_ratings_matrix
from tastemill.schemas import FACTORS_SCHEMA
from tests import brute_force
from tests.support import TINY_LIMITS, assert_same_rows, rows, create_isolated_session


@pytest.fixture(scope="module")
def overloaded(spark):
    """Return a session in which the rating counts of hot keys exceed the per-task row limit."""
    return create_isolated_session(
        spark, TINY_LIMITS | {TASK_ROWS.key: "30", "spark.sql.shuffle.partitions": "2"}
    )


def split_user_product_vectors(vectors_df):
    vector_rows = vectors_df.collect()
    return (
        {row.id: np.array(row.features) for row in vector_rows if row.side == side}
        for side in ("user", "product")
    )


def spread(pairs):
    return np.std([rating for _, _, rating in pairs])


def assert_users_are_optimal(pairs, user_factors, product_factors):
    assert (set(user_factors), set(product_factors)) == tuple(
        {pair[side] for pair in pairs} for side in (0, 1)
    )
    assert (
        min(
            vector.min()
            for factors in (user_factors, product_factors)
            for vector in factors.values()
        )
        >= 0
    )
    optimal_factors = brute_force.solve_factors(pairs, product_factors)
    histories = brute_force.group_rating_histories(pairs, product_factors)
    for user, history in histories.items():
        assert (
            brute_force.loss(user_factors[user], history)
            <= brute_force.loss(optimal_factors[user], history) + 1e-3
        )


def test_als_fit_yields_optimal_user_factors_and_low_rmse(spark, sample):
    pairs = brute_force.read_pairs(sample)
    factors_df = training.als_fit(spark, sample)
    user_factors, product_factors = split_user_product_vectors(factors_df)
    assert_users_are_optimal(pairs, user_factors, product_factors)
    assert (
        brute_force.compute_count_and_rmse(pairs, user_factors, product_factors)[1]
        < spread(pairs) / 2
    )
    expected_counts = Counter(
        key
        for user, product, _ in pairs
        for key in (("user", user), ("product", product))
    )
    assert {row[:2]: row[2] for row in rows(factors_df)} == expected_counts


@pytest.mark.parametrize("session", ["spark", "overloaded"])
def test_als_fit_handles_64_bit_ids_and_hot_keys(request, odd, session):
    factors_df = training.als_fit(
        request.getfixturevalue(session), odd, AlsSettings(rank=4, iterations=2)
    )
    assert_users_are_optimal(
        brute_force.read_pairs(odd), *split_user_product_vectors(factors_df)
    )


def test_model_is_independent_of_limits_and_partition_count(spark, sample):
    low_limit_conf = TINY_LIMITS | {
        TASK_ROWS.key: "1500",
        "spark.sql.shuffle.partitions": "3",
    }
    expected, actual = (
        rows(training.als_fit(session, sample))
        for session in (spark, create_isolated_session(spark, low_limit_conf))
    )
    assert_same_rows(actual, expected, tolerance=1e-4)


def test_implicit_fit_scores_positive_pairs_higher(spark, sample):
    positive_pairs = [
        (user, product)
        for user, product, rating in brute_force.read_pairs(sample)
        if rating > 0
    ]
    user_factors, product_factors = split_user_product_vectors(
        training.als_implicit_fit(spark, sample)
    )
    assert (set(user_factors), set(product_factors)) == tuple(
        map(set, zip(*positive_pairs))
    )
    positive_score_sum = sum(
        user_factors[user] @ product_factors[product]
        for user, product in positive_pairs
    )
    other_score_sum = (
        sum(user_factors.values()) @ sum(product_factors.values()) - positive_score_sum
    )
    assert (
        2
        * other_score_sum
        / (len(user_factors) * len(product_factors) - len(positive_pairs))
        < positive_score_sum / len(positive_pairs)
        < 1
    )


@pytest.mark.parametrize("session", ["spark", "overloaded"])
def test_implicit_user_factors_minimise_loss_over_all_products(request, odd, session):
    ratings_df = load_ratings_matrix(request.getfixturevalue(session), odd)
    user_factors, product_factors = split_user_product_vectors(
        fit_model(
            ratings_df, AlsSettings(rank=3, iterations=2, implicit=True, alpha=2)
        ).all_vectors()
    )
    clipped_ratings = {
        (user, product): max(rating, 0)
        for user, product, rating in brute_force.read_pairs(odd)
    }
    rating_matrix = np.array(
        [
            [clipped_ratings.get((user, product), 0) for product in product_factors]
            for user in user_factors
        ]
    )
    product_matrix = np.array(list(product_factors.values()))
    confidence = 1 + 2 * rating_matrix
    gram_matrices = np.einsum(
        "up,pi,pj->uij", confidence, product_matrix, product_matrix
    ) + 0.1 * (rating_matrix > 0).sum(1)[:, None, None] * np.eye(3)
    optimal_factors = brute_force.coordinate_descent(
        gram_matrices, (confidence * (rating_matrix > 0)) @ product_matrix
    )
    assert np.allclose(list(user_factors.values()), optimal_factors, atol=1e-3)


def test_holdout_predictions_are_null_only_for_cold_start_ids(spark, sample):
    predictions = rows(training.holdout_predictions(spark, sample))
    assert [row[:3] for row in predictions] == brute_force.to_sorted_float32_pairs(
        brute_force.read_pairs(sample)
    )
    train = [row for row in predictions if not row[3]]
    train_users, train_products = ({row[side] for row in train} for side in (0, 1))
    assert all(
        (row[4] is not None) == (row[0] in train_users and row[1] in train_products)
        for row in predictions
    )

    scored_rows = [row for row in predictions if row[4] is not None]
    train, test = (
        np.array([(row[2], row[4]) for row in scored_rows if row[3] == is_test])
        for is_test in (False, True)
    )
    train_rmse, test_rmse = (
        math.sqrt(np.mean(np.diff(split) ** 2)) for split in (train, test)
    )
    assert (
        train_rmse
        < test_rmse
        < 0.8 * math.sqrt(np.mean((test[:, 0] - train[:, 0].mean()) ** 2))
    )


def test_refit_covers_all_ids_and_has_lower_rmse_than_holdout(spark, sample):
    pairs = brute_force.read_pairs(sample)
    metrics = training.evaluate_and_refit(spark, sample).first()
    assert metrics.n_train + metrics.n_test == metrics.n_pairs == len(pairs)
    assert (metrics.model_users, metrics.model_products) == tuple(
        len({pair[side] for pair in pairs}) for side in (0, 1)
    )
    assert 0 < metrics.refit_rmse < metrics.holdout_rmse < 0.8 * spread(pairs)


def test_unscorable_holdout_warns_without_failing(spark, caplog):
    disjoint_ratings_df = spark.range(30).selectExpr(
        "id AS user_id", "id AS product_id", "float(3) AS rating"
    )
    with caplog.at_level(logging.WARNING, "tastemill"):
        result = train_with_holdout(disjoint_ratings_df, AlsSettings(iterations=1))
    assert (result.n_scored, result.holdout_rmse, result.model.users.count()) == (
        0,
        None,
        30,
    )
    assert "No RMSE" in caplog.text


def test_grid_search_marks_lowest_holdout_rmse_as_best(spark, sample):
    results = training.als_grid_search(spark, sample).collect()
    (best,) = (row for row in results if row.is_best)
    assert (
        best.holdout_rmse
        == min(row.holdout_rmse for row in results)
        < 0.8 * spread(brute_force.read_pairs(sample))
    )
    assert len({row.n_scored for row in results}) == 1
    for rank in (5, 10):
        sorted_by_rmse = sorted(
            (row for row in results if row.model_rank == rank),
            key=lambda row: row.train_rmse,
        )
        assert [row.reg_param for row in sorted_by_rmse] == [0.01, 0.1, 1]


def test_every_cross_validation_fold_beats_mean_baseline(spark, sample):
    fold_metrics = training.als_cross_validation(spark, sample).collect()
    n_pairs = len(brute_force.read_pairs(sample))
    assert [row.fold_no for row in fold_metrics] == [1, 2, 3, 4, 5]
    assert sum(row.n_test for row in fold_metrics) == n_pairs
    for row in fold_metrics:
        assert abs(row.n_test - n_pairs / 5) <= 2 * math.sqrt(n_pairs)
        assert 0 < row.rmse < 0.8 * row.baseline_rmse


def compute_expected_warm_start(data_dir, iterations):
    pairs = brute_force.read_pairs(data_dir)
    user_factors, product_factors = (
        brute_force.read_vectors(data_dir, name)
        for name in ("user_factors", "item_factors")
    )
    iteration_metrics = [
        brute_force.compute_count_and_rmse(pairs, user_factors, product_factors)
    ]
    for _ in range(iterations):
        user_factors |= brute_force.solve_factors(pairs, product_factors)
        product_factors |= brute_force.solve_factors(
            brute_force.swap_user_product(pairs), user_factors
        )
        iteration_metrics.append(
            brute_force.compute_count_and_rmse(pairs, user_factors, product_factors)
        )
    return iteration_metrics, user_factors, product_factors


def test_warm_start_matches_reference_implementation(spark, odd):
    expected = [
        (iteration, *metrics)
        for iteration, metrics in enumerate(compute_expected_warm_start(odd, 10)[0])
    ]
    assert_same_rows(
        rows(training.als_warm_start(spark, odd)), expected, tolerance=1e-6
    )


@pytest.mark.parametrize(("session", "data"), [("spark", "sample"), ("cramped", "odd")])
def test_fold_in_vectors_match_exact_solution(request, session, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    pairs = brute_force.read_pairs(data_dir)
    user_factors, product_factors = (
        brute_force.read_vectors(data_dir, name)
        for name in ("user_factors", "item_factors")
    )
    inputs_by_side = {
        "user": (user_factors, product_factors, pairs),
        "product": (
            product_factors,
            user_factors,
            brute_force.swap_user_product(pairs),
        ),
    }
    for side, (existing_factors, fixed_factors, side_pairs) in inputs_by_side.items():
        new_id_pairs = [pair for pair in side_pairs if pair[0] not in existing_factors]
        histories = brute_force.group_rating_histories(new_id_pairs, fixed_factors)
        for key, vector in brute_force.solve_factors(
            new_id_pairs, fixed_factors
        ).items():
            expected.append(
                (
                    side,
                    key,
                    len(histories[key][1]),
                    vector.tolist(),
                    float(brute_force.loss(vector, histories[key])),
                )
            )
    actual_df = training.fold_in_new_ids(request.getfixturevalue(session), data_dir)
    assert_same_rows(rows(actual_df), expected, tolerance=1e-5)


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(spark, sample):
    user_factors = brute_force.read_vectors(sample, "user_factors")
    assignments = rows(training.user_taste_segments(spark, sample))
    assert [row[0] for row in assignments] == sorted(user_factors)
    centroids = np.array(
        [
            centroid
            for _, centroid in sorted({(row[1], tuple(row[2])) for row in assignments})
        ]
    )
    points = np.array([user_factors[row[0]] for row in assignments])
    segments = np.array([row[1] for row in assignments])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert len(centroids) == 8
    assert (sq_distances.argmin(1) == segments).all()
    assert np.allclose(sq_distances.min(1), [row[3] for row in assignments])
    assert all(
        np.linalg.norm(points[segments == segment].mean(0) - centroids[segment]) < 0.1
        for segment in range(8)
    )
    assert sq_distances.min(1).sum() < ((points - points.mean(0)) ** 2).sum() / 2


@pytest.mark.parametrize("n_distinct", [0, 1, 3, 8])
def test_low_cardinality_input_gets_one_segment_per_distinct_vector(spark, n_distinct):
    vectors = [[10.0**-exponent, 0.0] for exponent in range(n_distinct)]
    assignments = cluster_vectors(
        literal_rows(
            spark, list(enumerate(vectors + vectors[:1] * 200)), FACTORS_SCHEMA
        )
    ).collect()
    assert len({row.segment for row in assignments}) == n_distinct
    assert all(row.sq_distance < 1e-18 for row in assignments)


@pytest.mark.parametrize(
    "setting",
    [{"rank": 0}, {"iterations": 0}, {"reg_param": -1}, {"reg_param": math.nan}],
)
def test_invalid_als_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        AlsSettings(**setting)


def test_als_fit_raises_on_empty_ratings(spark, empty):
    with pytest.raises(ValueError, match="no valid rating"):
        training.als_fit(spark, empty)
