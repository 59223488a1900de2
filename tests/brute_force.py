"""Brute-force reference implementations of the numerical operators, used to compute expected test results."""

from collections import defaultdict

import numpy as np

from tastemill.plans.common_sql import PAIRS_CTE
from tests.support import connect_duckdb

Vectors = dict[int, np.ndarray]


def read_pairs(data_dir: str) -> list[tuple[int, int, float]]:
    return (
        connect_duckdb(data_dir)
        .execute(f"WITH {PAIRS_CTE} SELECT user_id, product_id, rating FROM pairs")
        .fetchall()
    )


def to_sorted_float32_pairs(pairs: list[tuple]) -> list[tuple]:
    """Return the pairs sorted, with ratings rounded to float32 precision."""
    return sorted(
        (user, product, float(np.float32(rating))) for user, product, rating in pairs
    )


def read_vectors(data_dir: str, table: str) -> Vectors:
    return {
        key: np.array(features)
        for key, features in connect_duckdb(data_dir)
        .execute(f"FROM {table}")
        .fetchall()
    }


def swap_user_product(pairs: list[tuple]) -> list[tuple]:
    return [(product, user, rating) for user, product, rating in pairs]


def best_matches(
    queries: Vectors, targets: Vectors, k: int, excluded=()
) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(list(targets))
    matrix = np.array(list(targets.values()), float)
    excluded_by_query = defaultdict(list)
    for query, target in excluded:
        excluded_by_query[query].append(target)
    top_k = {}
    for query, vector in queries.items():
        scores = (matrix @ vector).astype(np.float32)
        order = np.lexsort((ids, -scores))
        top_k[query] = [
            (int(ids[i]), float(scores[i]))
            for i in order[~np.isin(ids[order], excluded_by_query[query])][:k]
        ]
    return top_k


def coordinate_descent(grams: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise each ``x'Ax - 2b'x`` subject to ``x >= 0``, updating one coordinate at a time until convergence."""
    x = np.zeros_like(targets)
    while True:
        x_prev = x.copy()
        for i in range(x.shape[1]):
            x[:, i] = np.maximum(
                0, x[:, i] + (targets[:, i] - (grams[:, i] * x).sum(1)) / grams[:, i, i]
            )
        if np.abs(x - x_prev).max() < 1e-11:
            return x


def group_rating_histories(
    pairs: list[tuple], fixed_factors: Vectors
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group pairs by their first id into (fixed factors, ratings) arrays, skipping pairs with no fixed factor."""
    histories = defaultdict(list)
    for entity_id, fixed_id, rating in pairs:
        if fixed_id in fixed_factors:
            histories[entity_id].append((fixed_factors[fixed_id], rating))
    return {
        entity_id: tuple(map(np.array, zip(*history)))
        for entity_id, history in histories.items()
    }


def solve_factors(
    pairs: list[tuple], fixed_factors: Vectors, reg_param: float = 0.1
) -> Vectors:
    histories = group_rating_histories(pairs, fixed_factors)
    grams = np.array(
        [
            y.T @ y / len(r) + reg_param * np.eye(y.shape[1])
            for y, r in histories.values()
        ]
    )
    return dict(
        zip(
            histories,
            coordinate_descent(
                grams, np.array([y.T @ r / len(r) for y, r in histories.values()])
            ),
        )
    )


def loss(
    vector: np.ndarray, history: tuple[np.ndarray, np.ndarray], reg_param: float = 0.1
) -> float:
    return (
        np.mean((history[1] - history[0] @ vector) ** 2) + reg_param * vector @ vector
    )


def compute_count_and_rmse(
    pairs: list[tuple], users: Vectors, products: Vectors
) -> tuple[int, float]:
    residuals = [
        rating - users[u] @ products[p]
        for u, p, rating in pairs
        if u in users and p in products
    ]
    return len(residuals), float(np.sqrt(np.mean(np.square(residuals))))
