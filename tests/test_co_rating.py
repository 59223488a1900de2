import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tastemill.operators import co_rating
from tastemill.operators.frames import literal_rows
from tests.support import assert_same_rows, rows


def compute_expected_pairs(pairs, top_n, min_co_raters):
    users_by_product = defaultdict(set)
    for user, product in pairs:
        users_by_product[product].add(user)
    for product, users in users_by_product.items():
        candidates = [
            (
                other_id,
                len(users & other_users),
                len(users & other_users) / len(users | other_users),
            )
            for other_id, other_users in users_by_product.items()
        ]
        candidates = [
            candidate
            for candidate in candidates
            if candidate[0] != product and candidate[1] >= min_co_raters
        ]
        for rank, candidate in enumerate(
            sorted(candidates, key=lambda c: (-c[2], c[0]))[:top_n], 1
        ):
            yield product, rank, *candidate


@pytest.mark.parametrize(
    ("session", "min_both", "tile_side", "max_heavy_users"),
    [
        ("spark", 3, 12, 100),
        ("spark", 1, 12, 2),
        ("spark", 2, 1, 500),
        ("cramped", 3, 7, 5),
    ],
)
def test_co_rated_products_are_exact_with_many_heavy_users(
    request, session, min_both, tile_side, max_heavy_users
):
    rng = random.Random(min_both)
    history_sizes = [
        90,
        90,
        88,
        70,
        40,
        40,
        25,
        14,
        *(rng.randint(1, 8) for _ in range(90)),
    ]
    pairs = [
        (user, product)
        for user, size in enumerate(history_sizes)
        for product in rng.sample(range(90), size)
    ]
    pairs_df = literal_rows(
        request.getfixturevalue(session), pairs, "user_id bigint, product_id bigint"
    )
    result_df = co_rating.find_co_rated_products(
        pairs_df, 4, min_both, tile_side, max_heavy_users
    )
    assert_same_rows(rows(result_df), list(compute_expected_pairs(pairs, 4, min_both)))


@pytest.fixture
def made(monkeypatch):
    """Capture the product-pair DataFrames generated for regular and heavy users."""
    pair_dfs = []
    for name in ("_meetings", "_heavy_partners"):
        original = getattr(co_rating, name)
        monkeypatch.setattr(
            co_rating,
            name,
            lambda *args, original=original: pair_dfs.append(original(*args))
            or pair_dfs[-1],
        )
    return pair_dfs


def test_users_rating_random_half_of_catalog_generate_few_pairs(
    spark, made, monkeypatch
):
    monkeypatch.setattr(co_rating, "_BLOCK_PRODUCTS", 150)
    rng, catalog = random.Random(0), range(600)
    popularity = [1 / (product + 1) for product in catalog]
    histories = [rng.sample(catalog, 300) for _ in range(20)]
    histories += [set(rng.choices(catalog, popularity, k=6)) for _ in range(1_500)]
    pairs = [
        (user, product) for user, history in enumerate(histories) for product in history
    ]
    result_df = co_rating.find_co_rated_products(
        literal_rows(spark, pairs, "user_id bigint, product_id bigint")
    )
    assert_same_rows(rows(result_df), list(compute_expected_pairs(pairs, 5, 3)))
    assert sum(df.count() for df in made) < 0.05 * sum(
        math.comb(len(history), 2) for history in histories
    )


def test_pair_count_is_linear_when_users_rate_entire_catalog(spark, made):
    n_products = 20_000
    pairs_df = spark.range(5 * n_products).selectExpr(
        "id % 5 AS user_id", "id div 5 AS product_id"
    )
    stats = (
        co_rating.find_co_rated_products(pairs_df)
        .agg(F.count("*"), F.min("jaccard"), F.max("other_id"))
        .first()
    )
    assert tuple(stats) == (5 * n_products, 1.0, 5)
    assert sum(df.count() for df in made) <= 20 * n_products
