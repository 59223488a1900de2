import pytest

from tastemill.operators import sketches
from tastemill.plans import profiles
from tastemill.plans.profiles_sql import INTERACTION_COUNTS
from tests.support import connect_duckdb, rows

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "odd", "empty"])


@parametrize_datasets
def test_monthly_reach_is_within_five_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact = connect_duckdb(data_dir).execute("""
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT reviewer_id), count(DISTINCT asin)
        FROM (SELECT *, strftime(review_time, '%Y-%m') AS month FROM reviews)
        WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND month IS NOT NULL GROUP BY ROLLUP (month) ORDER BY 1
    """)
    for actual, expected in zip(
        rows(profiles.approx_monthly_reach(spark, data_dir)),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


@parametrize_datasets
def test_activity_quantiles_are_within_rank_error_bounds(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sql = f"SELECT side, list(n_partners ORDER BY n_partners) FROM ({INTERACTION_COUNTS}) GROUP BY side"
    exact = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    actual = rows(profiles.approx_activity_quantiles(spark, data_dir))
    assert len(actual) == 6 * len(exact)
    for side, quantile, activity, n_ids, max_activity in actual:
        assert (n_ids, max_activity) == (len(exact[side]), exact[side][-1])
        ranks = [rank for rank, value in enumerate(exact[side], 1) if value == activity]
        assert any(abs(rank - quantile * n_ids) <= 0.0005 * n_ids + 1 for rank in ranks)


def assert_frequent_items(actual, exact_counts):
    n = sum(exact_counts.values())
    assert {asin for asin, count in exact_counts.items() if count >= 0.005 * n} <= {
        row[0] for row in actual
    }
    for asin, estimate, total in actual:
        assert total == n
        assert exact_counts[asin] >= 0.004 * n
        assert abs(estimate - exact_counts[asin]) <= 0.001 * n


@parametrize_datasets
def test_popular_product_counts_are_within_error_bounds(request, spark, data):
    data_dir = request.getfixturevalue(data)
    counts = connect_duckdb(data_dir).execute(
        "SELECT asin, count(*) FROM reviews WHERE asin IS NOT NULL GROUP BY asin"
    )
    assert_frequent_items(
        rows(profiles.approx_popular_products(spark, data_dir)), dict(counts.fetchall())
    )


def test_frequent_products_are_not_evicted_by_rare_products(spark):
    # Fifty products are exactly at the frequency threshold, and all precede the rare products that could evict them.
    df = spark.range(0, 200_000, 1, 3).selectExpr(
        "string(if(id < 50000, id div 1000, id)) AS asin"
    )
    assert_frequent_items(
        rows(sketches.find_frequent_products(df)),
        dict(df.groupBy("asin").count().collect()),
    )
