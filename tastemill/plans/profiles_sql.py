"""DuckDB reference SQL for the exact queries in ``profiles``."""

from tastemill.plans.common_sql import ACTIVE_CTE, PAIRS_CTE, TRIPLES_CTE

DATASET_SUMMARY = f"""
WITH {TRIPLES_CTE}, {ACTIVE_CTE}
SELECT count(DISTINCT reviewer_id) AS n_users, count(DISTINCT asin) AS n_products, count(*) AS n_interactions,
    avg(overall) AS mean_rating, min(overall) AS min_rating, max(overall) AS max_rating
FROM active
"""

SUMMARY_REPORT = f"""
WITH summary AS ({DATASET_SUMMARY})
SELECT 1 AS line_no, 'users' AS metric, printf('%,d', n_users) AS shown FROM summary
UNION ALL SELECT 2, 'products', printf('%,d', n_products) FROM summary
UNION ALL SELECT 3, 'interactions', printf('%,d', n_interactions) FROM summary
UNION ALL SELECT 4, 'mean_rating', coalesce(printf('%.2f', mean_rating), 'nan') FROM summary
"""

RATING_DISTRIBUTION = f"""
WITH {TRIPLES_CTE}, {ACTIVE_CTE}
SELECT overall AS rating, count(*) AS n_ratings FROM active GROUP BY overall
"""

TOP_PRODUCTS = f"""
WITH {TRIPLES_CTE}, {ACTIVE_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, asin)::INT AS rank, asin, count(*) AS n_ratings
FROM active GROUP BY asin QUALIFY rank <= 10
"""

_COUNT_AGGREGATES = "count(*) AS n_rows, count(DISTINCT reviewer_id) AS n_users, count(DISTINCT asin) AS n_products"

REVIEW_FUNNEL = f"""
WITH {TRIPLES_CTE}, {ACTIVE_CTE}
SELECT 1 AS stage_no, 'loaded' AS stage, {_COUNT_AGGREGATES} FROM reviews
UNION ALL SELECT 2, 'complete', {_COUNT_AGGREGATES} FROM reviews SEMI JOIN triples USING (reviewer_id, asin, overall)
UNION ALL SELECT 3, 'distinct', {_COUNT_AGGREGATES} FROM triples
UNION ALL SELECT 4, 'active_users', {_COUNT_AGGREGATES} FROM active_users
UNION ALL SELECT 5, 'active_products', {_COUNT_AGGREGATES} FROM active
"""

ACTIVITY_THRESHOLD_SWEEP = f"""
WITH {TRIPLES_CTE},
thresholds AS (SELECT unnest([1, 2, 3, 5, 10, 20]) AS min_count),
by_user AS (FROM triples, thresholds QUALIFY count(*) OVER (PARTITION BY min_count, reviewer_id) >= min_count),
by_product AS (FROM by_user QUALIFY count(*) OVER (PARTITION BY min_count, asin) >= min_count),
kept AS (SELECT *, count(*) OVER (PARTITION BY min_count, reviewer_id) < min_count AS is_below FROM by_product)
SELECT min_count, count(asin) AS n_rows, count(DISTINCT reviewer_id) AS n_users, count(DISTINCT asin) AS n_products,
    count(DISTINCT reviewer_id) FILTER (is_below) AS n_users_below
FROM thresholds LEFT JOIN kept USING (min_count) GROUP BY min_count
"""

REVIEW_GRAPH_COMPONENTS = f"""
WITH RECURSIVE {TRIPLES_CTE},
labelled AS (
    SELECT DISTINCT reviewer_id, asin, reviewer_id AS label, false AS is_stable FROM triples
    UNION ALL
    SELECT reviewer_id, asin, lowest, bool_and(lowest = label) OVER ()
    FROM (
        SELECT *, least(min(label) OVER (PARTITION BY reviewer_id), min(label) OVER (PARTITION BY asin)) AS lowest
        FROM labelled WHERE NOT is_stable
    )
)
SELECT label AS first_reviewer, count(DISTINCT reviewer_id) AS n_users, count(DISTINCT asin) AS n_products,
    count(*) AS n_pairs
FROM labelled WHERE is_stable GROUP BY label
"""

INTERACTION_COUNTS = f"""
WITH {PAIRS_CTE}
SELECT 'user' AS side, user_id AS id, count(*) AS n_rows, count(DISTINCT product_id) AS n_partners
FROM valid GROUP BY user_id
UNION ALL
SELECT 'product', product_id, count(*), count(DISTINCT user_id) FROM valid GROUP BY product_id
"""
