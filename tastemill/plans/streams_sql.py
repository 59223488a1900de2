"""DuckDB reference SQL for the final output of the queries in ``streams``, computed in batch over the full tables."""

from tastemill.plans.common_sql import (
    ACTIVE_CTE,
    DELIVERED_CTE,
    EXPORTED_CTE,
    PAIRS_CTE,
    SERVED_CTE,
    TRIPLES_CTE,
    VECTORS_CTE,
)
from tastemill.plans.recommending_sql import TOP_UNSEEN_CTE

STREAM_INGEST_REVIEWS = f"""
WITH {DELIVERED_CTE}
SELECT reviewer_id AS user_id, asin AS product_id, overall AS rating FROM delivered
"""

STREAM_ACTIVE_USERS = f"WITH {TRIPLES_CTE}, {ACTIVE_CTE} SELECT * FROM active_users"

STREAM_DAILY_REVIEW_STATS = """
SELECT review_time::DATE AS review_date, count(*) AS n_reviews, avg(overall) AS mean_rating,
    count(*) FILTER (received_at > review_time + INTERVAL 24 HOURS) AS n_late
FROM reviews WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND NOT isnan(overall) AND review_time IS NOT NULL
GROUP BY review_date
"""

STREAM_RATINGS_MATRIX = f"""
WITH {PAIRS_CTE}
SELECT user_id, product_id, rating::FLOAT AS rating, n_rows, rated_at::DATE AS last_rated_on FROM pairs
"""

STREAM_TOP_PRODUCTS = f"""
WITH {PAIRS_CTE},
counts AS (
    SELECT date_trunc('week', rated_at)::DATE AS week_start, product_id, count(*) AS n_ratings
    FROM valid WHERE rated_at IS NOT NULL GROUP BY ALL
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY n_ratings DESC, product_id)::INT AS rank,
    product_id, n_ratings
FROM counts QUALIFY rank <= 10
"""

STREAM_MODEL_ERROR = f"""
WITH {PAIRS_CTE}, {VECTORS_CTE}
SELECT rated_at::DATE AS rated_on, count(*) AS n_ratings, count(*) FILTER (u IS NULL OR p IS NULL) AS n_cold,
    sqrt(avg((rating - list_dot_product(u, p)) ** 2)) AS rmse
FROM valid LEFT JOIN user_vectors USING (user_id) LEFT JOIN product_vectors USING (product_id)
WHERE rated_at IS NOT NULL GROUP BY rated_on
"""

STREAM_SERVING_UPSERT = (
    f"WITH {EXPORTED_CTE} SELECT user_id, line_id, recommendations FROM newest"
)

STREAM_RETIRE_SEEN = f"""
WITH {PAIRS_CTE}, {SERVED_CTE},
histories AS (SELECT user_id, list(product_id) AS rated FROM pairs GROUP BY user_id),
retired AS (
    SELECT user_id, entries, [e FOR e IN entries IF NOT coalesce(list_contains(rated, e.product_id), false)] AS kept
    FROM served LEFT JOIN histories USING (user_id)
)
SELECT user_id, kept AS recommendations, (len(entries) - len(kept))::INT AS n_removed FROM retired
"""

STREAM_RECOMMEND_ON_REQUEST = f"""
WITH {TOP_UNSEEN_CTE},
lists AS (SELECT user_id, list(product_id ORDER BY rank) AS products FROM best_unseen GROUP BY user_id)
SELECT request_id, user_id, u IS NOT NULL AS user_known, coalesce(products, []) AS product_ids
FROM (SELECT DISTINCT * FROM lookups) LEFT JOIN user_vectors USING (user_id) LEFT JOIN lists USING (user_id)
"""

STREAM_LOOKUP_CONVERSIONS = f"""
WITH {PAIRS_CTE}, {SERVED_CTE}
SELECT DISTINCT request_id, product_id, user_id
FROM lookups JOIN served_pairs USING (user_id) JOIN valid USING (user_id, product_id)
WHERE rated_at > requested_at AND rated_at <= requested_at + INTERVAL 168 HOURS
"""
