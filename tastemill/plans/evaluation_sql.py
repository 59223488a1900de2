"""DuckDB reference SQL for the queries in ``evaluation``."""

from tastemill.plans.common_sql import (
    ALL_SCORES_CTE,
    LEAVE_LAST_OUT_CTE,
    PAIRS_CTE,
    VECTORS_CTE,
)

_PREDICTED_CTE = f"""{PAIRS_CTE}, {VECTORS_CTE},
predicted AS (
    SELECT *, list_dot_product(u, p) AS prediction
    FROM pairs LEFT JOIN user_vectors USING (user_id) LEFT JOIN product_vectors USING (product_id)
)"""

_ERROR_AGGREGATES = "count(*) AS n_pairs, count(prediction) AS n_scored, sqrt(avg((rating - prediction) ** 2)) AS rmse"

PREDICT_RATINGS = f"""
WITH {_PREDICTED_CTE}
SELECT user_id, product_id, rating::FLOAT AS rating, prediction::FLOAT AS prediction
FROM predicted WHERE prediction IS NOT NULL
"""

EVALUATE_RMSE = f"WITH {_PREDICTED_CTE} SELECT {_ERROR_AGGREGATES} FROM predicted"

RMSE_BY_HISTORY_SIZE = f"""
WITH {_PREDICTED_CTE}
SELECT (2 ** floor(log2(history)))::BIGINT AS history_from, count(DISTINCT user_id) AS n_users, {_ERROR_AGGREGATES}
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS history FROM predicted) GROUP BY history_from
"""

COLD_START_REPORT = f"""
WITH {_PREDICTED_CTE}
SELECT user_known, product_known, count(user_id) AS n_pairs, count(DISTINCT user_id) AS n_users,
    count(DISTINCT product_id) AS n_products
FROM (VALUES (true, true), (true, false), (false, true), (false, false)) AS kinds(user_known, product_known)
LEFT JOIN predicted ON user_known = (u IS NOT NULL) AND product_known = (p IS NOT NULL)
GROUP BY user_known, product_known
"""

NEXT_PRODUCT_HIT_RATE = f"""
WITH {PAIRS_CTE}, {LEAVE_LAST_OUT_CTE}, {ALL_SCORES_CTE},
history AS (FROM last_out WHERE NOT is_test),
hidden AS (FROM last_out SEMI JOIN user_vectors USING (user_id) WHERE is_test),
popular AS (SELECT product_id, count(*) AS n FROM history GROUP BY product_id),
candidates AS (
    SELECT 'model' AS method, user_id, product_id, score::DOUBLE AS score FROM scores
    UNION ALL
    SELECT 'popularity', user_id, popular.product_id, n FROM hidden, popular
),
listed AS (
    SELECT *, row_number() OVER (PARTITION BY method, user_id ORDER BY score DESC, product_id) AS rank
    FROM candidates ANTI JOIN history USING (user_id, product_id) QUALIFY rank <= 5
)
SELECT method, count(user_id) AS n_users, count(rank) AS n_hits, n_hits / nullif(n_users, 0) AS hit_rate,
    coalesce(sum(1 / rank), 0) / nullif(n_users, 0) AS mrr
FROM (VALUES ('model'), ('popularity')) AS methods(method)
LEFT JOIN hidden ON true
LEFT JOIN listed USING (method, user_id, product_id)
GROUP BY method
"""
