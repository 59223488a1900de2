"""DuckDB reference SQL for the bias baseline in ``training``. The factor models cannot be expressed in SQL."""

from tastemill.plans.common_sql import PAIRS_CTE

_ITERATION_CTES = ",".join(f"""
products_{step} AS MATERIALIZED (
    SELECT product_id, count(*) AS n_pairs, sum(deviation - bias) / (count(*) + 5) AS bias
    FROM centred JOIN users_{step - 1} USING (user_id) GROUP BY product_id
),
users_{step} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_pairs, sum(deviation - bias) / (count(*) + 5) AS bias
    FROM centred JOIN products_{step} USING (product_id) GROUP BY user_id
)""" for step in range(1, 11))

BIAS_BASELINE = f"""
WITH {PAIRS_CTE},
overall AS (SELECT avg(rating) AS mean FROM pairs),
centred AS MATERIALIZED (SELECT user_id, product_id, rating - mean AS deviation FROM pairs, overall),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM pairs),
{_ITERATION_CTES}
SELECT 'user' AS side, user_id AS id, n_pairs, mean + bias AS baseline FROM users_10, overall
UNION ALL
SELECT 'product', product_id, n_pairs, mean + bias FROM products_10, overall
"""
