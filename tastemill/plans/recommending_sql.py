"""DuckDB reference SQL for the exact queries in ``recommending``. All pairs are scored by brute force."""

from tastemill.plans.common_sql import (
    ALL_SCORES_CTE,
    PAIRS_CTE,
    SERVED_CTE,
    VECTORS_CTE,
)

TOP_UNSEEN_CTE = f"""{PAIRS_CTE}, {ALL_SCORES_CTE},
best_unseen AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank, product_id, score
    FROM scores ANTI JOIN pairs USING (user_id, product_id) QUALIFY rank <= 5
)"""

_COSINES_CTE = f"""{VECTORS_CTE},
directed AS (FROM product_vectors WHERE list_dot_product(p, p) > 0),
cosines AS (
    SELECT a.product_id, b.product_id AS other_id, list_cosine_similarity(a.p, b.p) AS cosine
    FROM directed AS a JOIN directed AS b ON a.product_id <> b.product_id
)"""

RECOMMEND_UNSEEN = f"""
WITH {TOP_UNSEEN_CTE}
SELECT user_id, rank::INT AS rank, product_id, score FROM best_unseen SEMI JOIN pairs USING (user_id)
"""

EXPORT_RECOMMENDATIONS = f"""
WITH {TOP_UNSEEN_CTE},
lists AS (
    SELECT user_id,
        list(struct_pack(product_id, score := round_even(score::DOUBLE * 10000, 0) / 10000) ORDER BY rank) AS entries
    FROM best_unseen GROUP BY user_id
)
SELECT user_id, coalesce(entries, []) AS recommendations
FROM (SELECT DISTINCT user_id FROM pairs) LEFT JOIN lists USING (user_id)
"""

TOP_CANDIDATES = f"""
WITH {ALL_SCORES_CTE},
best AS (FROM scores QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) <= 10),
lists AS (
    SELECT user_id, list(struct_pack(product_id, score) ORDER BY score DESC, product_id) AS entries
    FROM best GROUP BY user_id
)
SELECT user_id, coalesce(entries, []) AS candidates FROM user_vectors LEFT JOIN lists USING (user_id)
"""

CANDIDATE_BUDGET = f"""
WITH {PAIRS_CTE}
SELECT *, least(model_products, 5 + max_history) AS budget
FROM (SELECT count(*) AS model_products FROM item_factors),
    (SELECT coalesce(max(n), 0) AS max_history FROM (SELECT count(*) AS n FROM pairs GROUP BY user_id))
"""

COLD_START_FALLBACK = f"""
WITH {PAIRS_CTE},
cold AS (
    SELECT user_id FROM pairs UNION SELECT user_id FROM lookups WHERE user_id IS NOT NULL
    EXCEPT SELECT id FROM user_factors
),
popular AS (SELECT product_id, count(*) AS n_raters FROM pairs GROUP BY product_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_raters DESC, product_id)::INT AS rank,
    product_id, n_raters
FROM (FROM cold, popular) ANTI JOIN pairs USING (user_id, product_id) QUALIFY rank <= 5
"""

TOP_USERS_PER_PRODUCT = f"""
WITH {PAIRS_CTE}, {ALL_SCORES_CTE}
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, user_id)::INT AS rank, user_id, score
FROM scores ANTI JOIN pairs USING (user_id, product_id) QUALIFY rank <= 5
"""

SIMILAR_PRODUCTS = f"""
WITH {_COSINES_CTE}
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY round(cosine, 12) DESC, other_id)::INT AS rank,
    other_id AS similar_id, cosine
FROM cosines QUALIFY rank <= 5
"""

CO_RATED_PRODUCTS = f"""
WITH {PAIRS_CTE},
sized AS (SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS n FROM pairs),
shared AS (
    SELECT a.product_id, b.product_id AS other_id, count(*) AS n_both, n_both / (a.n + b.n - n_both) AS jaccard
    FROM sized AS a JOIN sized AS b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n HAVING n_both >= 3
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY jaccard DESC, other_id)::INT AS rank,
    other_id, n_both, jaccard
FROM shared QUALIFY rank <= 5
"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {PAIRS_CTE}, {SERVED_CTE}, {_COSINES_CTE},
closest AS (
    FROM served_pairs
    JOIN (SELECT user_id, product_id AS other_id FROM pairs) USING (user_id)
    JOIN cosines USING (product_id, other_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY round(cosine, 12) DESC, other_id) = 1
)
SELECT user_id, product_id, other_id AS because_of, cosine
FROM served_pairs LEFT JOIN closest USING (user_id, product_id)
"""
