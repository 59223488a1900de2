"""DuckDB reference SQL for the queries in ``serving``."""

from tastemill.plans.common_sql import EXPORTED_CTE, PAIRS_CTE, SERVED_CTE

LOAD_SERVING_TABLE = (
    f"WITH {EXPORTED_CTE} SELECT user_id, recommendations FROM exported"
)

UPSERT_SERVING_TABLE = f"""
WITH {SERVED_CTE}, {EXPORTED_CTE}
SELECT user_id, coalesce(newest.recommendations, entries) AS recommendations,
    CASE WHEN store_id IS NULL THEN 'inserted' WHEN line_id IS NULL THEN 'kept' ELSE 'replaced' END AS action
FROM served FULL JOIN newest USING (user_id)
"""

SERVING_REFRESH_DIFF = f"""
WITH {SERVED_CTE}, {EXPORTED_CTE},
compared AS (
    SELECT user_id, store_id, line_id,
        [e.product_id FOR e IN coalesce(entries, []) IF e.product_id IS NOT NULL] AS earlier,
        [e.product_id FOR e IN coalesce(newest.recommendations, [])] AS later
    FROM served FULL JOIN newest USING (user_id)
),
counted AS (
    SELECT *, (list_unique(earlier) + list_unique(later) - list_unique(earlier || later))::INT AS n_kept,
        (list_unique(later) - n_kept)::INT AS n_added, (list_unique(earlier) - n_kept)::INT AS n_dropped
    FROM compared
)
SELECT user_id,
    CASE WHEN store_id IS NULL THEN 'added' WHEN line_id IS NULL THEN 'removed' WHEN earlier = later THEN 'same'
        WHEN n_added + n_dropped = 0 THEN 'reordered' ELSE 'changed' END AS status,
    n_kept, n_added, n_dropped
FROM counted
"""

CONFORM_DOCUMENTS = f"""
WITH {SERVED_CTE}
SELECT user_id, recommendations FROM documents WHERE is_sound AND user_id IS NOT NULL
"""

_RESPONSES_CTE = f"""{SERVED_CTE},
answered AS (
    SELECT *, CASE WHEN store_id IS NULL THEN 'not_found' WHEN is_sound THEN 'ok' ELSE 'invalid' END AS status
    FROM (SELECT DISTINCT * FROM lookups) LEFT JOIN served USING (user_id)
)"""

LOOKUP_RECOMMENDATIONS = f"""
WITH {_RESPONSES_CTE}
SELECT request_id, user_id, status, CASE WHEN status = 'ok' THEN recommendations END AS recommendations FROM answered
"""

LOOKUP_HIT_RATE = f"""
WITH {_RESPONSES_CTE}
SELECT requested_at::DATE AS request_date, count(*) AS n_requests,
    count(*) FILTER (status = 'not_found') AS n_not_found,
    count(*) FILTER (status = 'invalid') AS n_invalid,
    count(*) FILTER (status = 'ok' AND len(entries) = 0) AS n_empty,
    count(*) FILTER (status = 'ok' AND len(entries) > 0) AS n_answered,
    n_answered / n_requests AS hit_rate
FROM answered GROUP BY request_date
"""

LIST_RECOMMENDATIONS = f"""
WITH {SERVED_CTE}
SELECT row_number() OVER (ORDER BY user_id, store_id)::INT AS doc_no, user_id, recommendations
FROM documents WHERE is_sound AND user_id IS NOT NULL QUALIFY doc_no <= 100
"""

SERVING_STATS = f"""
WITH {SERVED_CTE},
first_ten AS (FROM stored_docs ORDER BY user_id NULLS LAST, store_id LIMIT 10)
SELECT (SELECT count(*) FROM stored_docs) AS total_users,
    round_even(coalesce(avg(coalesce(score, 0)), 0), 2) AS avg_score_sample, 'recommendations' AS collection_name
FROM stored_entries SEMI JOIN first_ten USING (store_id)
"""

LIST_SERVED_USERS = f"""
WITH {SERVED_CTE}
SELECT user_id, n_documents, len(entries)::INT AS list_size, generated_at
FROM served JOIN (SELECT user_id, count(*) AS n_documents FROM stored_docs GROUP BY user_id) USING (user_id)
"""

FLATTEN_RECOMMENDATIONS = f"WITH {SERVED_CTE} SELECT store_id, rank, user_id, product_id, score FROM stored_entries"

RECOMMENDATIONS_BY_PRODUCT = f"""
WITH {SERVED_CTE},
offers AS (
    SELECT user_id, product_id, max(score) AS score FROM served_entries
    WHERE product_id IS NOT NULL AND isfinite(score) GROUP BY user_id, product_id
)
SELECT product_id, count(*) AS n_users, avg(score) AS mean_score,
    list(user_id ORDER BY score DESC, user_id)[1:10] AS top_users
FROM offers GROUP BY product_id
"""

_CANDIDATES_CTE = f"""{SERVED_CTE}, {PAIRS_CTE},
candidates AS (
    SELECT user_id, product_id, max(score) AS score FROM stored_entries
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(score) GROUP BY user_id, product_id
),
unseen AS (FROM candidates ANTI JOIN pairs USING (user_id, product_id))"""

EXCLUDE_SEEN = f"WITH {_CANDIDATES_CTE} SELECT * FROM unseen"

TOP_N_PER_USER = f"""
WITH {_CANDIDATES_CTE}
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id)::INT AS rank
FROM candidates QUALIFY rank <= 5
"""

RERANK_STORED_LISTS = f"""
WITH {_CANDIDATES_CTE},
lists AS (
    SELECT user_id, list(struct_pack(product_id, score) ORDER BY score DESC, product_id)[1:5] AS best
    FROM unseen GROUP BY user_id
)
SELECT user_id, coalesce(best, []) AS recommendations FROM served LEFT JOIN lists USING (user_id)
"""

AUDIT_STORED_LISTS = f"""
WITH {SERVED_CTE}, {PAIRS_CTE},
repeating AS (
    SELECT store_id FROM stored_entries GROUP BY store_id HAVING count(product_id) > count(DISTINCT product_id)
),
rising AS (
    SELECT store_id FROM stored_entries WHERE isfinite(score)
    QUALIFY score > lag(score) OVER (PARTITION BY store_id ORDER BY rank)
),
rated AS (
    SELECT store_id, count(DISTINCT product_id) AS n FROM stored_entries JOIN valid USING (user_id, product_id)
    WHERE coalesce(rated_at::DATE < generated_at, true) GROUP BY store_id
)
SELECT store_id, count(user_id) OVER (PARTITION BY user_id) > 1 AS repeated_user, len(entries) > 5 AS too_long,
    store_id IN (FROM repeating) AS repeated_product, store_id IN (FROM rising) AS out_of_order,
    coalesce(n, 0)::INT AS n_already_rated
FROM documents LEFT JOIN rated USING (store_id)
"""

SCORE_STATS_BY_RANK = f"""
WITH {SERVED_CTE}
SELECT rank, count(*) AS n_entries, count(finite) AS n_scores, avg(finite) AS mean_score, min(finite) AS min_score,
    max(finite) AS max_score
FROM (SELECT rank, CASE WHEN isfinite(score) THEN score END AS finite FROM stored_entries) GROUP BY rank
"""

CATALOG_COVERAGE = f"""
WITH {SERVED_CTE},
exposures AS (SELECT product_id AS id, count(*) AS exposure FROM served_pairs GROUP BY product_id),
ordered AS (
    SELECT coalesce(exposure, 0) AS x, row_number() OVER (ORDER BY x) AS i, count(*) OVER () AS n
    FROM item_factors LEFT JOIN exposures USING (id)
)
SELECT count(*) AS n_catalog, count(*) FILTER (x > 0) AS n_covered,
    (SELECT count(*) FROM exposures ANTI JOIN item_factors USING (id)) AS n_unknown,
    n_covered / nullif(n_catalog, 0) AS coverage, sum((2 * i - n - 1) * x) / nullif(n_catalog * sum(x), 0) AS gini
FROM ordered
"""

SERVED_RANKING_METRICS = f"""
WITH {SERVED_CTE}, {PAIRS_CTE},
relevant AS (
    SELECT DISTINCT user_id, product_id FROM valid JOIN served USING (user_id) WHERE rated_at::DATE > generated_at
),
places AS (SELECT user_id, product_id, min(rank) AS place FROM served_entries WHERE rank <= 5 GROUP BY ALL),
users AS (
    SELECT user_id, count(*) AS n_relevant, count(place)::INT AS n_hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM relevant LEFT JOIN places USING (user_id, product_id) GROUP BY user_id
)
SELECT user_id, n_relevant, n_hits, n_hits / 5 AS precision_at_5, n_hits / n_relevant AS recall_at_5,
    gain / list_sum([1 / log2(i + 2) FOR i IN range(least(5, n_relevant))]) AS ndcg_at_5
FROM users
"""
