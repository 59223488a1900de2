"""DuckDB reference SQL for the queries in ``cleaning``."""

from tastemill.plans.common_sql import ACTIVE_CTE, DELIVERED_CTE, TRIPLES_CTE

_ENCODE_QUERY = """
SELECT dense_rank() OVER (ORDER BY reviewer_id) - 1 AS user_id, dense_rank() OVER (ORDER BY asin) - 1 AS product_id,
    overall AS rating
FROM active
"""

CLEAN_REVIEWS = (
    f"WITH {DELIVERED_CTE}, triples AS (FROM delivered), {ACTIVE_CTE} {_ENCODE_QUERY}"
)

ENCODE_IDS = f"WITH {TRIPLES_CTE}, {ACTIVE_CTE} {_ENCODE_QUERY}"

SCAN_REVIEWS_JSONL = f"""
WITH {DELIVERED_CTE}
SELECT line_id,
    CASE WHEN review IS NULL THEN 'malformed'
        WHEN reviewer_id IS NULL OR asin IS NULL OR overall IS NULL THEN 'incomplete' ELSE 'ok' END AS status,
    reviewer_id AS user_id, asin AS product_id, overall AS rating
FROM parsed_reviews
"""

LIMIT_INGEST = r"""
SELECT row_number() OVER (ORDER BY line_id) AS row_no, line_id, file_name, line
FROM review_lines WHERE regexp_matches(line, '\S') QUALIFY row_no <= 1000000
"""

UNION_REVIEW_BATCHES = f"""
WITH {DELIVERED_CTE}
SELECT 'archive' AS batch, reviewer_id, asin, CASE WHEN NOT isnan(overall) THEN overall END AS overall, verified,
    NULL AS vote, received_at::DATE AS received_on
FROM reviews
UNION ALL
SELECT file_name, reviewer_id, asin, overall, (review ->> 'verified')::BOOLEAN, review ->> 'vote', NULL
FROM parsed_reviews WHERE review IS NOT NULL
"""

DEDUP_REVIEWS = """
SELECT reviewer_id AS user_id, asin AS product_id, overall AS rating, count(*) AS copies FROM reviews
WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND NOT isnan(overall) GROUP BY ALL
"""

FILTER_ACTIVE_USERS = f"WITH {TRIPLES_CTE}, {ACTIVE_CTE} SELECT * FROM active_users"

FILTER_ACTIVE_REVIEWS = f"WITH {TRIPLES_CTE}, {ACTIVE_CTE} SELECT * FROM active"

K_CORE_REVIEWS = f"""
WITH RECURSIVE {TRIPLES_CTE},
peeled AS (
    SELECT *, false AS is_stable FROM triples
    UNION ALL
    SELECT reviewer_id, asin, overall, bool_and(is_strong) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY reviewer_id), count(*) OVER (PARTITION BY asin)) >= 5 AS is_strong
        FROM peeled WHERE NOT is_stable
    )
    QUALIFY is_strong
)
SELECT reviewer_id, asin, overall FROM peeled WHERE is_stable
"""

BUILD_ID_DICTIONARIES = f"""
WITH {TRIPLES_CTE}, {ACTIVE_CTE}
SELECT side, raw_id, row_number() OVER (PARTITION BY side ORDER BY raw_id) - 1 AS id
FROM (SELECT 'user' AS side, reviewer_id AS raw_id FROM active UNION SELECT 'product', asin FROM active)
"""

_MERGED_SOURCES_CTE = f"""{TRIPLES_CTE}, {DELIVERED_CTE},
merged AS (
    SELECT reviewer_id, asin, overall, bool_and(is_new) AS is_new
    FROM (SELECT *, false AS is_new FROM triples UNION ALL SELECT *, true FROM delivered) GROUP BY ALL
)"""

EXTEND_ID_DICTIONARIES = f"""
WITH {_MERGED_SOURCES_CTE},
ids AS (
    SELECT 'user' AS side, reviewer_id AS raw_id, bool_and(is_new) AS is_new FROM merged GROUP BY reviewer_id
    UNION ALL
    SELECT 'product', asin, bool_and(is_new) FROM merged GROUP BY asin
)
SELECT side, raw_id, row_number() OVER (PARTITION BY side ORDER BY is_new, raw_id) - 1 AS id, is_new FROM ids
"""

MERGE_REVIEW_DELIVERIES = f"""
WITH {_MERGED_SOURCES_CTE}
SELECT reviewer_id, asin, avg(overall) AS rating, count(*) AS n_ratings,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS action
FROM merged GROUP BY reviewer_id, asin
"""
