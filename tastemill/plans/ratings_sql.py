"""DuckDB reference SQL for the deterministic queries in ``ratings``."""

from tastemill.plans.common_sql import CSV_ROWS_CTE, LEAVE_LAST_OUT_CTE, PAIRS_CTE

PREPARE_RATINGS = f"""
WITH {CSV_ROWS_CTE}
SELECT user_id, product_id, avg(rating)::FLOAT AS rating FROM csv_rows WHERE is_valid GROUP BY user_id, product_id
"""

CHECK_CSV_HEADERS = f"""
WITH {CSV_ROWS_CTE}
SELECT file_name, header_names,
    [c FOR c IN ['product_id', 'rating', 'user_id'] IF NOT list_contains(header_names, c)] AS missing_columns,
    accepted, (SELECT count(*) FROM csv_text WHERE csv_text.file_name = headers.file_name) AS data_lines
FROM headers
"""

SCAN_RATINGS_CSV = f"""
WITH {CSV_ROWS_CTE}
SELECT file_name, user_text AS user_id, product_text AS product_id, rating_text AS rating FROM csv_text WHERE accepted
"""

CAST_RATINGS = f"WITH {CSV_ROWS_CTE} SELECT line_id, user_id, product_id, rating FROM csv_rows WHERE accepted"

QUARANTINE_RATING_ROWS = f"""
WITH {CSV_ROWS_CTE},
faults AS (
    SELECT *, CASE WHEN NOT accepted THEN NULL
        WHEN user_id IS NULL THEN ['user_id', user_text]
        WHEN product_id IS NULL THEN ['product_id', product_text]
        ELSE ['rating', rating_text] END AS fault
    FROM csv_rows WHERE NOT is_valid
)
SELECT line_id, file_name, fault[1] AS bad_field,
    CASE WHEN NOT accepted THEN 'bad_header'
        WHEN trim(fault[2], ' ') <> '' THEN 'unconvertible' ELSE 'missing' END AS reason
FROM faults
"""

RATINGS_FUNNEL = f"""
WITH {CSV_ROWS_CTE}
SELECT count(*) AS n_read, count(*) FILTER (is_valid) AS n_valid,
    count(DISTINCT (user_id, product_id)) FILTER (is_valid) AS n_aggregated
FROM csv_rows WHERE accepted
"""

EXPORT_RATINGS_CSV = f"""
WITH {PAIRS_CTE}
SELECT 1 AS column_no, 'user_id' AS column_name, if(count(*) > 0, 'integer', 'text') AS inferred_kind,
    count(*) AS n_rows, count(DISTINCT user_id) AS n_distinct
FROM valid
UNION ALL SELECT 2, 'product_id', if(count(*) > 0, 'integer', 'text'), count(*), count(DISTINCT product_id) FROM valid
UNION ALL SELECT 3, 'rating', if(count(*) > 0, 'decimal', 'text'), count(*), count(DISTINCT rating) FROM valid
"""

AVERAGE_REPEAT_RATINGS = f"WITH {PAIRS_CTE} SELECT user_id, product_id, rating::FLOAT AS rating, n_rows FROM pairs"

SPLIT_LEAVE_LAST_OUT = f"WITH {PAIRS_CTE}, {LEAVE_LAST_OUT_CTE} SELECT * FROM last_out"
