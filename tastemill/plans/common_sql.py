"""CTEs shared by the DuckDB reference queries. Each is a fragment of a WITH clause."""

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

TRIPLES_CTE = """
triples AS (
    SELECT DISTINCT reviewer_id, asin, overall FROM reviews
    WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND NOT isnan(overall)
)"""

# Requires the `triples` CTE.
ACTIVE_CTE = """
active_users AS (FROM triples QUALIFY count(*) OVER (PARTITION BY reviewer_id) >= 5),
active AS (FROM active_users QUALIFY count(*) OVER (PARTITION BY asin) >= 5)"""

DELIVERED_CTE = rf"""
review_objects AS (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS review
    FROM review_lines WHERE regexp_matches(line, '\S')
),
parsed_reviews AS (
    SELECT *, review ->> 'reviewerID' AS reviewer_id, review ->> 'asin' AS asin,
        CASE WHEN regexp_full_match(review ->> 'overall', '{_DECIMAL_PATTERN}')
            THEN (review ->> 'overall')::DOUBLE END AS overall
    FROM review_objects
),
delivered AS (
    SELECT DISTINCT reviewer_id, asin, overall FROM parsed_reviews
    WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL
)"""

CSV_ROWS_CTE = rf"""
csv_lines AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header, regexp_matches(line, '\S') AS has_text,
        [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM rating_lines
),
headers AS (
    SELECT file_name, CASE WHEN has_text THEN [trim(f, E' \t') FOR f IN fields] ELSE [] END AS header_names,
        list_has_all(header_names, ['user_id', 'product_id', 'rating']) AS accepted
    FROM csv_lines WHERE is_header
),
csv_text AS (
    SELECT line_id, file_name, accepted,
        nullif(fields[list_position(header_names, 'user_id')], '') AS user_text,
        nullif(fields[list_position(header_names, 'product_id')], '') AS product_text,
        nullif(fields[list_position(header_names, 'rating')], '') AS rating_text
    FROM csv_lines JOIN headers USING (file_name) WHERE has_text AND NOT is_header
),
csv_rows AS (
    SELECT *,
        CASE WHEN regexp_full_match(user_text, ' *[+-]?[0-9]+ *') THEN TRY_CAST(user_text AS INT) END AS user_id,
        CASE WHEN regexp_full_match(product_text, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(product_text AS INT) END AS product_id,
        CASE WHEN regexp_full_match(rating_text, ' *{_DECIMAL_PATTERN} *') AND isfinite(TRY_CAST(rating_text AS FLOAT))
            THEN TRY_CAST(rating_text AS FLOAT) END AS rating,
        accepted AND user_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL AS is_valid
    FROM csv_text
)"""

PAIRS_CTE = """
valid AS (FROM interactions WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(rating)),
pairs AS (
    SELECT user_id, product_id, avg(rating) AS rating, count(*) AS n_rows, max(rated_at) AS rated_at
    FROM valid GROUP BY user_id, product_id
)"""

VECTORS_CTE = """
user_vectors AS (SELECT id AS user_id, features::DOUBLE[] AS u FROM user_factors),
product_vectors AS (SELECT id AS product_id, features::DOUBLE[] AS p FROM item_factors)"""

# Scores every user-product pair with a cross join, so it is only suitable for the small test tables.
ALL_SCORES_CTE = f"""{VECTORS_CTE},
scores AS (SELECT user_id, product_id, list_dot_product(u, p)::FLOAT AS score FROM user_vectors, product_vectors)"""

SERVED_CTE = """
documents AS (
    SELECT *, coalesce(recommendations, []) AS entries,
        coalesce(len([e FOR e IN recommendations IF e.product_id IS NULL OR e.score IS NULL]) = 0, false) AS is_sound
    FROM stored_docs
),
served AS (
    FROM documents WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY store_id) = 1
),
stored_entries AS (
    SELECT store_id, user_id, generated_at, rank::INT AS rank, e.product_id, e.score
    FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS rank FROM documents)
),
served_entries AS (FROM stored_entries SEMI JOIN served USING (store_id)),
served_pairs AS (SELECT DISTINCT user_id, product_id FROM served_entries WHERE product_id IS NOT NULL)"""

EXPORTED_CTE = """
export_objects AS (SELECT line_id, CASE WHEN json_valid(line) THEN line::JSON END AS document FROM export_lines),
exported AS (
    SELECT line_id, TRY_CAST(document ->> 'user_id' AS BIGINT) AS user_id,
        [{product_id: TRY_CAST(e ->> 'product_id' AS BIGINT), score: TRY_CAST(e ->> 'score' AS DOUBLE)}
            FOR e IN json_extract(document, '$.recommendations[*]')] AS recommendations
    FROM export_objects
    WHERE json_type(document, 'user_id') IN ('BIGINT', 'UBIGINT')
        AND json_type(document, 'recommendations') = 'ARRAY'
        AND json_array_length(document, 'recommendations') = len([
            e FOR e IN json_extract(document, '$.recommendations[*]')
            IF json_type(e, 'product_id') IN ('BIGINT', 'UBIGINT')
                AND json_type(e, 'score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ])
),
newest AS (FROM exported QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id DESC) = 1)"""

# Requires the `pairs` CTE.
LEAVE_LAST_OUT_CTE = """
last_out AS (
    SELECT user_id, product_id, rating::FLOAT AS rating,
        count(*) OVER (PARTITION BY user_id) > 1
            AND row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, product_id DESC) = 1
            AS is_test
    FROM pairs
)"""
