"""Explicit schemas. Types are never inferred from the data, so an id such as ``0012`` keeps its leading zeros.

Timestamps are timezone-naive and represent UTC, which makes every date independent of the session time zone.
"""

RECOMMENDATIONS_TYPE = "array<struct<product_id:bigint,score:double>>"

REVIEWS_SCHEMA = (
    "reviewer_id string, asin string, overall double, verified boolean, summary string, review_text string, "
    "review_time timestamp_ntz, received_at timestamp_ntz"
)
LINES_SCHEMA = "line_id bigint, file_name string, line string"
INTERACTIONS_SCHEMA = (
    "user_id bigint, product_id bigint, rating float, rated_at timestamp_ntz"
)
FACTORS_SCHEMA = "id bigint, features array<float>"
DOCUMENT_SCHEMA = f"user_id bigint, recommendations {RECOMMENDATIONS_TYPE}"
STORED_DOCUMENTS_SCHEMA = f"store_id string, {DOCUMENT_SCHEMA}, generated_at date"
LOOKUPS_SCHEMA = "request_id bigint, user_id bigint, requested_at timestamp_ntz"

TRIPLES_SCHEMA = "user_id string, product_id string, rating double"
ENCODED_RATINGS_SCHEMA = "user_id bigint, product_id bigint, rating double"
DICTIONARY_SCHEMA = "side string, raw_id string, id bigint"

PAIR_COLUMNS = ["user_id", "product_id"]
RATING_COLUMNS = [*PAIR_COLUMNS, "rating"]

# Map each side of the ratings matrix to its id column.
ID_COLUMN_BY_SIDE = {"user": "user_id", "product": "product_id"}
OPPOSITE_ID_COLUMN = {"user_id": "product_id", "product_id": "user_id"}
