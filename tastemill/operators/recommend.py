"""Top-N recommendation lists. Lists are never null and are sorted by descending score, then by ascending id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import array_or_empty, all_not_null
from tastemill.operators.frames import combine_summaries
from tastemill.operators.model import FactorModel
from tastemill.operators.ratings import get_max_history_size, get_rated_pairs
from tastemill.schemas import RECOMMENDATIONS_TYPE, PAIR_COLUMNS
from tastemill.search.index import VectorIndex
from tastemill.sources.scratch import materialize
from tastemill.validation import require_positive

SCORED_PRODUCTS_TYPE = "array<struct<product_id:bigint,score:float>>"
EXPORTED_DECIMALS = 4


def get_top_scored_products(model: FactorModel, top_n: int = 10) -> DataFrame:
    """Return each user's highest-scoring products, including those they have already rated."""
    return _to_recommendation_lists(
        VectorIndex(model.products).best_matches(model.users, top_n),
        "user_id",
        SCORED_PRODUCTS_TYPE,
    )


def best_unseen(
    model: FactorModel, rated_pairs: DataFrame, top_n: int = 5, recall: float = 1.0
) -> DataFrame:
    """Return the top unrated products for each user who has a vector and appears in the distinct ``rated_pairs``."""
    product_index = VectorIndex(model.products)
    matches = product_index.best_matches(
        model.users,
        top_n,
        rated_pairs.select(PAIR_COLUMNS),
        recall,
        only_excluding=True,
    )
    return _to_recommendation_lists(matches, "user_id", SCORED_PRODUCTS_TYPE)


def recommend_for_users(
    model: FactorModel,
    users: DataFrame,
    rated_pairs: DataFrame,
    top_n: int = 5,
    product_index: VectorIndex | None = None,
) -> DataFrame:
    """Recommend products to the distinct ``users`` who have a vector, excluding the distinct ``rated_pairs``.

    Pass a prebuilt ``product_index`` of the model's products to reuse it across calls.
    """
    queries = model.users.join(
        users.select(F.col("user_id").alias("id")), "id", "left_semi"
    )
    matches = (product_index or VectorIndex(model.products)).best_matches(
        queries, top_n, rated_pairs.select(PAIR_COLUMNS)
    )
    return _to_recommendation_lists(matches, "user_id", SCORED_PRODUCTS_TYPE)


def build_recommendation_documents(
    model: FactorModel, rated_pairs: DataFrame, top_n: int = 5
) -> DataFrame:
    """Build one export document per user in the distinct ``rated_pairs``, including users with no recommendations."""
    return round_scores(
        fill_missing_users(
            rated_pairs.select("user_id").distinct(),
            best_unseen(model, rated_pairs, top_n),
        )
    )


def fill_missing_users(users: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return one row for each of the distinct ``users``, with an empty list for those without recommendations."""
    return users.join(recommendations, "user_id", "left").withColumn(
        "recommendations", array_or_empty("recommendations")
    )


def round_scores(recommendations: DataFrame) -> DataFrame:
    """Round scores half to even for export, preserving the order determined by the unrounded scores."""
    entries = F.col("recommendations").cast(RECOMMENDATIONS_TYPE)
    rounded = F.transform(
        entries,
        lambda entry: entry.withField(
            "score", F.bround(entry.score, EXPORTED_DECIMALS)
        ),
    )
    return recommendations.withColumn("recommendations", rounded)


def explode_with_rank(rows: DataFrame, column: str = "recommendations") -> DataFrame:
    """Explode ``column`` into one row per entry, with the other columns, a 1-based ``rank`` and the entry's fields."""
    passthrough_columns = [name for name in rows.columns if name != column]
    entries = rows.select(
        *passthrough_columns, F.posexplode(column).alias("position", "entry")
    )
    return entries.select(
        *passthrough_columns, (F.col("position") + 1).alias("rank"), "entry.*"
    )


def recommend_users_for_products(
    model: FactorModel, rated_pairs: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the highest-scoring users for each product, excluding the distinct ``rated_pairs``."""
    matches = VectorIndex(model.users).best_matches(
        model.products, top_n, rated_pairs.select("product_id", "user_id")
    )
    return _to_recommendation_lists(
        matches, "product_id", "array<struct<user_id:bigint,score:float>>"
    )


def recommend_popular_unseen(
    users: DataFrame, rated_pairs: DataFrame, top_n: int = 5
) -> DataFrame:
    """Recommend unrated products to each of the distinct ``users``, ranked by number of raters in ``rated_pairs``.

    Popularity is expressed as a rank-1 model in which all users share one vector, so the same vector search applies
    for any history length.
    """
    popularity = (
        rated_pairs.groupBy("product_id")
        .count()
        .selectExpr("product_id AS id", "array(double(count)) AS features")
    )
    user_vectors = users.select(
        F.col("user_id").alias("id"), F.array(F.lit(1.0)).alias("features")
    )
    matches = VectorIndex(materialize(popularity)).best_matches(
        user_vectors, top_n, rated_pairs.select(PAIR_COLUMNS)
    )
    return _to_recommendation_lists(
        matches, "user_id", "array<struct<product_id:bigint,n_raters:bigint>>"
    )


def recommend_for_cold_start_users(
    known_users: DataFrame, interactions: DataFrame, requests: DataFrame, top_n: int = 5
) -> DataFrame:
    """Recommend popular products to users who have ratings or appear in ``requests`` but are not in ``known_users``."""
    rated_pairs = materialize(get_rated_pairs(interactions))
    users = (
        rated_pairs.select("user_id")
        .union(requests.select("user_id").filter(all_not_null("user_id")))
        .distinct()
    )
    cold_start_users = users.join(
        known_users.select(F.col("id").alias("user_id")), "user_id", "left_anti"
    )
    return recommend_popular_unseen(cold_start_users, rated_pairs, top_n)


def compute_candidate_budget(
    products: DataFrame, interactions: DataFrame, top_n: int = 5
) -> DataFrame:
    """Compute the candidates per user (``budget``) needed for ``top_n`` to remain after removing rated products.

    Intended for systems that post-filter their candidates. The search used here filters inline and needs no budget.
    """
    require_positive("top_n", top_n)
    sizes = combine_summaries(
        products.agg(F.count("*").alias("model_products")),
        get_max_history_size(interactions),
    )
    return sizes.withColumn(
        "budget", F.least("model_products", F.col("max_history") + top_n)
    )


def _to_recommendation_lists(
    matches: DataFrame, id_column: str, list_type: str
) -> DataFrame:
    return matches.select(
        F.col("id").alias(id_column),
        F.col("matches").cast(list_type).alias("recommendations"),
    )
