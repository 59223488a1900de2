"""Recommendations and similarities from the saved model and the ratings."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import recommend, similarity
from tastemill.operators.co_rating import find_co_rated_products
from tastemill.operators.documents import served_pairs
from tastemill.plans.inputs import load_rated_pairs
from tastemill.sources.json_export import read_json_array, write_export
from tastemill.sources.scratch import new_scoped_scratch_path
from tastemill.sources.tables import read_saved_model, read_table


def recommend_unseen(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return each user's ``top_n`` highest-scoring unrated products."""
    model = read_saved_model(spark, data_dir)
    rated_pairs = load_rated_pairs(spark, data_dir)
    return recommend.explode_with_rank(recommend.best_unseen(model, rated_pairs, top_n))


def approx_recommend_unseen(
    spark: SparkSession, data_dir: str, top_n: int = 5, recall: float = 0.97
) -> DataFrame:
    """Return each user's approximate ``top_n`` unrated products, pruning unlikely candidates from the search."""
    model = read_saved_model(spark, data_dir)
    rated_pairs = load_rated_pairs(spark, data_dir)
    return recommend.explode_with_rank(
        recommend.best_unseen(model, rated_pairs, top_n, recall)
    )


def export_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a JSON array with one public document per user with a rating, and read it back."""
    model = read_saved_model(spark, data_dir)
    rated_pairs = load_rated_pairs(spark, data_dir)
    path = f"{new_scoped_scratch_path(spark, 'export')}/recommendations.json"
    write_export(recommend.build_recommendation_documents(model, rated_pairs), path)
    return read_json_array(spark, path)


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring products for each user in the model, including already rated products."""
    return recommend.get_top_scored_products(
        read_saved_model(spark, data_dir)
    ).withColumnRenamed("recommendations", "candidates")


def candidate_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many candidates per user are needed to leave five after excluding rated products."""
    item_factors = read_table(spark, data_dir, "item_factors")
    interactions = read_table(spark, data_dir, "interactions")
    return recommend.compute_candidate_budget(item_factors, interactions)


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular products that each cold-start user has not rated."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("user_factors", "interactions", "lookups")
    )
    return recommend.explode_with_rank(
        recommend.recommend_for_cold_start_users(*tables)
    )


def top_users_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five highest-scoring users who have not rated it."""
    model = read_saved_model(spark, data_dir)
    rated_pairs = load_rated_pairs(spark, data_dir)
    return recommend.explode_with_rank(
        recommend.recommend_users_for_products(model, rated_pairs)
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's five nearest neighbours by cosine similarity of the item factors."""
    item_factors = read_table(spark, data_dir, "item_factors")
    return similarity.find_nearest_neighbours(item_factors).withColumnRenamed(
        "id", "product_id"
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, recall: float = 0.92
) -> DataFrame:
    """Return each user's five approximate nearest neighbours by cosine similarity of the user factors."""
    user_factors = read_table(spark, data_dir, "user_factors")
    return similarity.find_nearest_neighbours(
        user_factors, recall=recall
    ).withColumnRenamed("id", "user_id")


def co_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-rated products by Jaccard similarity."""
    return find_co_rated_products(load_rated_pairs(spark, data_dir))


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each served recommendation, return the most similar product that the user has rated."""
    return similarity.find_most_similar_rated_product(
        served_pairs(read_table(spark, data_dir, "stored_docs")),
        load_rated_pairs(spark, data_dir),
        read_table(spark, data_dir, "item_factors"),
    )
