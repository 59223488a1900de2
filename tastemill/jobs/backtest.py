"""Backtest job: train and publish as of a past date, then evaluate against later ratings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import all_not_null
from tastemill.jobs.publishing import serving_table
from tastemill.operators.als import AlsSettings, fit_model
from tastemill.operators.evaluation import rmse
from tastemill.operators.ratings import valid_ratings
from tastemill.operators.recommend import build_recommendation_documents
from tastemill.schemas import PAIR_COLUMNS
from tastemill.sources.model_store import save_model
from tastemill.sources.scratch import materialize
from tastemill.validation import require_positive


def run_backtest(
    interactions: DataFrame,
    as_of: date,
    model_path: str,
    table_path: str,
    settings: AlsSettings = AlsSettings(),
    top_n: int = 5,
) -> DataFrame:
    """Train and save a model on ratings through ``as_of``, and overwrite the serving table as of that date.

    Returns each published document with per-user metrics: ``n_later`` counts the products first rated after the
    cutoff, ``n_hits`` counts those that were recommended, and ``rmse`` covers the ``n_scored`` that the model can
    score. Ratings without a timestamp are ignored. Fails if there are no ratings on or before ``as_of``.
    """
    require_positive("top_n", top_n)
    is_train = F.to_date("rated_at") <= as_of
    mean_ratings = (
        F.avg(F.when(in_period, F.col("rating"))) for in_period in (is_train, ~is_train)
    )
    dated_ratings = valid_ratings(interactions).filter(all_not_null("rated_at"))
    pairs = materialize(
        dated_ratings.groupBy(PAIR_COLUMNS)
        .agg(*mean_ratings)
        .toDF(*PAIR_COLUMNS, "rating", "later_rating")
    )

    train_ratings = pairs.filter(all_not_null("rating"))
    model = fit_model(train_ratings, settings)
    save_model(model, model_path)
    table = serving_table(interactions.sparkSession, table_path)
    metadata_columns = {
        "generated_at": F.lit(as_of),
        "store_id": F.col("user_id").cast("string"),
    }
    table.replace(
        build_recommendation_documents(model, train_ratings, top_n).withColumns(
            metadata_columns
        )
    )

    documents = table.read()
    recommended_pairs = documents.selectExpr(
        "user_id", "explode(recommendations.product_id) AS product_id", "true AS hit"
    )
    test_ratings = pairs.filter("rating IS NULL").select(
        *PAIR_COLUMNS, F.col("later_rating").alias("rating")
    )
    count_exprs = {
        "n_later": F.count("*"),
        "n_hits": F.count("hit").cast("int"),
        "n_scored": F.count("prediction"),
    }
    user_metrics = (
        model.predict(test_ratings, keep_cold=True)
        .join(recommended_pairs, PAIR_COLUMNS, "left")
        .groupBy("user_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            rmse().alias("rmse")
        )
    )
    report = documents.join(user_metrics, "user_id", "left").fillna(
        0, list(count_exprs)
    )
    list_size = F.size("recommendations").alias("list_size")
    return report.select(
        "user_id", "generated_at", list_size, "recommendations", *count_exprs, "rmse"
    )
