"""Model training, hyperparameter tuning and end-to-end training pipelines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs.backtest import run_backtest
from tastemill.jobs.delivery_run import IncrementalPipeline
from tastemill.jobs.full_run import FullPipeline
from tastemill.jobs.training import TrainingSettings, run_training
from tastemill.operators import least_squares, training
from tastemill.operators.als import AlsSettings, fit_model
from tastemill.operators.baseline import fit_biases
from tastemill.operators.evaluation import evaluate
from tastemill.operators.frames import cast_to_float, literal_rows
from tastemill.operators.model import FactorModel
from tastemill.operators.ratings import count_pairs_per_id
from tastemill.operators.segments import cluster_vectors
from tastemill.plans.inputs import load_ratings_matrix
from tastemill.sources.json_export import read_json_array
from tastemill.sources.model_store import load_model, save_model
from tastemill.sources.scratch import materialize, new_scoped_scratch_path
from tastemill.sources.tables import read_saved_model, read_table, table_path


def train_and_export(
    spark: SparkSession, data_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Run the training job on the input CSV files and return the exported documents with the holdout RMSE."""
    output_dir = keep_at or new_scoped_scratch_path(spark, "training")
    export_path = f"{output_dir}/recommendations.json"
    result = run_training(
        spark, table_path(data_dir, "rating_lines"), export_path, f"{output_dir}/model"
    )
    return read_json_array(spark, export_path).select(
        F.col("user_id").cast("int"),
        F.size("recommendations").alias("list_size"),
        F.col("recommendations").cast("array<struct<product_id:int,score:double>>"),
        F.lit(result.holdout_rmse).cast("double").alias("holdout_rmse"),
    )


def reviews_to_serving(
    spark: SparkSession, data_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Run every stage from the review archive to the serving table, and return its documents with their raw ids.

    A rerun with the same ``keep_at`` resumes from the first incomplete stage. Only the load stage reads the
    export, so it uses JSON Lines, which avoids merging the output into a single file.
    """
    output_dir = keep_at or new_scoped_scratch_path(spark, "run")
    pipeline = FullPipeline(
        spark,
        table_path(data_dir, "reviews"),
        output_dir,
        training=TrainingSettings(layout="lines"),
    )
    pipeline.run()
    list_size = F.size("recommendations").alias("list_size")
    return pipeline.served_with_raw_ids().select(
        "user_id", "reviewer_id", list_size, "recommendations"
    )


def deliveries_to_serving(
    spark: SparkSession, data_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Return dated recommendations after an initial run on the archive and a next-day run on new deliveries only."""
    output_dir = keep_at or new_scoped_scratch_path(spark, "deliveries")
    pipeline = IncrementalPipeline(
        spark,
        f"{output_dir}/state",
        f"{output_dir}/serving",
        TrainingSettings(layout="lines"),
    )
    for run_date, table_name in (
        (date(2026, 1, 1), "reviews"),
        (date(2026, 1, 2), "review_lines"),
    ):
        pipeline.run(
            read_table(spark, data_dir, table_name),
            run_date,
            f"{output_dir}/exports/{run_date}.jsonl",
        )
    list_size = F.size("recommendations").alias("list_size")
    return pipeline.served_with_raw_ids().select(
        "user_id", "reviewer_id", "generated_at", list_size, "recommendations"
    )


def backtest_recommendations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 9, 30),
    keep_at: str | None = None,
) -> DataFrame:
    """Generate recommendations as of a past date and evaluate them against each user's subsequent ratings."""
    output_dir = keep_at or new_scoped_scratch_path(spark, "backtest")
    return run_backtest(
        read_table(spark, data_dir, "interactions"),
        as_of,
        f"{output_dir}/model",
        f"{output_dir}/serving",
    )


def als_fit(
    spark: SparkSession,
    data_dir: str,
    settings: AlsSettings = AlsSettings(),
    keep_at: str | None = None,
) -> DataFrame:
    """Fit an ALS model on all ratings, save it and return its factor vectors."""
    return _fit_and_save_vectors(
        load_ratings_matrix(spark, data_dir), settings, keep_at
    )


def als_implicit_fit(
    spark: SparkSession, data_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Fit an implicit-feedback ALS model on positive ratings, save it and return its factor vectors."""
    return _fit_and_save_vectors(
        load_ratings_matrix(spark, data_dir).filter("rating > 0"),
        AlsSettings(implicit=True),
        keep_at,
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a random 80% of the ratings and return a prediction for every pair, for error analysis."""
    return cast_to_float(
        training.predict_holdout(load_ratings_matrix(spark, data_dir)),
        "rating",
        "prediction",
    )


def evaluate_and_refit(
    spark: SparkSession, data_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Evaluate on a holdout set, refit on all ratings and save. Return both RMSEs and the final model's size."""
    ratings = materialize(load_ratings_matrix(spark, data_dir))
    result = training.train_with_holdout(ratings)
    model = _save_and_reload(result.model, keep_at)
    refit_metrics = evaluate(model, ratings)
    holdout_metrics = (
        result.n_train,
        result.n_test,
        result.n_scored,
        result.holdout_rmse,
    )
    return literal_rows(
        spark,
        [
            (
                refit_metrics.n_pairs,
                *holdout_metrics,
                model.users.count(),
                model.products.count(),
                refit_metrics.rmse,
            )
        ],
        "n_pairs bigint, n_train bigint, n_test bigint, n_scored bigint, holdout_rmse double, model_users bigint, "
        "model_products bigint, refit_rmse double",
    )


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two ranks and three regularisation strengths on one holdout set, and flag the best combination."""
    return training.grid_search(load_ratings_matrix(spark, data_dir))


def als_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error on each of five folds, to show how much a single holdout estimate can vary."""
    return training.cross_validate(load_ratings_matrix(spark, data_dir))


def als_warm_start(
    spark: SparkSession, data_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Warm-start training from the saved model, save the retrained model and return the RMSE per iteration."""
    model, history = least_squares.warm_start(
        read_saved_model(spark, data_dir), load_ratings_matrix(spark, data_dir)
    )
    save_model(model, keep_at or new_scoped_scratch_path(spark, "model"))
    rows = [(iteration, *metrics) for iteration, metrics in enumerate(history)]
    return literal_rows(spark, rows, "round_no int, n_scored bigint, rmse double")


def fold_in_new_ids(
    spark: SparkSession, data_dir: str, keep_at: str | None = None
) -> DataFrame:
    """Fold new users and products into the saved model, save the extended model and return the new vectors."""
    model, new_vectors = least_squares.fold_in(
        read_saved_model(spark, data_dir), load_ratings_matrix(spark, data_dir)
    )
    save_model(model, keep_at or new_scoped_scratch_path(spark, "model"))
    return new_vectors


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and product rating biases as the baseline that a model must outperform."""
    return fit_biases(load_ratings_matrix(spark, data_dir))


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the saved model's users into eight segments by their factor vectors."""
    segments = cluster_vectors(read_table(spark, data_dir, "user_factors"))
    return segments.drop("features").withColumnRenamed("id", "user_id")


def _fit_and_save_vectors(
    ratings: DataFrame, settings: AlsSettings, keep_at: str | None
) -> DataFrame:
    ratings = materialize(ratings)
    return count_pairs_per_id(ratings).join(
        _save_and_reload(fit_model(ratings, settings), keep_at).all_vectors(),
        ["side", "id"],
    )


def _save_and_reload(model: FactorModel, keep_at: str | None) -> FactorModel:
    spark = model.users.sparkSession
    path = keep_at or new_scoped_scratch_path(spark, "model")
    save_model(model, path)
    return load_model(spark, path)
