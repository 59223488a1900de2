"""Model training with holdout evaluation, grid search and cross-validation."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.concurrency import concurrently
from tastemill.operators.als import AlsSettings, fit_model, build_training_blocks
from tastemill.operators.evaluation import evaluate, rmse
from tastemill.operators.frames import literal_rows
from tastemill.operators.model import FactorModel
from tastemill.operators.splits import assign_folds, random_split
from tastemill.sources.scratch import materialize


class TrainedModel(NamedTuple):
    """A model fitted on all ratings, with holdout metrics from a separate model fitted on the training set only."""

    model: FactorModel
    n_train: int
    n_test: int
    n_scored: int
    holdout_rmse: float | None


def train_with_holdout(
    ratings: DataFrame,
    settings: AlsSettings = AlsSettings(),
    test_ratio: float = 0.2,
    parallelism: int = 2,
) -> TrainedModel:
    """Evaluate one model on a holdout set and fit the final model on all ``ratings``, which should be materialized."""
    split = random_split(ratings, test_ratio, settings.seed)
    n_concurrent = min(parallelism, 2)
    holdout_metrics, model = concurrently(
        ratings.sparkSession,
        lambda: evaluate(fit_model(split.train, settings, n_concurrent), split.test),
        lambda: fit_model(split.ratings, settings, n_concurrent),
        at_most=parallelism,
    )
    return TrainedModel(
        model,
        split.n_train,
        split.n_test,
        holdout_metrics.n_scored,
        holdout_metrics.rmse,
    )


def predict_holdout(
    ratings: DataFrame, settings: AlsSettings = AlsSettings(), test_ratio: float = 0.2
) -> DataFrame:
    """Fit on the training set and return every pair with ``is_test`` and ``prediction`` (null for cold-start pairs)."""
    split = random_split(materialize(ratings), test_ratio, settings.seed)
    return fit_model(split.train, settings).predict(split.ratings, keep_cold=True)


def grid_search(
    ratings: DataFrame,
    ranks: Sequence[int] = (5, 10),
    reg_params: Sequence[float] = (0.01, 0.1, 1.0),
    settings: AlsSettings = AlsSettings(),
    test_ratio: float = 0.2,
    parallelism: int = 3,
) -> DataFrame:
    """Evaluate each hyperparameter combination on the same holdout set.

    ``is_best`` marks the lowest holdout RMSE. Ties are broken by lowest rank, then lowest ``reg_param``.
    """
    split = random_split(materialize(ratings), test_ratio, settings.seed)
    is_test = F.col("is_test")

    def run_trial(params: AlsSettings) -> tuple:
        predictions = fit_model(blocks, params).predict(split.ratings)
        metrics = predictions.agg(
            F.count_if(is_test), rmse(~is_test), rmse(is_test)
        ).first()
        return params.rank, params.reg_param, split.n_train + split.n_test, *metrics

    grid = [
        replace(settings, rank=rank, reg_param=reg)
        for rank in sorted(ranks)
        for reg in sorted(reg_params)
    ]
    with build_training_blocks(
        split.train, settings, min(parallelism, len(grid))
    ) as blocks:
        trials = concurrently(
            ratings.sparkSession,
            *(partial(run_trial, params) for params in grid),
            at_most=parallelism,
        )
    best_trial = min(trials, key=lambda row: row[-1] or 0.0)
    return literal_rows(
        ratings.sparkSession,
        [(*row, row is best_trial) for row in trials],
        "model_rank int, reg_param double, n_pairs bigint, n_scored bigint, train_rmse double, holdout_rmse double, "
        "is_best boolean",
    )


def cross_validate(
    ratings: DataFrame,
    n_folds: int = 5,
    settings: AlsSettings = AlsSettings(),
    parallelism: int = 3,
) -> DataFrame:
    """Run k-fold cross-validation, returning each fold's RMSE and the baseline RMSE of predicting the training mean."""
    folds = materialize(assign_folds(ratings, n_folds, settings.seed))

    def evaluate_fold(fold_no: int) -> tuple:
        in_fold = F.col("fold_no") == fold_no
        n_pairs, n_test, train_mean = folds.agg(
            F.count("*"), F.count_if(in_fold), F.avg(F.when(~in_fold, F.col("rating")))
        ).first()
        model = fit_model(folds.filter(~in_fold), settings, min(parallelism, n_folds))
        predictions = model.predict(folds.filter(in_fold))
        baseline_rmse = F.sqrt(F.avg(F.pow(F.col("rating") - train_mean, 2)))
        return (
            fold_no,
            n_pairs,
            n_test,
            *predictions.agg(F.count("*"), rmse(), baseline_rmse).first(),
        )

    return literal_rows(
        ratings.sparkSession,
        concurrently(
            ratings.sparkSession,
            *(partial(evaluate_fold, i) for i in range(1, n_folds + 1)),
            at_most=parallelism,
        ),
        "fold_no int, n_pairs bigint, n_test bigint, n_scored bigint, rmse double, baseline_rmse double",
    )
