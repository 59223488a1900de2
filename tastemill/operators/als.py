"""Fit a non-negative factor model using alternating least squares (ALS)."""

import math
from contextlib import nullcontext
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import hash_uniform
from tastemill.operators.block_solver import SENT_COLUMNS, Objective, RatingBlocks
from tastemill.operators.model import DEFAULT_RANK, FactorModel
from tastemill.sources.scratch import drop_scratch_tables, materialize
from tastemill.validation import require_positive

# Steps between materializations run as one plan. Losing an executor recomputes at most this many steps.
_STEPS_PER_TABLE = 5


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters.

    With ``implicit``, a positive rating ``r`` is an observed interaction with confidence ``1 + alpha * r``.
    """

    rank: int = DEFAULT_RANK
    iterations: int = 10
    reg_param: float = 0.1
    seed: int = 42
    implicit: bool = False
    alpha: float = 1.0

    def __post_init__(self) -> None:
        require_positive("rank", self.rank)
        require_positive("iterations", self.iterations)
        if not (self.reg_param >= 0 and self.alpha >= 0):
            raise ValueError(
                f"reg_param and alpha must not be negative, not {self.reg_param} and {self.alpha}"
            )


def build_training_blocks(
    ratings: DataFrame, settings: AlsSettings, n_concurrent: int = 1
) -> RatingBlocks:
    """Partition the ratings into training blocks, reusable across fits with the same ``implicit`` setting."""
    return RatingBlocks(
        ratings.filter("rating > 0") if settings.implicit else ratings, n_concurrent
    )


def fit_model(
    ratings: DataFrame | RatingBlocks,
    settings: AlsSettings = AlsSettings(),
    n_concurrent: int = 1,
) -> FactorModel:
    """Fit a model to a ratings matrix, which must have one finite rating per pair and should be cheap to scan.

    Initial factors are hashes of the seed and the ids, and users are solved last. Up to rounding, the model therefore
    depends only on the ratings and the settings, not on data size, partitioning or the cluster.

    ``ratings`` may also be the output of ``build_training_blocks``, kept cached by the caller. ``n_concurrent`` is the
    number of fits running concurrently.
    """
    objective = Objective(
        settings.rank, settings.reg_param, settings.alpha if settings.implicit else None
    )
    steps, checkpoints = ["product_id", "user_id"] * settings.iterations, []
    is_prebuilt = isinstance(ratings, RatingBlocks)
    with (
        nullcontext(ratings)
        if is_prebuilt
        else build_training_blocks(ratings, settings, n_concurrent)
    ) as blocks:
        if blocks.n_pairs == 0:
            raise ValueError("There is no valid rating to train on")
        factors = blocks.ids("user_id").withColumn(
            "features", _initial_vector(settings)
        )
        fixed_factors = blocks.send(factors)
        if settings.implicit:
            factors = (
                blocks.ids("user_id")
                .select("id")
                .distinct()
                .withColumn("features", _initial_vector(settings))
            )
        for step, id_column in enumerate(steps, 1):
            if settings.implicit:
                objective = replace(
                    objective, shared=_gram_matrix(factors, settings.rank)
                )
            is_reused = settings.implicit or step >= len(steps) - 1
            if is_reused or step % _STEPS_PER_TABLE == 0:
                factors = materialize(
                    blocks.solve(id_column, fixed_factors, objective).select(
                        SENT_COLUMNS
                    )
                )
                fixed_factors = blocks.send(factors)
                drop_scratch_tables(*checkpoints[:-1])
                checkpoints = [*checkpoints[-1:], factors]
            else:
                fixed_factors = blocks.solve_and_send(
                    id_column, fixed_factors, objective
                )
    product_factors, user_factors = (
        table.select("id", "features") for table in checkpoints
    )
    return FactorModel(user_factors, product_factors, settings.rank)


def _initial_vector(settings: AlsSettings) -> Column:
    """Build a pseudorandom, non-negative vector with approximately unit norm."""
    scale = math.sqrt(3 / settings.rank)
    values = (
        hash_uniform(settings.seed, "id", F.lit(dim + 1)) * scale
        for dim in range(settings.rank)
    )
    return F.array(*values).cast("array<float>")


def _gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """Sum the outer products of all factor vectors. Only ``rank`` rows are collected, regardless of input size."""
    sums = (
        F.sum(F.col("value").cast("double") * F.col("features")[column])
        for column in range(rank)
    )
    rows = (
        factors.select("features", F.posexplode("features").alias("row", "value"))
        .groupBy("row")
        .agg(*sums)
    )
    return np.array(sorted(rows.collect()))[:, 1:]
