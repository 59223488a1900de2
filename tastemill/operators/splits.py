"""Train/test split strategies for ratings. All are independent of input order and partitioning."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import hash_uniform
from tastemill.operators.joins import salted_join
from tastemill.operators.ratings import ratings_matrix
from tastemill.schemas import PAIR_COLUMNS, RATING_COLUMNS
from tastemill.sources.scratch import materialize
from tastemill.validation import require_test_ratio

log = logging.getLogger(__name__)


class Split(NamedTuple):
    """Ratings with an ``is_test`` flag, and the row counts of the training and test sets."""

    ratings: DataFrame
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.ratings.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.ratings.filter("is_test")


def random_split(ratings: DataFrame, test_ratio: float = 0.2, seed: int = 42) -> Split:
    """Hold out each user-product pair with probability ``test_ratio``. Raise ValueError if the training set is empty.

    Both sets are filters on a hash of the pair and are not materialized, so ``ratings`` should be cheap to read.
    """
    require_test_ratio(test_ratio)
    flagged_ratings = ratings.withColumn(
        "is_test", _pair_random_value(seed) < test_ratio
    )
    split = Split(
        flagged_ratings,
        *flagged_ratings.agg(
            F.count_if(~F.col("is_test")), F.count_if("is_test")
        ).first(),
    )
    if split.n_train == 0:
        raise ValueError("The training side is empty: there are too few valid ratings")
    log.info("Split into %d training and %d test ratings", split.n_train, split.n_test)
    return split


def assign_folds(ratings: DataFrame, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Add a random ``fold_no`` from 1 to ``n_folds``."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds}")
    return ratings.withColumn(
        "fold_no", (_pair_random_value(seed) * n_folds).cast("int") + 1
    )


def leave_last_out(interactions: DataFrame) -> DataFrame:
    """Return the ratings matrix with ``is_test`` set on the latest pair of each user who has at least two pairs.

    Pairs are ordered by their latest ``rated_at``, nulls first. Ties are broken by highest product id.
    """
    pairs = materialize(
        ratings_matrix(interactions, F.max("rated_at").alias("rated_at"))
    )
    latest_product_id = F.max(F.struct("rated_at", "product_id")).getField("product_id")
    held_out = pairs.groupBy("user_id").agg(
        F.when(F.count("*") > 1, latest_product_id).alias("held_out")
    )
    is_test = F.col("product_id").eqNullSafe(F.col("held_out"))
    return salted_join(pairs, held_out, "user_id").select(
        *RATING_COLUMNS, is_test.alias("is_test")
    )


def _pair_random_value(seed: int) -> Column:
    return hash_uniform(
        seed, *(F.col(column).cast("bigint") for column in PAIR_COLUMNS)
    )
