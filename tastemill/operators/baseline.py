"""Baseline predictor that models a rating as the global mean plus a user bias and a product bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.frames import union_batches
from tastemill.operators.joins import repeated_join
from tastemill.operators.ratings import count_pairs_per_id
from tastemill.schemas import ID_COLUMN_BY_SIDE
from tastemill.sources.scratch import drop_scratch_tables, materialize
from tastemill.validation import require_positive

_BIAS_ROW_BYTES = 16


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Fit each user's and product's ``baseline`` (global mean plus bias) using alternating damped means.

    ``damping`` acts as that many extra ratings at the global mean, shrinking the bias of ids with few ratings.
    """
    require_positive("iterations", iterations)
    ratings = materialize(ratings)
    id_stats = count_pairs_per_id(ratings, F.sum("rating").alias("stars"))
    id_counts = [F.count_if(F.col("side") == side) for side in ID_COLUMN_BY_SIDE]
    n_users, n_products, global_mean = id_stats.agg(
        *id_counts, F.try_divide(F.sum("stars"), F.sum("n_pairs"))
    ).first()
    global_mean = F.lit(global_mean).cast("double")

    def compute_biases(ratings_with_bias: DataFrame, id_column: str) -> DataFrame:
        bias = F.sum(F.col("rating") - global_mean - F.col("bias")) / (
            F.count("*") + damping
        )
        return ratings_with_bias.groupBy(id_column).agg(
            F.count("*").alias("n_pairs"), bias.alias("bias")
        )

    # Every broadcast is collected to the driver first, so the size limit applies to the total across all iterations.
    with (
        repeated_join(
            ratings, "user_id", iterations * n_users * _BIAS_ROW_BYTES
        ) as join_user_bias,
        repeated_join(
            ratings, "product_id", iterations * n_products * _BIAS_ROW_BYTES
        ) as join_product_bias,
    ):
        ratings_with_bias, previous_tables = ratings.withColumn("bias", F.lit(0.0)), []
        for _ in range(iterations):
            product_biases = materialize(
                compute_biases(ratings_with_bias, "product_id")
            )
            user_biases = compute_biases(
                join_product_bias(product_biases.drop("n_pairs")), "user_id"
            )
            ratings_with_bias = join_user_bias(user_biases.drop("n_pairs"))
            drop_scratch_tables(*previous_tables)
            previous_tables = [product_biases]
        user_biases = materialize(user_biases)
    return union_batches(
        biases.toDF("id", "n_pairs", "bias").select(
            F.lit(side).alias("side"),
            "id",
            "n_pairs",
            (global_mean + F.col("bias")).alias("baseline"),
        )
        for side, biases in zip(ID_COLUMN_BY_SIDE, (user_biases, product_biases))
    )
