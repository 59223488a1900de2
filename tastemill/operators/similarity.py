"""Cosine similarity between factor vectors. Zero vectors are excluded because their similarity is undefined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import dot, length
from tastemill.operators.joins import HotKeys, lookup_join
from tastemill.operators.model import infer_rank
from tastemill.operators.recommend import explode_with_rank
from tastemill.schemas import PAIR_COLUMNS
from tastemill.search.index import VectorIndex
from tastemill.sources.scratch import materialize
from tastemill.validation import require_positive

# Compare similarities to this many decimal places so that floating-point error does not break ties.
_COSINE_DECIMALS = 12


def find_nearest_neighbours(
    vectors: DataFrame, top_n: int = 5, recall: float = 1.0
) -> DataFrame:
    """Return each vector's ``top_n`` nearest neighbours as rows of ``id``, ``rank``, ``similar_id`` and ``cosine``.

    Self-matches are excluded, and ties are broken by lowest id.
    """
    require_positive("top_n", top_n)
    nonzero_vectors = _with_nonzero_norm(vectors, infer_rank(vectors))
    neighbours = F.filter("matches", lambda match: match.id != F.col("id"))
    nearest = F.slice(neighbours, 1, top_n).cast(
        "array<struct<similar_id:bigint,cosine:double>>"
    )
    matches = VectorIndex(nonzero_vectors, by_cosine=True).best_matches(
        nonzero_vectors, top_n + 1, recall=recall
    )
    return explode_with_rank(matches.select("id", nearest.alias("nearest")), "nearest")


def find_most_similar_rated_product(
    recs: DataFrame, rated_pairs: DataFrame, product_factors: DataFrame
) -> DataFrame:
    """For each distinct recommended user-product pair, find the most similar other product that the user has rated.

    Adds ``because_of`` and ``cosine``, both null if there is nothing to compare. The cost per user is history size
    times recommendation count, and users with long histories are split across tasks to limit skew.
    """
    rank = infer_rank(product_factors)
    nonzero_vectors = _with_nonzero_norm(product_factors, rank)
    recs = materialize(recs)
    history = materialize(rated_pairs.withColumnRenamed("product_id", "because_of"))
    rated_vectors = lookup_join(
        history,
        nonzero_vectors.toDF("because_of", "rated", "rated_length"),
        "because_of",
    )
    rec_vectors = lookup_join(
        recs,
        nonzero_vectors.toDF("product_id", "offered", "offered_length"),
        "product_id",
    )

    cosine = dot("rated", "offered", rank) / (
        F.col("rated_length") * F.col("offered_length")
    )
    sort_key = F.struct(
        -F.rint(F.col("cosine") * 10.0**_COSINE_DECIMALS), "because_of", "cosine"
    )
    most_similar = (
        HotKeys.of(history, "user_id")
        .join(rated_vectors, rec_vectors, "inner")
        .filter("because_of != product_id")
        .select(*PAIR_COLUMNS, "because_of", cosine.alias("cosine"))
        .groupBy(PAIR_COLUMNS)
        .agg(F.min(sort_key).alias("closest"))
    )
    return recs.join(most_similar, PAIR_COLUMNS, "left").select(
        *PAIR_COLUMNS, "closest.because_of", "closest.cosine"
    )


def _with_nonzero_norm(vectors: DataFrame, rank: int) -> DataFrame:
    return vectors.select(
        "id", "features", length("features", rank).alias("length")
    ).filter("length > 0")
