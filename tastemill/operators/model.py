"""Matrix factorization model that predicts a rating as the dot product of a user vector and a product vector."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import dot
from tastemill.operators.joins import batch_join, fits_broadcast, lookup_join
from tastemill.schemas import PAIR_COLUMNS

DEFAULT_RANK = 10


@dataclass(frozen=True)
class FactorModel:
    """User and product factors, each with a unique ``id`` and ``rank`` float ``features``. Ids may use all 64 bits."""

    users: DataFrame
    products: DataFrame
    rank: int

    @classmethod
    def of(cls, users: DataFrame, products: DataFrame) -> "FactorModel":
        return cls(users, products, infer_rank(products.union(users)))

    def vectors(self, id_column: str) -> DataFrame:
        """Return the user or product vectors, depending on ``id_column``."""
        return {"user_id": self.users, "product_id": self.products}[id_column]

    def all_vectors(self) -> DataFrame:
        """Union both factor tables, adding a ``side`` column of 'user' or 'product'."""
        users = self.users.select(F.lit("user").alias("side"), "id", "features")
        return users.union(self.products.select(F.lit("product"), "id", "features"))

    def predict(
        self, pairs: DataFrame, keep_cold: bool = False, is_batch: bool = False
    ) -> DataFrame:
        """Add an unclipped ``prediction`` column. Cold-start pairs are dropped, or get null if ``keep_cold`` is set.

        Set ``is_batch`` when ``pairs`` is one of many materialized batches, to shuffle only the vectors it needs.
        """
        scored = pairs
        how = "left" if keep_cold else "inner"
        is_small_batch = is_batch and fits_broadcast(pairs.select(PAIR_COLUMNS))
        for column in PAIR_COLUMNS:
            vectors = self.vectors(column).toDF(column, f"{column}_vector")
            if is_small_batch:
                scored = batch_join(scored, vectors, pairs.select(column), how)
            else:
                scored = lookup_join(scored, vectors, column, how)
        return scored.select(
            *pairs.columns,
            dot("user_id_vector", "product_id_vector", self.rank).alias("prediction"),
        )


def infer_rank(vectors: DataFrame) -> int:
    first_row = vectors.select(F.size("features")).first()
    return first_row[0] if first_row else DEFAULT_RANK


def upsert_vectors(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the ``existing`` vectors by ``id``."""
    return updates.select("id", "features").union(
        existing.join(updates.select("id"), "id", "left_anti")
    )
