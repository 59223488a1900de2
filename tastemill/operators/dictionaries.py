"""Dictionary-encode raw string ids as dense integers. A dictionary has ``side``, ``raw_id`` and ``id`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import explode_sides
from tastemill.operators.joins import fits_broadcast, lookup_join
from tastemill.operators.ordering import collect_in_rank_order, number_rows
from tastemill.operators.recommend import fill_missing_users, explode_with_rank
from tastemill.schemas import ID_COLUMN_BY_SIDE


def build_dictionaries(triples: DataFrame) -> DataFrame:
    """Assign zero-based ids to users and products separately, in code point order."""
    return assign_dense_ids(_distinct_raw_ids(triples))


def assign_dense_ids(raw_ids: DataFrame) -> DataFrame:
    """Add a dense ``id`` to distinct rows of ``side`` and ``raw_id``."""
    return number_rows(raw_ids, ["raw_id"], "id", within=["side"])


def build_new_entries(dictionaries: DataFrame, triples: DataFrame) -> DataFrame:
    """Build entries for raw ids missing from the dictionaries, continuing from each side's maximum id."""
    new_raw_ids = _distinct_raw_ids(triples).join(
        dictionaries, ["side", "raw_id"], "left_anti"
    )
    id_offsets = F.broadcast(
        dictionaries.groupBy("side").agg((F.max("id") + 1).alias("taken"))
    )
    new_entries = assign_dense_ids(new_raw_ids).join(id_offsets, "side", "left")
    return new_entries.select(
        "side", "raw_id", (F.col("id") + F.coalesce("taken", F.lit(0))).alias("id")
    )


def encode(triples: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Replace the raw ids in distinct triples with their integer ids. The triples should be cheap to scan."""
    encoded = triples
    can_broadcast = fits_broadcast(dictionaries)
    for side, column in ID_COLUMN_BY_SIDE.items():
        dictionary = select_dictionary(dictionaries, side, column, "id")
        if can_broadcast:
            encoded = encoded.join(F.broadcast(dictionary), column)
        else:
            encoded = lookup_join(
                encoded, dictionary, column, rescan=encoded is triples
            )
        encoded = encoded.drop(column).withColumnRenamed("id", column)
    return encoded.select(triples.columns)


def decode_documents(documents: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add the ``reviewer_id`` to each user's document and the ``asin`` to each of its entries."""
    entries = lookup_join(
        explode_with_rank(documents),
        select_dictionary(dictionaries, "product", "asin", "product_id"),
        "product_id",
    )
    entry = F.struct("product_id", "asin", "score")
    recommendations = entries.groupBy("user_id").agg(
        collect_in_rank_order(entry).alias("recommendations")
    )
    users = documents.select("user_id").join(
        select_dictionary(dictionaries, "user", "reviewer_id", "user_id"), "user_id"
    )
    return fill_missing_users(users, recommendations)


def select_dictionary(
    dictionaries: DataFrame, side: str, raw_alias: str, id_alias: str
) -> DataFrame:
    return dictionaries.filter(F.col("side") == side).select(
        F.col("raw_id").alias(raw_alias), F.col("id").alias(id_alias)
    )


def _distinct_raw_ids(triples: DataFrame) -> DataFrame:
    return triples.select(explode_sides()).toDF("side", "raw_id").distinct()
