"""Prefix filtering to split large candidate groups whose documents share a long passage but are not near duplicates.

MinHash tokens cannot separate these documents, since most come from the shared passage. Rare shingles can, with no
false negatives: when shingles are sorted by ascending frequency, the prefixes of two similar documents must overlap
(Xiao, Wang, Lin and Yu, WWW 2008).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.shingles import shingle_set
from tastemill.operators.joins import broadcast_if_small, lookup_join
from tastemill.sources.scratch import materialize

_ROUNDING_TOLERANCE = 1e-6


def regroup_by_rare_shingles(
    texts: DataFrame, members: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Regroup ``doc_id, component_id`` rows into neighbourhoods that cover every similar cross-component pair.

    Each neighbourhood contains the documents that have a given shingle in their prefix. It is keyed by the document
    in which that shingle has the lowest position, which is the member most likely to match the others.
    """

    @F.arrow_udf("array<bigint>")
    def compute_shingles(values: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(text.as_py(), width).view(np.int64) for text in values],
            pa.list_(pa.int64()),
        )

    distinct_members = materialize(members.select("doc_id", "component_id").distinct())
    member_texts = texts.join(broadcast_if_small(distinct_members), "doc_id").distinct()
    docs = materialize(
        member_texts.withColumns(
            {"text": F.xxhash64("text"), "shingles": compute_shingles("text")}
        )
    )
    tokens = docs.selectExpr(
        "doc_id",
        "component_id",
        "text",
        "size(shingles) n_shingles",
        "explode(shingles) shingle",
    )
    shared_shingles = materialize(tokens.groupBy("shingle").count().filter("count > 1"))

    # Positional filter: at the first shingle two documents share, `at_best` is an upper bound on their overlap, and
    # each has `place` preceding shingles that the other lacks.
    reverse_rank = F.row_number().over(
        Window.partitionBy("doc_id", "text").orderBy(F.desc("count"), F.desc("shingle"))
    )
    ranked = lookup_join(tokens, shared_shingles, "shingle", rescan=True).withColumn(
        "at_best", reverse_rank
    )
    slack = F.col("at_best") / threshold - F.col("n_shingles") + _ROUNDING_TOLERANCE
    prefixes = materialize(
        ranked.filter(slack >= 0).withColumn(
            "place", F.col("n_shingles") - F.col("at_best")
        )
    )
    earliest = F.min(
        F.struct(
            F.col("place").alias("least_place"), F.col("doc_id").alias("neighbourhood")
        )
    )
    cross_component = F.min("component_id") < F.max("component_id")
    groups = (
        prefixes.groupBy("shingle")
        .agg(earliest.alias("first"), cross_component.alias("is_open"))
        .filter("is_open")
    )
    candidates = lookup_join(
        prefixes, materialize(groups.select("shingle", "first.*")), "shingle"
    )
    return (
        candidates.filter(slack >= F.col("least_place"))
        .select("neighbourhood", "doc_id", "n_shingles")
        .distinct()
    )
