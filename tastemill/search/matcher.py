"""Task-level matching shared by both search strategies: searches one tree for an Arrow table of queries."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels import vector_tree
from tastemill.kernels.batches import to_lists, to_matrix, to_pairs
from tastemill.kernels.vector_tree import NO_ID, TopMatches, VectorTree
from tastemill.validation import require_positive

_MATCHES_TYPE = "array<struct<id:bigint,score:double>>"
MATCH_RESULT_SCHEMA = f"id bigint, matches {_MATCHES_TYPE}"
# Queries are batched because a search needs many times their size in working memory.
_QUERY_BATCH_SIZE = 50_000

# Converts vectors from the form used for storage and shuffles to the form used for scoring.
ScalingFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Matcher:
    """Finds up to ``k`` matches that beat a query's score threshold and are not in its ``excluded`` list.

    The ``stretch`` column is the approximation factor: 1 is exact, and larger values lower the score bounds to prune
    more candidates.
    """

    k: int
    scaled: ScalingFn = np.asarray

    def __post_init__(self) -> None:
        require_positive("top_n", self.k)

    def with_floor(self, queries: DataFrame) -> DataFrame:
        """Add the threshold a new match must beat: the current k-th match, or a -inf sentinel if there is none."""
        kth_match = F.get("matches", self.k - 1)
        score = F.coalesce(kth_match.score, F.lit(-math.inf))
        match_id = F.coalesce(kth_match.id, F.lit(NO_ID))
        return queries.withColumns({"floor_score": score, "floor_id": match_id})

    def match(
        self, tree: VectorTree, queries: pa.Table, carried: tuple[str, ...] = ()
    ) -> pa.Table:
        """Return each query's ``carried`` passthrough columns, id and new matches."""
        offsets = range(0, max(len(queries), 1), _QUERY_BATCH_SIZE)
        results = pa.concat_tables(
            self._match_slice(tree, queries.slice(offset, _QUERY_BATCH_SIZE))
            for offset in offsets
        )
        return pa.table(
            [*queries.select(carried).columns, *results.columns],
            [*carried, *results.column_names],
        )

    def _match_slice(self, tree: VectorTree, queries: pa.Table) -> pa.Table:
        thresholds = get_score_thresholds(queries)
        top_k = TopMatches(*(array.repeat(self.k, axis=1) for array in thresholds))
        if len(queries):
            vectors = self.scaled(to_matrix(queries["features"]))
            approx_factors = np.asarray(queries["stretch"])
            vector_tree.search(
                tree, vectors, top_k, to_pairs(queries["excluded"]), approx_factors
            )
        is_new = (top_k.scores != thresholds.scores) | (top_k.ids != thresholds.ids)
        matches = pa.StructArray.from_arrays(
            [top_k.ids[is_new], top_k.scores[is_new]], ["id", "score"]
        )
        return pa.table(
            {"id": queries["id"], "matches": to_lists(matches, is_new.sum(1))}
        )


def to_unit_length(vectors: np.ndarray) -> np.ndarray:
    vectors_f64 = vectors.astype(np.float64)
    return vectors_f64 / np.linalg.norm(vectors_f64, axis=1, keepdims=True)


def with_empty_matches(queries: DataFrame) -> DataFrame:
    return queries.withColumn("matches", F.array().cast(_MATCHES_TYPE))


def join_exclusions(
    queries: DataFrame,
    exclusion_lists: DataFrame | None,
    join_keys: list[str],
    how: str = "left",
) -> DataFrame:
    if exclusion_lists is None:
        return queries.withColumn("excluded", F.lit(None).cast("array<bigint>"))
    # Force a sort-merge join: Spark's size estimates ignore array lengths and could trigger an oversized broadcast.
    return queries.join(exclusion_lists.hint("merge"), join_keys, how)


def filter_queries_with_exclusions(
    queries: DataFrame, exclusions: DataFrame
) -> DataFrame:
    return queries.join(exclusions.select("id").distinct(), "id", "left_semi")


def extend_schema(df: DataFrame, columns_ddl: str) -> str:
    return ", ".join(
        [*(f"{name} {data_type}" for name, data_type in df.dtypes), columns_ddl]
    )


def get_score_thresholds(queries: pa.Table | pa.RecordBatch) -> TopMatches:
    return TopMatches(
        np.asarray(queries["floor_score"])[:, None],
        np.asarray(queries["floor_id"])[:, None],
    )
