"""Vector search over targets that have been measured as small enough to broadcast."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels import vector_tree
from tastemill.kernels.batches import Batches, coalesce_batches, to_matrix
from tastemill.search.matcher import (
    MATCH_RESULT_SCHEMA,
    Matcher,
    ScalingFn,
    extend_schema,
    join_exclusions,
)

_QUERY_BATCH_BYTES = 16 << 20


class BroadcastTree:
    def __init__(self, targets: DataFrame, scaling_fn: ScalingFn):
        target_table = targets.toArrow().sort_by("id")
        tree = vector_tree.build(
            np.asarray(target_table["id"]),
            scaling_fn(to_matrix(target_table["features"])),
        )
        self._arrays = targets.sparkSession.sparkContext.broadcast(tuple(tree))
        self._ids = F.broadcast(targets.select(F.col("id").alias("in_tree")))

    def search(
        self,
        queries: DataFrame,
        exclusions: DataFrame | None,
        matcher: Matcher,
        only_excluding: bool,
        carried: tuple[str, ...] = (),
    ) -> DataFrame:
        if exclusions is not None:
            # Targets outside the tree become null and collect_list skips them, which bounds each list by the tree size.
            joined = exclusions.join(
                self._ids, F.col("target") == F.col("in_tree"), "left"
            )
            exclusions = joined.groupBy("id").agg(
                F.collect_list("in_tree").alias("excluded")
            )
        tree_arrays = self._arrays

        def match_batches(batches: Batches) -> Batches:
            for table in coalesce_batches(batches, _QUERY_BATCH_BYTES):
                yield from matcher.match(
                    vector_tree.VectorTree(*tree_arrays.value), table, carried
                ).to_batches()

        search_input = join_exclusions(
            queries.repartition("id"),
            exclusions,
            ["id"],
            "inner" if only_excluding else "left",
        )
        return (
            matcher.with_floor(search_input)
            .drop("matches")
            .mapInArrow(
                match_batches,
                extend_schema(search_input.select(*carried), MATCH_RESULT_SCHEMA),
            )
        )
