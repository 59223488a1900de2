"""Connected components of the graph of linked documents."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels.batches import Batches, coalesce_batches
from tastemill.kernels.components import component_roots
from tastemill.limits import HOT_KEY_ROWS
from tastemill.operators.joins import lookup_join
from tastemill.sources.scratch import drop_scratch_tables, materialize, get_table_size

_LINK_BYTES_PER_CHUNK = 32 << 20


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in the edge list ``a, b`` with the smallest id in its component, as ``component_id``."""
    edges = materialize(edges.select("a", "b"))
    if _fits_single_task(edges):
        return materialize(
            _find_local_components(edges.repartition(1), None, math.inf).toDF(
                "doc_id", "component_id"
            )
        )
    roots = _find_roots(edges, 1)
    min_ids = materialize(
        roots.groupBy("root").agg(F.min("node").alias("component_id"))
    )
    return materialize(
        lookup_join(roots, min_ids, "root").selectExpr("node AS doc_id", "component_id")
    )


def _find_roots(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to a ``root`` that identifies its component, contracting the graph until it fits in one task.

    Each task finds the components of its own edges, and every node is merged into the first node, in a random order,
    of the local components it belongs to. This shrinks even a long path by a constant factor per iteration, and
    collapses a dense graph immediately.
    """
    if _fits_single_task(edges):
        return materialize(
            _find_local_components(edges.repartition(1), iteration, math.inf)
        )
    local_roots = materialize(
        _find_local_components(edges, iteration, _LINK_BYTES_PER_CHUNK)
    )
    merges = materialize(
        local_roots.groupBy("node").agg(
            F.min_by("root", F.xxhash64(F.lit(iteration), "root")).alias("target")
        )
    )
    contracted = lookup_join(
        lookup_join(local_roots, merges.toDF("node", "a"), "node"),
        merges.toDF("root", "b"),
        "root",
    )
    remaining = materialize(
        contracted.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    resolved = lookup_join(
        merges,
        _find_roots(remaining, iteration + 1).toDF("target", "root"),
        "target",
        "left",
    )
    roots = materialize(
        resolved.select("node", F.coalesce("root", "target").alias("root"))
    )
    drop_scratch_tables(local_roots, merges, remaining)
    return roots


def _fits_single_task(edges: DataFrame) -> bool:
    return get_table_size(edges).n_rows <= HOT_KEY_ROWS.get(edges.sparkSession)


def _find_local_components(
    edges: DataFrame, seed: int | None, max_bytes: float
) -> DataFrame:
    """Map each ``node`` to its component's ``root`` within each chunk of a partition's edges.

    The root is the node with the smallest id, or with the smallest hash if ``seed`` is given.
    """

    def find_components(batches: Batches) -> Batches:
        for chunk in coalesce_batches(batches, max_bytes):
            endpoints = np.append(chunk["a"], chunk["b"])
            ranks = np.append(chunk["rank_a"], chunk["rank_b"])
            _, first_indices, node_indices = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[
                        component_roots(*node_indices.reshape(2, -1), len(nodes))
                    ],
                }
            )

    # For a fixed seed, the hash of a 64-bit integer is a permutation, so ranks never collide.
    ranks = {
        f"rank_{end}": F.col(end) if seed is None else F.xxhash64(F.lit(seed), end)
        for end in ("a", "b")
    }
    return edges.withColumns(ranks).mapInArrow(
        find_components, "node bigint, root bigint"
    )
