"""Graph operations on the bipartite review graph, where each rating is an edge between a user and a product."""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.kernels.batches import Batches, coalesce_batches
from tastemill.kernels.components import component_roots
from tastemill.limits import HOT_KEY_ROWS
from tastemill.operators.joins import lookup_join, filter_by_keys
from tastemill.operators.reviews import MIN_REVIEWS
from tastemill.schemas import OPPOSITE_ID_COLUMN, PAIR_COLUMNS
from tastemill.sources.scratch import drop_scratch_tables, materialize, get_table_size
from tastemill.validation import require_positive

_LINK_BYTES_AT_ONCE = 64 << 20
_COMPONENT_COUNTS = ["n_users", "n_products", "n_pairs"]


def k_core(triples: DataFrame, min_count: int = MIN_REVIEWS) -> DataFrame:
    """Return the largest subset of the distinct triples in which every user and product has degree >= ``min_count``.

    Low-degree users and products are pruned alternately until none remain. Each side has a degree table that is
    updated incrementally by subtracting the triples of the ids just pruned. Those triples are read from a copy sorted
    by that side's id, so the many late iterations, which prune only a few ids each, scan only a few Parquet pages.
    """
    require_positive("min_count", min_count)
    edges = materialize(triples)
    sorted_by = {
        column: materialize(edges.orderBy(column, other))
        for column, other in OPPOSITE_ID_COLUMN.items()
    }
    degrees = {
        column: materialize(rows.groupBy(column).count())
        for column, rows in sorted_by.items()
    }
    core_degrees = dict(degrees)
    for step, (column, other) in enumerate(itertools.cycle(OPPOSITE_ID_COLUMN.items())):
        # Skip ids that were already pruned (negative count) and ids with no edges left to remove (zero count).
        pruned_ids = materialize(
            degrees[column]
            .filter(F.col("count").between(1, min_count - 1))
            .select(column)
        )
        core_degrees[column] = degrees[column].filter(F.col("count") >= min_count)
        # After the first iteration, the other side is already pruned, so nothing to prune here means convergence.
        if step and not get_table_size(pruned_ids).n_rows:
            break
        decrements = filter_by_keys(sorted_by[column], pruned_ids).select(
            other, F.lit(-1).alias("count")
        )
        updated = materialize(
            core_degrees[other]
            .union(decrements)
            .groupBy(other)
            .agg(F.sum("count").alias("count"))
        )
        drop_scratch_tables(pruned_ids, degrees[other])
        degrees[other] = updated
    drop_scratch_tables(pruned_ids, *sorted_by.values())
    for column in PAIR_COLUMNS:
        edges = lookup_join(
            edges, core_degrees[column].select(column), column, "left_semi"
        )
    return edges.select(triples.columns)


def connected_components(triples: DataFrame) -> DataFrame:
    """Return each connected component's minimum user id (``first_reviewer``) and user, product and pair counts.

    Uses graph contraction instead of label propagation, so the giant component never becomes a hot key. Each user is
    first merged into one of their products. Each task then finds the components of its own edges, and every node is
    merged into the first node, in a random order, of the local components it belongs to. This shrinks even a long
    path by a constant factor per iteration and collapses a dense graph immediately. Counts are summed as nodes merge.
    """
    pairs = materialize(triples.select(PAIR_COLUMNS).distinct())
    anchors = materialize(
        pairs.groupBy("user_id").agg(_random_choice("product_id", 0).alias("anchor"))
    )
    users = anchors.selectExpr(
        "anchor AS node", "user_id AS first_reviewer", "1L", "0L", "0L"
    )
    products = (
        pairs.groupBy("product_id")
        .count()
        .selectExpr("product_id", "NULL", "0L", "1L", "count")
    )
    nodes = _merge_nodes(
        users.union(products).toDF("node", "first_reviewer", *_COMPONENT_COUNTS)
    )
    links = _deduplicate_links(
        lookup_join(pairs, anchors, "user_id").select("anchor", "product_id")
    )

    for step in itertools.count(1):
        if get_table_size(links).n_rows <= HOT_KEY_ROWS.get(triples.sparkSession):
            return _merge_nodes(
                _relabel_nodes(
                    nodes, _islands_by_task(links.repartition(1), step, math.inf)
                )
            ).drop("node")
        local_roots = materialize(_islands_by_task(links, step, _LINK_BYTES_AT_ONCE))
        node_mapping = materialize(
            local_roots.groupBy("node").agg(
                _random_choice("target", step).alias("target")
            )
        )
        nodes = materialize(_merge_nodes(_relabel_nodes(nodes, node_mapping)))
        remapped = lookup_join(
            lookup_join(local_roots, node_mapping.toDF("node", "a"), "node"),
            node_mapping.toDF("target", "b"),
            "target",
        )
        old_links = links
        links = _deduplicate_links(remapped.select("a", "b"))
        drop_scratch_tables(old_links, local_roots, node_mapping)


def _seeded_hash(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column)


def _random_choice(column: str, seed: int) -> Column:
    return F.min(F.struct(_seeded_hash(column, seed), column)).getField(column)


def _deduplicate_links(ends: DataFrame) -> DataFrame:
    normalized = (
        ends.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    return materialize(normalized.distinct())


def _relabel_nodes(nodes: DataFrame, node_mapping: DataFrame) -> DataFrame:
    return nodes.join(node_mapping, "node", "left").withColumn(
        "node", F.coalesce("target", "node")
    )


def _merge_nodes(nodes: DataFrame) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in _COMPONENT_COUNTS)
    return nodes.groupBy("node").agg(
        F.min("first_reviewer").alias("first_reviewer"), *counts
    )


def _islands_by_task(links: DataFrame, seed: int, max_bytes: float) -> DataFrame:
    """Map each ``node`` to its component's root (``target``), separately for each chunk of a task's edges."""

    def find_local_roots(batches: Batches) -> Batches:
        for chunk in coalesce_batches(batches, max_bytes):
            endpoints = pa.concat_arrays([*chunk["a"].chunks, *chunk["b"].chunks])
            order = np.argsort(np.append(chunk["order_a"], chunk["order_b"]))
            # Dictionary encoding assigns indices by first appearance, so they follow the random order.
            encoded = endpoints.take(order).dictionary_encode()
            node_indices = np.empty(len(endpoints), int)
            node_indices[order] = encoded.indices
            roots = component_roots(
                *node_indices.reshape(2, -1), len(encoded.dictionary)
            )
            yield pa.record_batch(
                {"node": encoded.dictionary, "target": encoded.dictionary.take(roots)}
            )

    with_sort_keys = links.withColumns(
        {f"order_{endpoint}": _seeded_hash(endpoint, seed) for endpoint in ("a", "b")}
    )
    return with_sort_keys.mapInArrow(find_local_roots, "node string, target string")
