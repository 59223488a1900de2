"""Vector search over any number of targets, partitioned into size-bounded shards of nearby vectors.

Queries are shuffled to shards in rounds. In the first round, each query probes the shard with the highest score bound.
Later rounds probe more shards, but only unvisited ones whose bound still beats the query's threshold. A query finishes
when none remain. Query vectors are sent only to the shards they probe; shard vectors are shuffled as compressed chunks.

The largest dot products mostly come from the targets with the largest norms, and a few of these inflate a shard's bound
for every query. They are therefore split off, broadcast and searched before the first round, after which most queries
need no shard probes.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.functions.columns import hash_uniform
from tastemill.functions.vectors import length
from tastemill.kernels import vector_tree
from tastemill.kernels.batches import (
    Batches,
    coalesce_batches,
    slice_batches,
    to_lists,
    to_matrix,
    to_pairs,
)
from tastemill.kernels.packed import pack, unpack_column
from tastemill.kernels.vector_tree import BoundingBoxes, VectorTree
from tastemill.limits import SHARD_VECTORS
from tastemill.operators.frames import union_batches
from tastemill.operators.joins import lookup_join, salted_join
from tastemill.operators.ordering import number_rows
from tastemill.search.broadcast import BroadcastTree
from tastemill.search.matcher import (
    MATCH_RESULT_SCHEMA,
    Matcher,
    ScalingFn,
    extend_schema,
    get_score_thresholds,
    filter_queries_with_exclusions,
    join_exclusions,
)
from tastemill.sources.scratch import materialize, materialize_and_clean_up

# Beyond this count, shard size grows instead. This bounds the sample and every table with one row per shard.
_MAX_SHARDS = 4_096
_SAMPLES_PER_SHARD = 128
_TOP_NORM_SAMPLE_SIZE = 1_024
_ROUND_GROWTH_FACTOR = 8
_BOUND_VALUES_PER_BATCH = 2_000_000
_EXCLUDED_IDS_PER_PROBE = 16
_CHUNK_SOURCE_BYTES = 8 << 20


class ShardedIndex:
    def __init__(
        self,
        targets: DataFrame,
        n_targets: int,
        rank: int,
        scaling_fn: ScalingFn,
        max_broadcast_rows: int,
    ):
        self._capacity = max(
            SHARD_VECTORS.get(targets.sparkSession), math.ceil(n_targets / _MAX_SHARDS)
        )
        is_top_norm, n_top_norm = _build_top_norm_filter(
            targets, rank, min(max_broadcast_rows, self._capacity)
        )
        self._longest = (
            BroadcastTree(targets.filter(is_top_norm), scaling_fn)
            if n_top_norm
            else None
        )
        targets = targets.filter(~is_top_norm)
        tree = _build_partition_tree(
            targets, n_targets - n_top_norm, self._capacity, scaling_fn
        )
        self._members = _assign_shards(
            materialize(_assign_cells(targets, tree, scaling_fn)), self._capacity
        )
        self._parcels = materialize(
            self._members.mapInArrow(
                _pack_shard_vectors, "shard bigint, ids binary, values binary"
            )
        )
        self._axes = tree.axes
        self._dtype = tree.vectors.dtype
        self._names, self._boxes = _compute_bounding_boxes(
            self._members, tree.axes, rank, scaling_fn
        )

    def search(
        self,
        queries: DataFrame,
        exclusions: DataFrame | None,
        matcher: Matcher,
        only_excluding: bool,
    ) -> DataFrame:
        """Materialize the matches and drop each round's intermediate tables, which hold the query vectors."""
        run_rounds = partial(
            self._in_waves, queries, exclusions, matcher, only_excluding
        )
        return materialize_and_clean_up(queries.sparkSession, run_rounds)

    def _in_waves(
        self,
        queries: DataFrame,
        exclusions: DataFrame | None,
        matcher: Matcher,
        only_excluding: bool,
    ) -> DataFrame:
        excluded_pairs = (
            None
            if exclusions is None
            else materialize(exclusions.select("id", "target"))
        )
        if self._longest is not None:
            queries = self._longest.search(
                queries,
                excluded_pairs,
                matcher,
                only_excluding,
                carried=("features", "stretch"),
            )
        elif excluded_pairs is not None and only_excluding:
            queries = filter_queries_with_exclusions(queries, excluded_pairs)

        pending = queries.withColumn("visited", F.array().cast("array<bigint>"))
        finished, max_probes = [], 1
        while True:
            planned = materialize(self._plan_visits(pending, matcher, max_probes))
            finished.append(planned.filter(F.size("next") == 0).select("id", "matches"))
            active_queries = planned.filter(F.size("next") > 0)
            if active_queries.isEmpty():
                return union_batches(finished)
            if max_probes == 1 and excluded_pairs is not None:
                exclusions = self._excluded_per_shard(excluded_pairs, active_queries)
            probes = matcher.with_floor(active_queries).withColumn(
                "shard", F.explode("next")
            )
            probes = join_exclusions(
                probes.drop("matches", "visited", "next", "wants_more"),
                exclusions,
                ["id", "shard"],
            )
            if max_probes == 1 and self._longest is None:
                # The first probe returns the query's full state, so no join with earlier results is needed.
                results = self._visit(
                    probes, matcher, carried=("features", "stretch", "shard")
                )
                pending = results.withColumn("visited", F.array("shard")).drop("shard")
            else:
                prior_matches = active_queries.select("id", "matches", "wants_more")
                merged = _merge_matches(
                    prior_matches, self._visit(probes, matcher), matcher.k
                )
                unfinished = active_queries.filter("wants_more")
                if unfinished.isEmpty():
                    return union_batches([*finished, merged.drop("wants_more")])
                merged = materialize(merged)
                finished.append(merged.filter("NOT wants_more").drop("wants_more"))
                unfinished = unfinished.select(
                    "id",
                    "features",
                    "stretch",
                    F.concat("visited", "next").alias("visited"),
                )
                pending = unfinished.join(
                    merged.filter("wants_more").drop("wants_more").hint("merge"), "id"
                )
            max_probes *= _ROUND_GROWTH_FACTOR

    def _excluded_per_shard(
        self, excluded_pairs: DataFrame, active_queries: DataFrame
    ) -> DataFrame:
        """Group ``excluded`` targets by query and shard, for queries still active after the top-norm search."""
        if self._longest is not None:
            excluded_pairs = materialize(
                lookup_join(
                    excluded_pairs,
                    active_queries.select("id"),
                    "id",
                    "left_semi",
                    rescan=True,
                )
            )
        with_shard = salted_join(
            excluded_pairs,
            self._members.select(F.col("id").alias("target"), "shard"),
            "target",
        )
        return materialize(
            with_shard.groupBy("id", "shard").agg(
                F.collect_list("target").alias("excluded")
            )
        )

    def _plan_visits(
        self, queries: DataFrame, matcher: Matcher, max_probes: int
    ) -> DataFrame:
        """Add ``next``: each query's top ``max_probes`` unvisited shards that could still improve its matches.

        ``wants_more`` is true if more candidate shards remain. Once false it stays false, as the threshold only rises.
        ``features`` is set to null for queries with no shards left to probe, to avoid storing the vector again.
        """
        shard_ids = self._names
        boxes = self._boxes
        axes = self._axes
        dtype = self._dtype
        id_order = np.argsort(shard_ids)

        def plan_probes(batches: Batches) -> Batches:
            for batch in slice_batches(
                batches, _BOUND_VALUES_PER_BATCH // boxes.low.size
            ):
                directions, norms = vector_tree.to_polar(
                    matcher.scaled(to_matrix(batch["features"])), axes
                )
                approx_factors = np.asarray(batch["stretch"])
                unit_bounds = vector_tree.score_upper_bound(
                    boxes,
                    np.arange(len(shard_ids)),
                    directions[:, None],
                    approx_factors[:, None],
                )
                score_bounds = vector_tree.round_scores(
                    norms[:, None] * unit_bounds, dtype
                )
                is_candidate = get_score_thresholds(batch).beaten_by(
                    np.arange(len(batch))[:, None], score_bounds, boxes.first_id
                )
                rows, visited = to_pairs(batch["visited"])
                is_candidate[
                    rows, id_order[np.searchsorted(shard_ids, visited, sorter=id_order)]
                ] = False
                probe_order = np.argsort(
                    np.where(is_candidate, -score_bounds, np.inf), axis=1, kind="stable"
                )[:, :max_probes]
                is_selected = np.take_along_axis(is_candidate, probe_order, axis=1)
                planned = batch.append_column(
                    "next",
                    to_lists(shard_ids[probe_order][is_selected], is_selected.sum(1)),
                )
                yield planned.append_column(
                    "wants_more", pa.array(is_candidate.sum(1) > max_probes)
                )

        with_thresholds = matcher.with_floor(queries)
        schema = extend_schema(
            with_thresholds, "next array<bigint>, wants_more boolean"
        )
        routed = with_thresholds.mapInArrow(plan_probes, schema).select(
            *queries.columns, "next", "wants_more"
        )
        return routed.withColumn(
            "features", F.when(F.size("next") > 0, F.col("features"))
        )

    def _visit(
        self, probes: DataFrame, matcher: Matcher, carried: tuple[str, ...] = ()
    ) -> DataFrame:
        """Search each shard for the queries routed to it, passing their ``carried`` columns through.

        To handle skew, hot shards are replicated across tasks in proportion to their query load.
        """
        weight = (
            1 + F.coalesce(F.array_size("excluded"), F.lit(0)) / _EXCLUDED_IDS_PER_PROBE
        )
        shard_load = probes.groupBy("shard").agg(
            F.ceil(F.sum(weight) / (self._capacity / 2)).alias("copies")
        )
        load_table = shard_load.toArrow()
        replica_counts = F.broadcast(
            probes.sparkSession.createDataFrame(load_table, shard_load.schema)
        )
        # Groups are few and expensive, so over-partition to make it unlikely that two share a task.
        n_partitions = 4 * int(np.sum(load_table["copies"]))

        def group_by_replica(df: DataFrame, replica_id: Column) -> GroupedData:
            salted = (
                df.join(replica_counts, "shard")
                .withColumn("copy", replica_id)
                .drop("copies")
            )
            return salted.repartition(n_partitions, "shard", "copy").groupBy(
                "shard", "copy"
            )

        def match_shard(queries: pa.Table, chunks: pa.Table) -> pa.Table:
            ids = unpack_column(chunks["ids"])
            id_order = np.argsort(ids)
            vectors = unpack_column(chunks["values"]).reshape(len(ids), -1)
            return matcher.match(
                vector_tree.build(ids[id_order], matcher.scaled(vectors[id_order])),
                queries,
                carried,
            )

        query_groups = group_by_replica(probes, F.pmod(F.xxhash64("id"), "copies"))
        shard_groups = group_by_replica(
            self._parcels, F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        return query_groups.cogroup(shard_groups).applyInArrow(
            match_shard, extend_schema(probes.select(*carried), MATCH_RESULT_SCHEMA)
        )


def _build_top_norm_filter(
    targets: DataFrame, rank: int, limit: int
) -> tuple[Column, int]:
    """Return a predicate matching up to ``limit`` top-norm targets (never all targets) and its match count.

    The cutoff is estimated from targets sampled by id hash, so it does not depend on partitioning.
    """
    fraction = min(1.0, _TOP_NORM_SAMPLE_SIZE / max(limit, 1))
    norm = length("features", rank)
    # Aim slightly below the limit to allow for sampling error.
    sorted_norms = (
        targets.filter(hash_uniform(1, "id") < fraction)
        .select(norm.alias("length"))
        .orderBy(F.desc("length"))
    )
    if sample := sorted_norms.take(math.ceil(0.8 * fraction * limit)):
        is_top_norm = norm > sample[-1].length
        if (n_top_norm := targets.filter(is_top_norm).count()) <= limit:
            return is_top_norm, n_top_norm
    return F.lit(False), 0


def _build_partition_tree(
    targets: DataFrame, n_targets: int, capacity: int, scaling_fn: ScalingFn
) -> VectorTree:
    """Build a tree from a sample, where each leaf is a cell covering up to about ``capacity`` of all targets."""
    sample_size = _SAMPLES_PER_SHARD * math.ceil(n_targets / capacity)
    sample = (
        targets.filter(hash_uniform(0, "id") < sample_size / n_targets)
        .limit(2 * sample_size)
        .toArrow()
        .sort_by("id")
    )
    # Aim slightly below capacity so that sampling error rarely makes a cell overflow into a second shard.
    leaf_size = math.ceil(0.8 * len(sample) * capacity / n_targets)
    return vector_tree.build(
        np.asarray(sample["id"]), scaling_fn(to_matrix(sample["features"])), leaf_size
    )


def _assign_cells(
    targets: DataFrame, tree: VectorTree, scaling_fn: ScalingFn
) -> DataFrame:
    routing_tree = tree._replace(ids=None, vectors=None, copy_no=None, id_order=None)

    def add_cell_ids(batches: Batches) -> Batches:
        for batch in batches:
            points = scaling_fn(to_matrix(batch["features"])) @ routing_tree.axes
            yield batch.append_column(
                "cell", pa.array(vector_tree.nearest_leaf(routing_tree, points))
            )

    return targets.mapInArrow(add_cell_ids, extend_schema(targets, "cell bigint"))


def _assign_shards(targets: DataFrame, capacity: int) -> DataFrame:
    """Assign one shard per cell. Only oversized cells are sorted and split, so duplicate vectors can span shards."""
    oversized_cells = [
        row.cell
        for row in targets.groupBy("cell")
        .count()
        .filter(F.col("count") > capacity)
        .collect()
    ]
    numbered = targets.withColumn("place", F.lit(0))
    if oversized_cells:
        is_oversized = F.col("cell").isin(oversized_cells)
        oversized_rows = number_rows(
            targets.filter(is_oversized), ["features", "id"], "place", within=["cell"]
        )
        numbered = numbered.filter(~is_oversized).union(oversized_rows)
    return numbered.selectExpr(
        f"shiftleft(cell, 32) + place div {capacity} AS shard", "id", "features"
    )


def _pack_shard_vectors(members: Batches) -> Batches:
    """Pack the vectors of each coalesced batch into one row per shard."""
    for table in coalesce_batches(members, _CHUNK_SOURCE_BYTES):
        ordered = table.sort_by([("shard", "ascending"), ("id", "ascending")])
        shard_ids, offsets = np.unique(ordered["shard"].to_numpy(), return_index=True)
        columns = {
            "ids": ordered["id"].to_numpy(),
            "values": to_matrix(ordered["features"]),
        }
        packed_columns = {
            name: list(map(pack, np.split(values, offsets[1:])))
            for name, values in columns.items()
        }
        yield pa.record_batch({"shard": shard_ids} | packed_columns)


def _compute_bounding_boxes(
    members: DataFrame, axes: np.ndarray, rank: int, scaling_fn: ScalingFn
) -> tuple[np.ndarray, BoundingBoxes]:
    """Return shard ids and bounding boxes, sorted by minimum target id so equal bounds follow the match tie-break."""
    coordinates = [f"x{axis}" for axis in range(rank)]

    def rotate(batches: Batches) -> Batches:
        for batch in batches:
            points = scaling_fn(to_matrix(batch["features"])) @ axes
            columns = [
                batch["shard"],
                batch["id"],
                np.linalg.norm(points, axis=1),
                *points.T,
            ]
            yield pa.record_batch(
                columns, names=["shard", "id", "length", *coordinates]
            )

    schema = ", ".join(
        [
            "shard bigint, id bigint, length double",
            *(f"{name} double" for name in coordinates),
        ]
    )
    stats = (
        members.mapInArrow(rotate, schema)
        .groupBy("shard")
        .agg(
            F.array(*map(F.min, coordinates)).alias("low"),
            F.array(*map(F.max, coordinates)).alias("high"),
            F.max("length").alias("radius"),
            F.min("id").alias("first_id"),
        )
        .toArrow()
        .sort_by("first_id")
    )
    corners = to_matrix(stats["low"]), to_matrix(stats["high"])
    return np.asarray(stats["shard"]), BoundingBoxes(
        *corners, np.asarray(stats["radius"]), np.asarray(stats["first_id"])
    )


def _merge_matches(queries: DataFrame, probe_results: DataFrame, k: int) -> DataFrame:
    """Merge the probe results into each query's ``matches``, keeping the top ``k``."""
    new_matches = (
        probe_results.filter(F.size("matches") > 0)
        .groupBy("id")
        .agg(F.flatten(F.collect_list("matches")).alias("gained"))
    )
    top_k = F.coalesce(_top_k_matches(F.concat("matches", "gained"), k), "matches")
    return (
        queries.join(new_matches.hint("merge"), "id", "left")
        .withColumn("matches", top_k)
        .drop("gained")
    )


def _top_k_matches(matches: Column, k: int) -> Column:
    ranked = F.sort_array(
        F.transform(
            matches, lambda m: F.struct((-m.score).alias("order"), m.alias("match"))
        )
    )
    return F.slice(ranked, 1, k).getField("match")
