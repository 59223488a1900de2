"""Candidate generation for the chosen-path set similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

All documents start at the root of each of several independent trees. A node samples MinHash sketch positions by
hashing its path, and splits its documents by their tokens at those positions. It samples 1 / threshold positions on
average, so a pair at the threshold shares one child on average, while less similar pairs are quickly separated.
Splitting stops at small nodes, where all sketches are compared pairwise.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import hash_uniform
from tastemill.kernels.batches import Batches
from tastemill.kernels.components import component_roots
from tastemill.limits import shuffle_partitions
from tastemill.llm.batches import iter_sorted_groups
from tastemill.llm.components import label_components
from tastemill.llm.shingles import SKETCH_TOKENS, TOKEN_TYPE
from tastemill.operators.frames import union_batches
from tastemill.operators.joins import broadcast_if_small, lookup_join
from tastemill.sources.scratch import materialize
from tastemill.validation import require_positive

_LEVELS_PER_ROUND = 3
_MEMBERS_PER_BATCH = 100_000


@dataclass(frozen=True)
class ForestSettings:
    """Candidate search parameters. The number of trees is derived from ``recall``.

    ``recall`` is the probability of finding a pair exactly at the threshold, even if its nodes stay oversized for all
    ``rounds`` of three levels. More similar pairs, and pairs in typical small nodes, are missed far less often.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 200
    rounds: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1], and recall in (0, 1)")
        require_positive("leaf_size", self.leaf_size)
        require_positive("rounds", self.rounds)

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch tokens for a candidate pair. Uses 1% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_odds()), (1 - self.recall) / 100, side="right"
            )
        )

    @property
    def n_trees(self) -> int:
        """Trees needed for ``recall``, from the branching process of a pair's shared nodes at each token match count."""
        agreement_probs = self._agreement_odds()[max(self.min_agreement, 1) :]
        match_rates = (
            np.arange(SKETCH_TOKENS + 1 - len(agreement_probs), SKETCH_TOKENS + 1)
            / SKETCH_TOKENS
        )
        extra_sample_prob, base_samples = math.modf(1 / self.threshold)
        miss_prob = np.zeros(len(agreement_probs))
        for _ in range(self.rounds * _LEVELS_PER_ROUND):
            child_miss_prob = 1 - match_rates + match_rates * miss_prob
            miss_prob = child_miss_prob**base_samples * (
                1 - extra_sample_prob + extra_sample_prob * child_miss_prob
            )
        n_trees = 1
        while agreement_probs @ miss_prob**n_trees > 0.99 * (1 - self.recall):
            n_trees += 1
        return n_trees

    def _agreement_odds(self) -> np.ndarray:
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def find_neighbourhoods(sketches: DataFrame, settings: ForestSettings) -> DataFrame:
    """Group ``doc_id, sketch`` rows so that similar documents share at least one ``neighbourhood``.

    Each leaf yields the connected components of its matching sketches, labelled by minimum id so that results are
    deduplicated across trees. Nodes still oversized after the last round hold clusters of near-duplicates that no
    token separates. Overlapping clusters are merged into one neighbourhood of unbounded size.
    """
    leaves, oversized = _build_forest(sketches, settings)
    if oversized is None:
        return _compare_sketches(
            leaves,
            sketches.withColumn("crowd", F.col("doc_id")),
            settings.min_agreement,
        ).distinct()
    clusters = label_components(
        oversized.selectExpr("least_id AS a", "doc_id AS b").distinct()
    )
    labelled = sketches.join(broadcast_if_small(clusters), "doc_id", "left")
    labelled = labelled.withColumn("crowd", F.coalesce("component_id", "doc_id"))
    leaf_neighbourhoods = _compare_sketches(leaves, labelled, settings.min_agreement)
    return leaf_neighbourhoods.union(
        clusters.select("component_id", "doc_id")
    ).distinct()


def _build_forest(
    sketches: DataFrame, settings: ForestSettings
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of leaves with at least two documents, and those of nodes still oversized (or None)."""
    roots = F.transform(
        F.sequence(F.lit(1), F.lit(settings.n_trees)),
        lambda tree: F.xxhash64(F.lit(settings.seed), tree),
    )
    pending = sketches.withColumn("nodes", roots)
    leaves = []
    for _ in range(settings.rounds):
        frontier = pending.withColumn("node", F.explode("nodes"))
        for _ in range(_LEVELS_PER_ROUND):
            frontier = _split_nodes(frontier, settings.threshold)
        members = frontier.select("node", "doc_id")
        node_sizes = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("least_id")
        )
        shared_nodes = materialize(node_sizes.filter("size > 1"))
        assignments = materialize(
            lookup_join(members, shared_nodes, "node", rescan=True)
        )
        is_oversized = F.col("size") > settings.leaf_size
        leaves.append(assignments.filter(~is_oversized).select("node", "doc_id"))
        if (oversized := assignments.filter(is_oversized)).isEmpty():
            return union_batches(leaves), None
        pending = _join_sketches(sketches, oversized)
    return union_batches(leaves), oversized


def _join_sketches(sketches: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per member document, with its sketch and the list of its ``nodes``."""
    return sketches.join(
        members.groupBy("doc_id").agg(F.collect_list("node").alias("nodes")), "doc_id"
    )


def _split_nodes(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each document to one child node per sketch position sampled by its current node."""
    n_samples = F.floor(1 / threshold + hash_uniform(0, "node"))
    sample_hash = F.xxhash64("node", "pick")
    token = F.substring(
        "sketch",
        F.pmod(sample_hash, F.lit(SKETCH_TOKENS)) * TOKEN_TYPE.itemsize + 1,
        TOKEN_TYPE.itemsize,
    )
    exploded = members.withColumn("pick", F.explode(F.sequence(F.lit(1), n_samples)))
    return exploded.select(
        "doc_id", "sketch", F.xxhash64(sample_hash, token).alias("node")
    )


def _compare_sketches(
    leaves: DataFrame, sketches: DataFrame, min_agreement: int
) -> DataFrame:
    """Compare sketches pairwise within each leaf, ignoring pairs already in the same cluster (``crowd``)."""

    def to_batch(memberships: set[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(list(memberships), np.int64).reshape(-1, 2).T),
            ["neighbourhood", "doc_id"],
        )

    def compare_partition(batches: Batches) -> Batches:
        memberships = set()
        for leaf in iter_sorted_groups(batches, "node"):
            ids = leaf["doc_id"].to_numpy()
            cluster_ids = leaf["crowd"].to_numpy()
            if cluster_ids.min() == cluster_ids.max():
                continue
            tokens = np.frombuffer(
                b"".join(leaf["sketch"].to_pylist()), TOKEN_TYPE
            ).reshape(len(ids), -1)
            agreement = (tokens[:, None] == tokens).sum(axis=2, dtype=np.int16)
            is_match = (agreement >= min_agreement) & (
                cluster_ids[:, None] != cluster_ids
            )
            roots = component_roots(*np.nonzero(is_match), len(ids))
            has_match = is_match.any(axis=1)
            memberships.update(
                zip(ids[roots[has_match]].tolist(), ids[has_match].tolist())
            )
            if len(memberships) >= _MEMBERS_PER_BATCH:
                yield to_batch(memberships)
                memberships = set()
        yield to_batch(memberships)

    # Many trees produce identical leaves, so deduplicate them before comparing.
    distinct_leaves = (
        leaves.groupBy("node")
        .agg(F.sort_array(F.collect_set("doc_id")).alias("ids"))
        .select("ids")
        .distinct()
    )
    members = distinct_leaves.withColumn("node", F.xxhash64("ids")).select(
        "node", F.explode("ids").alias("doc_id")
    )
    by_leaf = members.join(sketches, "doc_id").repartition(
        shuffle_partitions(members.sparkSession), "node"
    )
    sorted_members = by_leaf.select(
        "node", "doc_id", "crowd", "sketch"
    ).sortWithinPartitions("node", "doc_id")
    return sorted_members.mapInArrow(
        compare_partition, "neighbourhood bigint, doc_id bigint"
    )
