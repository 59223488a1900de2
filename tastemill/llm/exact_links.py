"""Verify near-duplicate candidates against their full shingle sets, within neighbourhoods of any size.

Each task compares all pairs in a bounded group of documents and returns only the links needed to preserve connectivity.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import hash_uniform, total
from tastemill.kernels.batches import Batches, coalesce_batches
from tastemill.kernels.components import component_roots
from tastemill.limits import shuffle_partitions
from tastemill.llm.batches import iter_sorted_groups
from tastemill.llm.components import label_components
from tastemill.llm.prefix_filter import regroup_by_rare_shingles
from tastemill.llm.shingles import intersection_sizes, shingle_set
from tastemill.operators.frames import union_batches
from tastemill.operators.joins import broadcast_if_small, lookup_join
from tastemill.sources.scratch import materialize, get_table_size

_BLOCK_SHINGLES = 1_000_000
# To connect a large neighbourhood's blocks, the document whose id is the neighbourhood id is replicated to every block,
# and this fraction of the other documents is replicated to a second block.
_BRIDGE_SHARE = 0.125
# Regrouping shuffles about as many bytes as replicating every text to this many blocks.
_FEW_BLOCKS = 16
_LINK_BYTES_PER_BATCH = 4096


@dataclass(frozen=True)
class ExactLinker:
    """Links documents in ``texts`` whose sets of ``width``-word shingles have Jaccard similarity >= ``threshold``."""

    texts: DataFrame
    width: int
    threshold: float
    block_size: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return links ``a, b`` that connect all similar documents within each neighbourhood.

        ``members`` has the columns ``neighbourhood, doc_id, n_shingles``. A large neighbourhood is first split into
        overlapping blocks. In the common case of a single near-duplicate cluster, this connects it at linear cost. If
        only a few documents remain outside its largest component, they are compared with the whole neighbourhood,
        block by block. If many remain, it is first regrouped by rare shingles. No step loses a link.
        """
        links, unresolved = self._within_blocks(members)
        if unresolved is None:
            return links
        needs_regrouping = F.col("n_outer") > _FEW_BLOCKS
        if not unresolved.filter(needs_regrouping).isEmpty():
            regrouped = regroup_by_rare_shingles(
                self.texts,
                unresolved.filter(needs_regrouping),
                self.width,
                self.threshold,
            )
            links, remaining = self._within_blocks(regrouped, links)
            links = (
                links
                if remaining is None
                else links.union(self._across_blocks(remaining))
            )
        return links.union(self._across_blocks(unresolved.filter(~needs_regrouping)))

    def _within_blocks(
        self, members: DataFrame, *known_links: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the links found so far, and the members of large neighbourhoods still disconnected (or ``None``)."""
        members = materialize(members)
        block_counts = members.groupBy("neighbourhood").agg(
            self._blocks_needed(F.lit(True)).alias("n_blocks")
        )
        oversized = materialize(block_counts.filter("n_blocks > 1"))
        with_counts = lookup_join(
            members, oversized, "neighbourhood", "left", reused=True
        ).fillna({"n_blocks": 1})

        primary, secondary = (_block(F.col("n_blocks"), seed) for seed in (0, 1))
        blocks = (
            F.when(
                F.col("doc_id") == F.col("neighbourhood"),
                F.sequence(F.lit(0), F.col("n_blocks") - 1),
            )
            .when(
                hash_uniform(2, "doc_id") < _BRIDGE_SHARE,
                F.array_distinct(F.array(primary, secondary)),
            )
            .otherwise(F.array(primary))
        )
        new_links = self._compare(
            with_counts.withColumn("block", F.explode(blocks)),
            F.xxhash64("neighbourhood", "block"),
        )
        links = materialize(union_batches([new_links, *known_links]))
        if not get_table_size(oversized).n_rows:
            return links, None
        unresolved = materialize(
            self._around_cores(
                with_counts.filter("n_blocks > 1"), label_components(links)
            )
        )
        return links, unresolved if get_table_size(unresolved).n_rows else None

    def _around_cores(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Flag members ``outside`` their neighbourhood's largest component, and count the outer and inner blocks."""
        labelled = members.join(broadcast_if_small(components), "doc_id", "left")
        labelled = materialize(
            labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
        )
        component_sizes = labelled.groupBy("neighbourhood", "component_id").count()
        largest_id = (
            F.max(F.struct("count", "component_id"))
            .getField("component_id")
            .alias("core")
        )
        largest_components = materialize(
            component_sizes.groupBy("neighbourhood").agg(largest_id)
        )
        flagged = lookup_join(
            labelled, largest_components, "neighbourhood", reused=True
        )
        flagged = flagged.withColumn("outside", F.col("component_id") != F.col("core"))
        is_outside = F.col("outside")
        count_aggs = self._blocks_needed(is_outside).alias(
            "n_outer"
        ), self._blocks_needed(~is_outside).alias("n_inner")
        block_counts = materialize(
            flagged.groupBy("neighbourhood").agg(*count_aggs).filter("n_outer > 0")
        )
        return lookup_join(flagged, block_counts, "neighbourhood")

    def _across_blocks(self, members: DataFrame) -> DataFrame:
        """Compare each outer block with every block, skipping inner-inner pairs. Outer blocks are numbered first."""
        is_outside = F.col("outside")
        n_outer = F.col("n_outer")
        n_inner = F.col("n_inner")
        block_id = F.when(is_outside, _block(n_outer, 0)).otherwise(
            n_outer + _block(n_inner, 0)
        )
        paired_blocks = F.sequence(
            F.lit(0), F.when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
        )
        replicated = members.withColumn("met", F.explode(paired_blocks))
        return self._compare(
            replicated,
            F.xxhash64(
                "neighbourhood", F.least(block_id, "met"), F.greatest(block_id, "met")
            ),
        )

    def _blocks_needed(self, condition: Column) -> Column:
        n_members = F.count_if(condition)
        n_shingles = total(F.when(condition, F.col("n_shingles")))
        return F.least(
            n_members,
            F.ceil(
                F.greatest(n_members / self.block_size, n_shingles / _BLOCK_SHINGLES)
            ),
        )

    def _compare(self, members: DataFrame, group_key: Column) -> DataFrame:
        width = self.width
        threshold = Fraction(self.threshold).limit_denominator(10_000)

        def find_links(batches: Batches) -> Batches:
            for docs in iter_sorted_groups(batches, "group"):
                ids = docs["doc_id"].to_numpy()
                shingle_sets = [
                    shingle_set(text.as_py(), width) for text in docs["text"]
                ]
                sizes = np.array(list(map(len, shingle_sets)))
                overlaps = intersection_sizes(shingle_sets)
                is_similar = threshold.denominator * overlaps >= threshold.numerator * (
                    sizes[:, None] + sizes - overlaps
                )
                roots = ids[
                    component_roots(*np.nonzero(is_similar & (overlaps > 0)), len(ids))
                ]
                yield pa.record_batch(
                    {"a": roots[roots != ids], "b": ids[roots != ids]}
                )

        def find_links_batched(batches: Batches) -> Batches:
            for table in coalesce_batches(find_links(batches), _LINK_BYTES_PER_BATCH):
                yield from table.combine_chunks().to_batches()

        assignments = materialize(members.select(group_key.alias("group"), "doc_id"))
        with_text = self.texts.join(broadcast_if_small(assignments), "doc_id")
        grouped = with_text.repartition(
            shuffle_partitions(with_text.sparkSession), "group"
        ).distinct()
        return grouped.sortWithinPartitions("group").mapInArrow(
            find_links_batched, "a bigint, b bigint"
        )


def _block(n_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), n_blocks)
