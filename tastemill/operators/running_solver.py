"""Incremental vector updates from running sums, so the cost of a new rating is independent of history length."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels import normal_equations
from tastemill.kernels.batches import Batches, from_matrix, slice_batches, to_matrix
from tastemill.operators.joins import lookup_join
from tastemill.schemas import OPPOSITE_ID_COLUMN

SUMS_SCHEMA = "id bigint, sums array<double>"


def added_sums(
    changes: DataFrame, id_column: str, fixed: DataFrame, rank: int
) -> DataFrame:
    """Compute the deltas to each ``id``'s running ``sums``. A ``sign`` of 1 adds a rating and -1 retracts it.

    Ratings whose opposite id has no vector in ``fixed`` are ignored. Each task pre-aggregates its own ratings, so even
    a hot id produces at most one row per task.
    """
    other_column = OPPOSITE_ID_COLUMN[id_column]

    def compute_batch_sums(batch: pa.RecordBatch) -> normal_equations.Sums:
        ids, ratings, signs = (
            batch[name].to_numpy() for name in ("id", "rating", "sign")
        )
        return normal_equations.sum_ratings(
            ids, ratings, to_matrix(batch["features"]), None, signs
        )

    def aggregate_partition(batches: Batches) -> Batches:
        for ids, sums in normal_equations.sum_by_id(
            map(compute_batch_sums, _slice_batches(batches, rank))
        ):
            yield pa.record_batch({"id": ids, "sums": from_matrix(sums)})

    joined = lookup_join(
        changes, fixed.select(F.col("id").alias(other_column), "features"), other_column
    )
    sorted_by_id = joined.select(
        F.col(id_column).alias("id"), "rating", "sign", "features"
    ).sortWithinPartitions("id")
    return sorted_by_id.mapInArrow(aggregate_partition, SUMS_SCHEMA)


def solve_normal_equations(
    partial_sums: DataFrame, rank: int, reg_param: float
) -> DataFrame:
    """Merge each ``id``'s partial ``sums`` and solve for non-negative ``features``, adding ``n_pairs`` and ``loss``."""

    def solve_partition(batches: Batches) -> Batches:
        batch_sums = (
            (batch["id"].to_numpy(), to_matrix(batch["sums"]))
            for batch in _slice_batches(batches, rank)
        )
        for ids, sums in normal_equations.sum_by_id(batch_sums):
            vectors, errors = normal_equations.solve(sums, rank, reg_param, 0.0)
            columns = {
                "id": ids,
                "sums": from_matrix(sums),
                "n_pairs": sums[:, 0].astype(np.int64),
                "features": from_matrix(vectors.astype(np.float32)),
                "loss": errors / sums[:, 0] + reg_param * (vectors**2).sum(1),
            }
            yield pa.record_batch(columns)

    sorted_by_id = partial_sums.repartition("id").sortWithinPartitions("id")
    return sorted_by_id.mapInArrow(
        solve_partition,
        f"{SUMS_SCHEMA}, n_pairs bigint, features array<float>, loss double",
    )


def _slice_batches(batches: Batches, rank: int) -> Batches:
    return slice_batches(batches, normal_equations.rows_at_once(rank))
