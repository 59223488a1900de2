"""Vector search entry point. Selects the broadcast or sharded strategy based on the size of the targets."""

from collections import Counter
from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.limits import BROADCAST_BYTES
from tastemill.search.broadcast import BroadcastTree
from tastemill.search.matcher import (
    Matcher,
    filter_queries_with_exclusions,
    to_unit_length,
    with_empty_matches,
)
from tastemill.search.sharded import ShardedIndex
from tastemill.sources.scratch import materialize, scratch_scope

_VALUE_BYTES = {"float": 4, "double": 8}
_OVERHEAD_BYTES = 20
_CALIBRATION_QUERIES = 512
_APPROXIMATION_FACTORS = [2 ** (step / 4) for step in range(17)]


class VectorIndex:
    """A reusable search index over a DataFrame with a unique ``id`` and a ``features`` vector per row.

    With ``by_cosine``, scores are double-precision cosine similarities, and targets and queries must be nonzero.
    Vectors are normalized only inside tasks, because the originals are smaller to store and shuffle.
    """

    def __init__(self, targets: DataFrame, by_cosine: bool = False):
        targets = _select_vectors(targets)
        self._scaled = to_unit_length if by_cosine else np.asarray
        self._score_type = (
            "double"
            if by_cosine
            else targets.schema["features"].dataType.elementType.simpleString()
        )
        n_targets, rank = targets.agg(F.count("*"), F.max(F.size("features"))).first()
        bytes_per_target = (
            _OVERHEAD_BYTES + (rank or 0) * _VALUE_BYTES[self._score_type]
        )
        max_broadcast_rows = (
            BROADCAST_BYTES.get(targets.sparkSession) // bytes_per_target
        )
        if n_targets == 0:
            self._strategy = None
        elif n_targets <= max_broadcast_rows:
            self._strategy = BroadcastTree(targets, self._scaled)
        else:
            # Cosine similarity ignores vector norms, so there is no benefit in broadcasting the top-norm targets.
            self._strategy = ShardedIndex(
                targets,
                n_targets,
                rank,
                self._scaled,
                0 if by_cosine else max_broadcast_rows,
            )

    def best_matches(
        self,
        queries: DataFrame,
        k: int,
        exclusions: DataFrame | None = None,
        recall: float = 1.0,
        only_excluding: bool = False,
    ) -> DataFrame:
        """Return one row per query with its ``id`` and up to ``k`` ``matches`` of ``(id, score)``.

        Matches are sorted by descending score, with ties broken by lowest id. ``queries`` has the same schema as the
        targets, and scores use the targets' element type. ``exclusions`` holds distinct (query id, target id) pairs;
        with ``only_excluding``, queries without exclusions are omitted.

        A ``recall`` below 1 enables approximate search, which prunes unlikely regions and aims to find at least that
        fraction of the true matches. Scores remain exact and the number of matches is unaffected.
        """
        if not 0 < recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
        matcher = Matcher(k, self._scaled)
        queries = _select_vectors(queries)
        if exclusions is not None:
            exclusions = exclusions.toDF("id", "target").selectExpr(
                "bigint(id)", "bigint(target)"
            )
        if self._strategy is None:
            results = with_empty_matches(
                filter_queries_with_exclusions(queries, exclusions)
                if only_excluding
                else queries
            )
        else:
            approx_factor = (
                self._calibrate(queries, exclusions, matcher, recall)
                if recall < 1
                else 1.0
            )
            search_input = with_empty_matches(queries).withColumn(
                "stretch", F.lit(approx_factor)
            )
            results = self._strategy.search(
                search_input, exclusions, matcher, only_excluding
            )
        return results.select(
            "id",
            F.col("matches").cast(f"array<struct<id:bigint,score:{self._score_type}>>"),
        )

    def _calibrate(
        self,
        queries: DataFrame,
        exclusions: DataFrame | None,
        matcher: Matcher,
        recall: float,
    ) -> float:
        """Return the largest approximation factor at which a sample of the queries still reaches ``recall``.

        Queries are sampled by id hash and searched once per factor; the first factor gives the exact baseline. This
        yields a single value for all queries, regardless of partitioning.
        """
        with scratch_scope(queries.sparkSession):
            sample = (
                queries.orderBy(F.xxhash64("id"))
                .limit(_CALIBRATION_QUERIES)
                .withColumnRenamed("id", "query")
            )
            trials = sample.withColumn(
                "stretch", F.explode(F.lit(_APPROXIMATION_FACTORS))
            )
            trials = materialize(
                trials.withColumn("id", F.monotonically_increasing_id())
            )
            trial_lookup = F.broadcast(trials.drop("features"))
            if exclusions is not None:
                exclusions = (
                    exclusions.toDF("query", "target")
                    .join(trial_lookup, "query")
                    .select("id", "target")
                )
            results = self._strategy.search(
                with_empty_matches(trials.drop("query")), exclusions, matcher, False
            ).join(trial_lookup, "id")
            trial_scores = results.select("query", "stretch", "matches.score").collect()
        thresholds = {
            query_id: min(scores, default=0)
            for query_id, factor, scores in trial_scores
            if factor == 1
        }
        hit_counts = Counter()
        for query_id, factor, scores in trial_scores:
            hit_counts[factor] += sum(score >= thresholds[query_id] for score in scores)
        return max(
            takewhile(
                lambda factor: hit_counts[factor] >= recall * hit_counts[1] > 0,
                _APPROXIMATION_FACTORS,
            ),
            default=1.0,
        )


def _select_vectors(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").cast("bigint"), "features")
