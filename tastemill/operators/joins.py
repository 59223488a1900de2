"""Skew-aware joins for data in which one key, such as a best seller or a guest account, has a large share of the rows.

A table is broadcast only after its size has been measured. Otherwise hot keys are detected and only those are salted.
"""

import operator
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.limits import BROADCAST_BYTES, HOT_KEY_ROWS, shuffle_partitions
from tastemill.sources.scratch import materialize, get_table_size

# Any key outside the top 10,000 has less than 1/10,000 of the rows and is joined unsalted.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_PIECE = 200
# More salt buckets would increase replication of the other side without improving partition balance.
_PIECES_PER_PARTITION = 8

# Spark pushes an IN list down to Parquet as individual values up to this length, and as a range beyond it.
_VALUES_PER_FILTER = 10
_MAX_PUSHED_KEYS = 200

Keys = str | Sequence[str]


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the table's measured size, including strings and arrays, is within the broadcast threshold."""
    return get_table_size(table).n_bytes <= BROADCAST_BYTES.get(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if fits_broadcast(table) else table


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task, and the number of salt buckets (``pieces``) for each."""

    keys: list[str]
    pieces: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, on: Keys, rows_per_bucket: int | None = None
    ) -> "HotKeys":
        """Detect hot keys from a small sample of the key columns. Null is treated like any other key."""
        spark, keys = rows.sparkSession, _as_list(on)
        limit = rows_per_bucket or HOT_KEY_ROWS.get(spark)
        sample_fraction = min(1.0, _SAMPLED_ROWS_PER_PIECE / limit)
        required_buckets = F.ceil(F.count("*") / (sample_fraction * limit))
        max_buckets = F.lit(_PIECES_PER_PARTITION * shuffle_partitions(spark))
        bucket_counts = (
            rows.select([F.col(key).alias(f"_hot_{key}") for key in keys])
            .sample(sample_fraction, seed=0)
            .groupBy([f"_hot_{key}" for key in keys])
            .agg(F.least(required_buckets, max_buckets).alias("_pieces"))
            .filter("_pieces > 1")
        )
        hot_keys = materialize(
            bucket_counts.orderBy(F.desc("_pieces")).limit(_MAX_HOT_KEYS)
        )
        return cls(keys, hot_keys if get_table_size(hot_keys).n_rows else None)

    def join(self, rows: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted inner, left, semi or anti join, replicating ``other``'s matching rows to each salt bucket."""
        return (
            self.salt(rows)
            .join(self.replicate(other), self.salted_keys, how)
            .drop("_piece")
        )

    def flag(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add a boolean column indicating whether the row has a hot key."""
        if self.pieces is None:
            return rows.withColumn(output_column, F.lit(False))
        return self._against_hot(rows, "left").select(
            *rows.columns, F.col("_pieces").isNotNull().alias(output_column)
        )

    @property
    def salted_keys(self) -> list[str]:
        return self.keys if self.pieces is None else [*self.keys, "_piece"]

    def salt(self, rows: DataFrame) -> DataFrame:
        """Assign each row a salt bucket by hashing its values, so that task retries are deterministic.

        Identical rows get the same salt, so aggregate or deduplicate them first.
        """
        return self._with_piece(
            rows, lambda n_buckets: F.pmod(F.xxhash64(*rows.columns), n_buckets)
        )

    def replicate(self, other: DataFrame) -> DataFrame:
        return self._with_piece(
            other, lambda n_buckets: F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )

    def _with_piece(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.pieces is None:
            return rows
        salt = salt_fn(F.coalesce("_pieces", F.lit(1))).alias("_piece")
        return self._against_hot(rows, "left").select(*rows.columns, salt)

    def _against_hot(self, rows: DataFrame, how: str) -> DataFrame:
        join_conditions = [
            F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in self.keys
        ]
        return rows.join(F.broadcast(self.pieces), join_conditions, how)


def salted_join(
    rows: DataFrame, other: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a table with few rows per key. ``rows`` is read twice, so it should be a plain scan."""
    return HotKeys.of(rows, on).join(rows, other, how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Keys,
    how: str = "inner",
    *,
    rescan: bool = False,
    reused: bool = False,
) -> DataFrame:
    """Join skewed ``rows`` to ``lookup``, using a broadcast join if it fits and a salted join otherwise.

    ``lookup`` is read twice, so it should be a plain scan. The keyword options apply only to the salted join: ``rows``
    is materialized before hot key detection unless ``rescan`` marks it as cheap to read twice, and the result is
    materialized if ``reused`` is set.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), _as_list(on), how)
    joined = salted_join(rows if rescan else materialize(rows), lookup, on, how)
    return materialize(joined) if reused else joined


def batch_join(
    rows: DataFrame, lookup: DataFrame, keys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a small batch of ``rows`` to a lookup table of any size.

    ``keys`` holds the batch's join keys and must be known to fit in a broadcast. The lookup is filtered by a broadcast
    semi join first, so the shuffle size depends only on the batch.
    """
    filtered_lookup = lookup.join(
        F.broadcast(keys.distinct()), keys.columns, "left_semi"
    )
    return rows.join(filtered_lookup.hint("merge"), keys.columns, how)


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a Parquet ``table`` to the rows matching the distinct ``keys``, which should be a scratch table.

    A join alone does not skip files, so a predicate is pushed down: IN lists for a small key set, or a range on the
    first key column for a large one. If the table is sorted by the key columns, only pages that may match are read.
    """
    if get_table_size(keys).n_rows > _MAX_PUSHED_KEYS:
        leading_key = F.col(keys.columns[0])
        filtered = table.filter(
            leading_key.between(
                *keys.agg(F.min(leading_key), F.max(leading_key)).first()
            )
        )
    else:
        key_rows = keys.collect()
        predicates = (
            _is_one_of(name, list(dict.fromkeys(row[name] for row in key_rows)))
            for name in keys.columns
        )
        filtered = table.filter(reduce(operator.and_, predicates))
        if len(keys.columns) == 1:
            return filtered
    return lookup_join(
        filtered, keys, keys.columns, "left_semi", rescan=True, reused=True
    ).select(table.columns)


@contextmanager
def repeated_join(
    rows: DataFrame, on: str, lookup_bytes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner joins ``rows`` to a lookup of at most ``lookup_bytes``, for use in iterative jobs.

    If the lookups cannot be broadcast, ``rows`` is repartitioned and cached, so each join shuffles only the lookup.
    """
    spark = rows.sparkSession
    if lookup_bytes <= BROADCAST_BYTES.get(spark):
        yield lambda lookup: rows.join(F.broadcast(lookup), on)
        return
    hot_keys = HotKeys.of(rows, on)
    keys = hot_keys.salted_keys
    partitioned = (
        hot_keys.salt(rows)
        .repartition(shuffle_partitions(spark), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        yield lambda lookup: partitioned.join(
            hot_keys.replicate(lookup).hint("merge"), keys
        ).drop("_piece")
    finally:
        partitioned.unpersist()


def _is_one_of(column: str, values: list) -> Column:
    chunks = (
        values[start : start + _VALUES_PER_FILTER]
        for start in range(0, len(values), _VALUES_PER_FILTER)
    )
    return reduce(operator.or_, map(F.col(column).isin, chunks), F.lit(False))


def _as_list(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
