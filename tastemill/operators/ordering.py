"""Row numbering and ranking that avoid sorting a whole table or a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.sources.scratch import materialize
from tastemill.validation import require_positive

_WINDOW_GROUP_LIMIT = 1_000
_BLOCK_BITS = 17
_QUANTILE_ACCURACY = 10_000
_QUANTILE_PROBABILITIES = [2.0**-step for step in range(12, 0, -1)]


def top_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Spark also applies limits of up to 1,000 before the shuffle, so a skewed group shuffles at most ``n`` rows per
    input partition.
    """
    require_positive("top_n", n)
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def collect_in_rank_order(value: Column) -> Column:
    """Collect values from the output of ``top_per_group`` into an array ordered by ``rank``."""
    return F.sort_array(
        F.collect_list(F.struct("rank", value.alias("value")))
    ).getField("value")


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row number in the given order, restarting for each group of the low-cardinality ``within`` columns.

    Rows are range partitioned, sorted and numbered per partition, then offset by the size of the preceding partitions.
    The sorted rows are materialized first, so that the counts and row numbers use the same partition boundaries.
    """
    keys = [*within, *order_by]
    partitioned = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    indexed = materialize(
        partitioned.select(
            "*",
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_place"),
        )
    )
    # One row per partition and `within` group, regardless of the input size.
    sizes = indexed.groupBy(*within, "_range").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_size")
    )
    rows_before = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - F.col("_size")
    offsets = sizes.select(
        *within, "_range", (rows_before - F.col("_first")).alias("_shift")
    )
    numbered = indexed.join(F.broadcast(offsets), [*within, "_range"])
    return numbered.select(
        *rows.columns, (F.col("_place") + F.col("_shift")).alias(output_column)
    )


def running_total(
    rows: DataFrame, position_column: str, value: Column, output_column: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value``, ordered by a unique, nearly contiguous ``position_column``."""
    blocks = rows.withColumns(
        {"_block": F.shiftright(position_column, _BLOCK_BITS), "_value": value}
    )
    sums = blocks.groupBy("_block").agg(F.sum("_value").alias("_sum"))
    offsets = sums.select(
        "_block",
        (F.sum("_sum").over(Window.orderBy("_block")) - F.col("_sum")).alias("_offset"),
    )
    block_cumsum = F.sum("_value").over(
        Window.partitionBy("_block").orderBy(position_column)
    )
    return blocks.join(offsets, "_block").select(
        *rows.columns, (F.col("_offset") + block_cumsum).alias(output_column)
    )


def first_rows(
    rows: DataFrame, order_by: Sequence[str], limit: int | None, output_column: str
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1 in ``output_column``. A limit of 0 or None keeps all rows.

    The first ``order_by`` column must be numeric and non-null.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"limit must not be negative, not {limit}")
    if limit and limit <= _WINDOW_GROUP_LIMIT:
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        return (
            rows.orderBy(*order_by).limit(limit).withColumn(output_column, row_number)
        )
    if limit:
        rows = _prune_by_quantile(rows, order_by[0], limit)
    numbered = number_rows(rows, order_by, output_column).withColumn(
        output_column, F.col(output_column) + 1
    )
    return numbered.filter(F.col(output_column) <= limit) if limit else numbered


def _prune_by_quantile(rows: DataFrame, sort_key: str, limit: int) -> DataFrame:
    """Filter out most rows beyond the limit before sorting, using approximate quantiles with a known error bound."""
    value = F.col(sort_key).cast("double")
    n_rows, quantiles = rows.agg(
        F.count("*"),
        F.percentile_approx(value, _QUANTILE_PROBABILITIES, _QUANTILE_ACCURACY),
    ).first()
    for probability, quantile in zip(_QUANTILE_PROBABILITIES, quantiles or []):
        if (probability - 2 / _QUANTILE_ACCURACY) * n_rows > limit:
            return rows.filter(value <= quantile)
    return rows
