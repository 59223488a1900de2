"""Rank co-rated products by exact Jaccard similarity.

Counting shared raters per user is quadratic in the length of each rating history, so an account that rates everything
would make it quadratic in the catalog size. To handle this skew, the heaviest users are not expanded into pairs:

* Regular users' pairs are counted in bounded-size tiles that are aggregated before the shuffle.
* Each product has a bitset of its heavy raters. Intersecting two bitsets gives their contribution to a pair's count.
* This gives each product a provisional top N, which a pair shared only by heavy users has to outscore. Most products
  have too few heavy raters for that. The rest are compared, as bitsets, only with products whose rater count allows
  a high enough score, and only the top matches are emitted as rows.

In the worst case, where almost all ratings come from heavy users and no two products have the same raters, every
pair of similarly sized bitsets is intersected. The output is still only a few rows per product and block.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.kernels.batches import to_matrix
from tastemill.limits import shuffle_partitions
from tastemill.operators.joins import lookup_join
from tastemill.operators.ordering import top_per_group
from tastemill.sources.scratch import materialize, get_table_size
from tastemill.validation import require_positive

# Heavy users beyond this limit are treated as regular users, which is slower but still exact.
MAX_HEAVY_USERS = 512
TILE_SIDE = 256

_BLOCK_PRODUCTS = 32_768
_COMPARED_AT_ONCE = 1 << 20
_PARTNERS = pa.schema(
    {
        "product_id": pa.int64(),
        "other_id": pa.int64(),
        "n_both": pa.int64(),
        "jaccard": pa.float64(),
    }
)


def find_co_rated_products(
    pairs: DataFrame,
    top_n: int = 5,
    min_overlap: int = 3,
    tile_side: int = TILE_SIDE,
    max_heavy_users: int = MAX_HEAVY_USERS,
) -> DataFrame:
    """Find each product's top N neighbors among products with at least ``min_overlap`` raters in common.

    ``pairs`` must contain distinct user-product pairs. Returns ``product_id``, ``rank``, ``other_id``, ``n_both`` and
    ``jaccard``. A user is heavy if they rated more than ``tile_side`` products. Neither ``tile_side`` nor
    ``max_heavy_users`` affects the result.
    """
    require_positive("min_both", min_overlap)
    require_positive("tile_side", tile_side)
    pairs = materialize(pairs)
    heavy_users = materialize(_find_heavy_users(pairs, tile_side, max_heavy_users))
    tagged = pairs.join(F.broadcast(heavy_users), "user_id", "left")
    n_heavy = get_table_size(heavy_users).n_rows
    words = range(n_heavy // 64 + 1)
    bitset = F.array(
        *(
            F.expr(
                f"bit_or(if(heavy_no div 64 = {w}, shiftleft(1L, heavy_no % 64), 0))"
            )
            for w in words
        )
    )
    products = materialize(
        tagged.groupBy("product_id")
        .agg(
            F.count("*").alias("n_raters"),
            F.count("heavy_no").alias("n_heavy"),
            bitset.alias("bits"),
        )
        .filter(F.col("n_raters") >= min_overlap)
    )

    regular_pairs = lookup_join(
        tagged.filter("heavy_no IS NULL"),
        products.select("product_id"),
        "product_id",
        "left_semi",
    )
    candidates = (
        _meetings(regular_pairs, tile_side)
        .groupBy("a", "b")
        .agg(F.count("*").alias("counted"))
    )
    for side in ("a", "b"):
        rater_stats = products.toDF(
            side, f"raters_{side}", f"heavy_{side}", f"bits_{side}"
        )
        candidates = lookup_join(candidates, rater_stats, side).filter(
            f"counted + heavy_{side} >= {min_overlap}"
        )
    n_both = F.col("counted") + sum(
        F.expr(f"bit_count(bits_a[{w}] & bits_b[{w}])") for w in words
    )
    similarities = (
        candidates.withColumn("n_both", n_both)
        .filter(F.col("n_both") >= min_overlap)
        .selectExpr(
            "stack(2, a, b, b, a) AS (product_id, other_id)",
            "n_both",
            "n_both / (raters_a + raters_b - n_both) AS jaccard",
        )
    )
    if n_heavy < min_overlap:
        return _best(similarities, top_n)
    provisional = materialize(_best(similarities, top_n))
    combined = provisional.drop("rank").union(
        _heavy_partners(products, provisional, top_n, min_overlap)
    )
    # If regular users also share a pair, its provisional values are exact and exceed the heavy-only values.
    max_metrics = (F.max(name).alias(name) for name in ("n_both", "jaccard"))
    return _best(combined.groupBy("product_id", "other_id").agg(*max_metrics), top_n)


def _best(similarities: DataFrame, top_n: int) -> DataFrame:
    ranked = top_per_group(
        similarities, ["product_id"], [F.desc("jaccard"), "other_id"], top_n
    )
    return ranked.select("product_id", "rank", "other_id", "n_both", "jaccard")


def _find_heavy_users(
    pairs: DataFrame, count_threshold: int, at_most: int
) -> DataFrame:
    order = [F.desc("count"), "user_id"]
    heavy_users = (
        pairs.groupBy("user_id")
        .count()
        .filter(F.col("count") > count_threshold)
        .orderBy(order)
        .limit(at_most)
    )
    return heavy_users.select(
        "user_id", F.row_number().over(Window.orderBy(order)).alias("heavy_no")
    )


def _meetings(pairs: DataFrame, tile_side: int) -> DataFrame:
    """Generate each co-rated product pair ``a < b`` once per user, tile by tile.

    A history longer than ``tile_side`` is hashed into buckets, and each pair of buckets forms a tile, so row size does
    not grow with history length.
    """
    bucket_counts = (
        pairs.groupBy("user_id")
        .agg(F.ceil(F.count("*") / tile_side).alias("n"))
        .filter("n > 1")
    )
    tile_entries = (
        lookup_join(pairs, materialize(bucket_counts), "user_id", "left")
        .fillna(1, "n")
        .selectExpr(
            "user_id",
            "product_id",
            "pmod(xxhash64(product_id), n) own",
            "explode(sequence(0, n - 1)) met",
        )
        .selectExpr(
            "user_id",
            "least(own, met) AS low",
            "greatest(own, met) AS high",
            "if(own <= met, product_id, NULL) AS x",
            "if(own >= met, product_id, NULL) AS y",
        )
    )
    # Use a fixed partition count, because AQE would size the partitions before the tiles are exploded.
    return (
        tile_entries.repartition(
            shuffle_partitions(pairs.sparkSession), "user_id", "low", "high"
        )
        .groupBy("user_id", "low", "high")
        .agg(F.collect_list("x").alias("x"), F.collect_list("y").alias("y"))
        .withColumn("x", F.explode("x"))
        .withColumn("y", F.explode("y"))
        .filter("x < y OR low < high")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )


def _heavy_partners(
    products: DataFrame, provisional: DataFrame, top_n: int, min_overlap: int
) -> DataFrame:
    """Find neighbors that would enter a product's provisional top N based on shared heavy raters alone."""
    eligible = products.filter(F.col("n_heavy") >= min_overlap)
    # Among products with the same heavy raters, only the N least rated can qualify. Keep one extra for a self-match.
    candidates = materialize(
        top_per_group(eligible, ["bits"], ["n_raters", "product_id"], top_n + 1)
    )
    thresholds = provisional.filter(F.col("rank") == top_n).selectExpr(
        "product_id", "jaccard AS floor"
    )
    pruned = (
        eligible.join(thresholds, "product_id", "left")
        .fillna(0.0, "floor")
        .filter("n_heavy / n_raters >= floor")
    )
    queries = materialize(pruned)

    # Bucket products by the bit length of their rater count. Each bucket's blocks are numbered consecutively.
    sizes = dict(candidates.groupBy(_log2_bucket(F.col("n_raters"))).count().collect())
    offsets = F.lit(
        list(
            accumulate(
                (math.ceil(sizes.get(b, 0) / _BLOCK_PRODUCTS) for b in range(64)),
                initial=0,
            )
        )
    )
    start, end = (offsets[_log2_bucket(F.col("n_raters")) + step] for step in (0, 1))
    n_chunks = max(math.ceil(get_table_size(queries).n_rows / _BLOCK_PRODUCTS), 1)
    blocks = candidates.withColumn(
        "block", (start + F.pmod(F.xxhash64("product_id"), end - start)).cast("int")
    )
    blocks = blocks.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)))
    )

    # Size filter: c / (n + m - c) >= floor bounds a candidate's rater count m, since the overlap c is at most the
    # query product's number of heavy raters.
    min_raters = F.floor(F.col("floor") * F.col("n_raters"))
    max_raters = (
        F.ceil(F.try_divide("n_heavy", "floor")) + F.col("n_heavy") - F.col("n_raters")
    )
    bounds = {
        "first": offsets[_log2_bucket(min_raters)],
        "last": offsets[F.coalesce(_log2_bucket(max_raters), F.lit(63)) + 1] - 1,
    }
    probes = queries.withColumns(bounds).filter("first <= last")
    probes = probes.selectExpr(
        "*",
        "explode(sequence(first, last)) block",
        f"pmod(hash(product_id), {n_chunks}) chunk",
    )

    n_tasks = shuffle_partitions(products.sparkSession)
    probes, blocks = (
        df.repartition(n_tasks, "block", "chunk").groupBy("block", "chunk")
        for df in (probes, blocks)
    )
    schema = "product_id bigint, other_id bigint, n_both bigint, jaccard double"
    cogrouped = probes.cogroup(blocks)
    return cogrouped.applyInArrow(
        lambda chunk, block: _top_partners_in_block(chunk, block, top_n, min_overlap),
        schema,
    )


def _log2_bucket(count: Column) -> Column:
    return F.length(F.bin(count))


def _top_partners_in_block(
    queries: pa.Table, block: pa.Table, top_n: int, min_overlap: int
) -> pa.Table:
    results = [_PARTNERS.empty_table()]
    if not queries.num_rows or not block.num_rows:
        return results[0]
    block = block.sort_by("product_id")
    other_ids = block["product_id"].to_numpy()
    other_n_raters = block["n_raters"].to_numpy()
    other_words = to_matrix(block["bits"]).view(np.uint64).T
    for batch in queries.to_batches(max(_COMPARED_AT_ONCE // block.num_rows, 1)):
        ids, n_raters, thresholds = (
            batch[name].to_numpy()[:, None]
            for name in ("product_id", "n_raters", "floor")
        )
        word_pairs = zip(to_matrix(batch["bits"]).view(np.uint64).T, other_words)
        n_both = sum(
            np.bitwise_count(left[:, None] & right).astype(np.int64)
            for left, right in word_pairs
        )
        jaccard = n_both / (n_raters + other_n_raters - n_both)
        jaccard[
            (n_both < min_overlap) | (jaccard < thresholds) | (ids == other_ids)
        ] = 0
        for _ in range(top_n):
            # The block is sorted by id, so argmax breaks ties by the lowest id.
            best_columns = jaccard.argmax(axis=1)
            rows = np.flatnonzero(jaccard[np.arange(len(best_columns)), best_columns])
            cells = rows, best_columns[rows]
            results.append(
                pa.table(
                    [ids[rows, 0], other_ids[cells[1]], n_both[cells], jaccard[cells]],
                    schema=_PARTNERS,
                )
            )
            jaccard[cells] = 0
    return pa.concat_tables(results).combine_chunks()
