"""Approximate maximum inner product search using one HNSW graph per shard, with results merged across shards.

Input vectors have the columns ``vec_id, embedding``. Rows are dropped if the id is null, or if the vector is null,
empty, all zeros or contains a null or non-finite value. Only vectors of the same dimension are compared. Rows are
deduplicated, other columns are ignored, and empty input produces empty output.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.functions.columns import is_finite
from tastemill.kernels.batches import from_matrix, to_lists, to_matrix
from tastemill.llm.hnsw import NO_NODE, Graph
from tastemill.operators.ordering import top_per_group
from tastemill.sources.scratch import materialize, get_table_size
from tastemill.validation import require_positive

SHARD_SIZE = 16_384
QUERY_BLOCK = 16_384

_INDEX_SCHEMA = "shard int, node int, vec_ids array<bigint>, embedding array<double>, level int, neighbours array<int>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_BATCH = 256

# Takes a shard's nodes and returns a function that maps each query vector to its candidate node indices.
Searcher = Callable[[pa.Table], Callable[[np.ndarray], np.ndarray]]


def build_index(
    vectors: DataFrame, shard_size: int = SHARD_SIZE, degree: int = 32, beam: int = 64
) -> DataFrame:
    """Build a sharded HNSW index as a DataFrame with one row per node, which can be saved and searched later.

    Rows are hash-partitioned by id into shards of about ``shard_size``, so clusters of similar vectors cause no skew.
    Identical vectors in a shard share one node, which lists their ``vec_ids``. ``neighbours`` is a flat array of
    ``degree`` node indices for each layer up to the node's ``level``. ``beam`` is the beam width used for insertion.
    """
    require_positive("shard_size", shard_size)
    if not 4 <= degree <= 2 * beam:
        raise ValueError("degree must be at least 4 and at most twice the beam")
    n_shards = max(math.ceil(vectors.count() / shard_size), 1)

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        distinct, inverse = np.unique(
            to_matrix(shard["embedding"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(distinct))
        nodes = np.argsort(permutation)[inverse]
        graph = Graph.build(distinct[permutation], degree, beam)
        columns = {
            "shard": shard["shard"][: len(distinct)],
            "node": np.arange(len(distinct), dtype=np.int32),
            "vec_ids": to_lists(
                shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")],
                np.bincount(nodes),
            ),
            "embedding": from_matrix(distinct[permutation]),
            "level": graph.levels,
            "neighbours": to_lists(
                graph.neighbours.ravel(), (graph.levels + 1) * degree
            ),
        }
        return pa.table(columns)

    sharded = _filter_valid_vectors(vectors).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    )
    deduplicated = sharded.repartitionById(n_shards, "shard").distinct()
    return materialize(
        deduplicated.groupBy("shard", "dimensions").applyInArrow(
            build_shard_index, _INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 192,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours, excluding its own id: ``query_id, rank, vec_id, score``.

    Scores are exact double-precision inner products, with ties broken by lowest id. A wider ``beam`` improves recall.
    """

    def make_hnsw_search(nodes: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        levels = nodes["level"].to_numpy()
        neighbours = np.asarray(pc.list_flatten(nodes["neighbours"])).reshape(
            len(levels) + levels.sum(), -1
        )
        graph = Graph(to_matrix(nodes["embedding"]), levels, neighbours)
        return lambda vectors: graph.search(vectors, max(beam, k + 1))

    return _search_shards(index, queries, k, query_block, make_hnsw_search)


def measure_recall(
    index: DataFrame, queries: DataFrame, results: DataFrame, k: int
) -> float | None:
    """Return the recall@k of ``results`` against a brute-force search, or None if there are no true neighbours."""

    def make_exact_search(nodes: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        id_order = np.argsort(pc.list_element(nodes["vec_ids"], 0).to_numpy())
        embeddings = to_matrix(nodes["embedding"])[id_order]
        return lambda vectors: id_order[
            np.argsort(-(vectors @ embeddings.T), axis=1, kind="stable")[:, : 2 * k + 1]
        ]

    expected = _search_shards(index, queries, k, QUERY_BLOCK, make_exact_search)
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    return (
        expected.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0))))
        .first()[0]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    all_finite = F.forall(
        "embedding", lambda value: F.coalesce(is_finite(value), F.lit(False))
    )
    valid = typed.filter(
        F.col("vec_id").isNotNull()
        & all_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid.withColumn("dimensions", F.size("embedding"))


def _search_shards(
    index: DataFrame, queries: DataFrame, k: int, query_block: int, searcher: Searcher
) -> DataFrame:
    """Search each (shard, query block) pair in its own task and return each query's top ``k`` across all shards."""
    require_positive("k", k)
    require_positive("query_block", query_block)
    queries = materialize(_filter_valid_vectors(queries).distinct())
    n_blocks = max(math.ceil(get_table_size(queries).n_rows / query_block), 1)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        results = [_RESULT_SCHEMA.empty_table()]
        for dim in np.intersect1d(nodes["dimensions"], block["dimensions"]):
            dim_nodes, dim_queries = (
                table.filter(pc.equal(table["dimensions"], dim))
                for table in (nodes, block)
            )
            results += _search_graph(
                dim_nodes.sort_by("node"), dim_queries, k, searcher
            )
        return pa.concat_tables(results)

    def group_by_shard_and_block(df: DataFrame) -> GroupedData:
        keyed = df.withColumn(
            "meeting", (F.col("shard") * n_blocks + F.col("block")).cast("int")
        )
        return keyed.repartitionById(n_shards * n_blocks, "meeting").groupBy("meeting")

    shards = index.selectExpr(
        "*",
        "size(embedding) AS dimensions",
        f"explode(sequence(0, {n_blocks - 1})) AS block",
    )
    block_expr = f"pmod(xxhash64(vec_id), {n_blocks}) AS block"
    blocks = queries.selectExpr(
        "*", block_expr, f"explode(sequence(0, {n_shards - 1})) AS shard"
    )
    cogrouped = group_by_shard_and_block(shards).cogroup(
        group_by_shard_and_block(blocks)
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    top_k = top_per_group(shard_results, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _search_graph(
    nodes: pa.Table, queries: pa.Table, k: int, searcher: Searcher
) -> Iterator[pa.Table]:
    find_candidates = searcher(nodes)
    embeddings = to_matrix(nodes["embedding"])
    vec_ids = pc.list_slice(nodes["vec_ids"], 0, k + 1).combine_chunks()
    for batch in queries.combine_chunks().to_batches(_QUERIES_PER_BATCH):
        vectors = to_matrix(batch["embedding"])
        yield _rerank_candidates(
            batch["vec_id"].to_numpy(),
            vectors,
            find_candidates(vectors),
            embeddings,
            vec_ids,
            k,
        )


def _rerank_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    nodes: np.ndarray,
    embeddings: np.ndarray,
    vec_ids: pa.Array,
    k: int,
) -> pa.Table:
    """Rerank candidate nodes by exact score and return each query's top ``k`` vector ids, excluding its own."""
    scores = np.stack(
        [(embeddings[column] * queries).sum(axis=1) for column in nodes.T], axis=1
    )
    rows, cols = np.nonzero(nodes != NO_NODE)
    id_lists = vec_ids.take(nodes[rows, cols])
    parent_indices = pc.list_parent_indices(id_lists).to_numpy()
    ids = id_lists.flatten().to_numpy()
    not_self = ids != query_ids[rows[parent_indices]]
    rows, scores, ids = (
        rows[parent_indices[not_self]],
        scores[rows, cols][parent_indices[not_self]],
        ids[not_self],
    )
    order = np.lexsort((ids, -scores, rows))
    top_k = order[np.arange(len(order)) - np.searchsorted(rows, rows) < k]
    return pa.table(
        [query_ids[rows[top_k]], ids[top_k], scores[top_k]], schema=_RESULT_SCHEMA
    )
