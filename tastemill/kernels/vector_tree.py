"""A k-d tree for maximum inner product search over a bounded set of vectors, pruning most pairs before scoring."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

LEAF_SIZE = 1_024
NO_ID = np.iinfo(np.int64).max

_SCAN_ROWS = 512
_ROUNDING_SLACK = 1e-13


class BoundingBoxes(NamedTuple):
    """The bounding box, maximum norm and minimum id of each set of vectors."""

    low: np.ndarray
    high: np.ndarray
    radius: np.ndarray
    first_id: np.ndarray


class VectorTree(NamedTuple):
    """A complete binary tree: node ``i`` has children ``2i`` and ``2i + 1``, and covers rows ``start[i]:stop[i]``.

    ``copy_no`` is each vector's number of duplicates with a smaller id, all of which rank ahead of it in a tie.
    """

    ids: np.ndarray
    vectors: np.ndarray
    copy_no: np.ndarray
    id_order: np.ndarray
    axes: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray
    radius: np.ndarray
    first_id: np.ndarray

    @property
    def first_leaf(self) -> int:
        return len(self.start) // 2


class TopMatches(NamedTuple):
    """The running top-k matches per query, by descending score. A new candidate must outrank the last match."""

    scores: np.ndarray
    ids: np.ndarray

    def beaten_by(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_scores = self.scores[rows, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[rows, -1])
        )

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into each row's top-k matches. A row may have any number of candidates."""
        is_better = self.beaten_by(rows, scores, ids)
        updated_rows = np.unique(rows[is_better])
        k = self.ids.shape[1]
        rows = np.append(np.repeat(updated_rows, k), rows[is_better])
        scores = np.append(self.scores[updated_rows], scores[is_better])
        ids = np.append(self.ids[updated_rows], ids[is_better])
        order = np.lexsort((ids, -scores, rows))
        top_k_idx = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.scores[updated_rows], self.ids[updated_rows] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )


def build(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
) -> VectorTree:
    """Build a tree by median splits along the principal axes, favouring axes that contribute most to the scores."""
    vectors_f64 = vectors.astype(np.float64)
    eigenvalues, axes = np.linalg.eigh(vectors_f64.T @ vectors_f64)
    points = vectors_f64 @ axes
    weights = np.abs(eigenvalues) ** 0.25
    n_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()

    order = np.arange(len(ids))
    start = np.zeros(2 * n_leaves, int)
    stop = np.full(2 * n_leaves, len(ids))
    for node in range(1, n_leaves):
        members = order[start[node] : stop[node]]
        mid = len(members) // 2
        axis = (points[members[:: 1 + len(members) // 512]].std(0) * weights).argmax()
        members[:] = members[np.argpartition(points[members, axis], mid)]
        start[2 * node : 2 * node + 2] = start[node], start[node] + mid
        stop[2 * node : 2 * node + 2] = start[node] + mid, stop[node]

    def reduce_per_node(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        levels = [reducer.reduceat(values[order], start[n_leaves:])]
        while len(levels[0]) > 1:
            levels.insert(0, reducer(levels[0][::2], levels[0][1::2]))
        return np.concatenate([levels[0], *levels])

    low = reduce_per_node(np.minimum, points)
    high = reduce_per_node(np.maximum, points)
    radius = reduce_per_node(np.maximum, np.linalg.norm(points, axis=1))
    first_id = reduce_per_node(np.minimum, ids)
    ids, vectors = ids[order], vectors[order]
    duplicate_rank = _rank_duplicates(ids, vectors)
    return VectorTree(
        ids,
        vectors,
        duplicate_rank,
        np.argsort(ids),
        axes,
        start,
        stop,
        low,
        high,
        radius,
        first_id,
    )


def to_polar(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Project vectors onto ``axes`` and return their unit directions and norms."""
    points = vectors @ axes
    norms = np.linalg.norm(points, axis=1)
    return points / np.where(norms > 0, norms, 1)[:, None], norms


def min_radius_gap(
    boxes: BoundingBoxes | VectorTree, box_idx: ArrayLike, directions: np.ndarray
) -> np.ndarray:
    """Return a lower bound on ``R - d.x`` for each direction ``d``, over the vectors ``x`` in a box of radius ``R``.

    For ``|x| <= R``, ``d.x <= R - |x - Rd|^2 / 2R``, and ``|x - Rd|`` is at least the distance from ``Rd`` to the box.
    """
    radius = boxes.radius[box_idx]
    target = directions * radius[..., None]
    gap = np.clip(target, boxes.low[box_idx], boxes.high[box_idx])
    gap -= target
    return np.einsum("...i,...i->...", gap, gap) / np.where(radius > 0, 2 * radius, 1)


def score_upper_bound(
    boxes: BoundingBoxes | VectorTree,
    box_idx: ArrayLike,
    directions: np.ndarray,
    stretch: ArrayLike = 1.0,
) -> np.ndarray:
    """Return an upper bound on a unit query's scores in a box. ``stretch`` > 1 gives a lower, heuristic estimate."""
    return boxes.radius[box_idx] * (1 + _ROUNDING_SLACK) - stretch * min_radius_gap(
        boxes, box_idx, directions
    )


def round_scores(scores: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Round to float32, or to 36 bits for float64 vectors, so that ties do not depend on summation order."""
    if dtype == np.float32:
        return scores.astype(np.float32).astype(np.float64)
    mantissa, exponent = np.frexp(scores)
    return np.ldexp(np.rint(mantissa * 2.0**36), exponent - 36)


def nearest_leaf(tree: VectorTree, points: np.ndarray) -> np.ndarray:
    """Return the leaf whose region each point falls in. Points must already be projected onto the tree's axes."""

    def distance(nodes: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            np.clip(points, tree.low[nodes], tree.high[nodes]) - points, axis=1
        )

    return _descend(tree, len(points), distance)


def search(
    tree: VectorTree,
    queries: np.ndarray,
    best: TopMatches,
    excluded: tuple[np.ndarray, np.ndarray],
    stretch: ArrayLike = 1.0,
) -> None:
    """Update ``best`` in place with matches from the tree, skipping the excluded ``(query row, id)`` pairs."""
    scanner = _LeafScanner(tree, queries, best, excluded)
    directions = scanner.directions
    norms = scanner.lengths
    stretch = np.broadcast_to(stretch, len(queries))

    # Seed queries that lack matches from their most promising leaf, whose scores prune most other leaves.
    seed_leaf = np.zeros(len(queries), int)
    unseeded_rows = np.flatnonzero(best.scores[:, -1] == -np.inf)
    seed_leaf[unseeded_rows] = _descend(
        tree,
        len(unseeded_rows),
        lambda nodes: -score_upper_bound(tree, nodes, directions[unseeded_rows]),
    )
    rows_by_leaf = unseeded_rows[np.argsort(seed_leaf[unseeded_rows], kind="stable")]
    leaves, group_starts = np.unique(seed_leaf[rows_by_leaf], return_index=True)
    for leaf, rows in zip(leaves, np.split(rows_by_leaf, group_starts[1:])):
        scanner.scan(leaf, rows)

    stack = [(1, np.arange(len(queries)))]
    while stack:
        node, rows = stack.pop()
        unit_bounds = score_upper_bound(
            tree, node, directions.take(rows, 0), stretch[rows]
        )
        score_bounds = round_scores(norms[rows] * unit_bounds, tree.vectors.dtype)
        rows = rows[
            best.beaten_by(rows, score_bounds, tree.first_id[node])
            & (seed_leaf[rows] != node)
        ]
        if rows.size and node >= tree.first_leaf:
            scanner.scan(node, rows)
        elif rows.size:
            stack += [
                (child, rows)
                for child in sorted(
                    (2 * node, 2 * node + 1), key=tree.radius.__getitem__
                )
            ]


class _LeafScanner:
    """Scores queries against one leaf at a time and updates their top-k matches."""

    def __init__(
        self,
        tree: VectorTree,
        queries: np.ndarray,
        best: TopMatches,
        excluded: tuple[np.ndarray, np.ndarray],
    ):
        self.tree = tree
        self.queries = queries
        self.best = best
        self.k = best.ids.shape[1]
        self.directions, self.lengths = to_polar(queries, tree.axes)
        rows, ids = excluded
        positions = _find_row_indices(tree, ids)
        in_tree = np.flatnonzero(tree.ids[positions] == ids)
        order = in_tree[np.argsort(positions[in_tree])]
        self.barred_rows = rows[order]
        self.barred_places = positions[order]
        # A query needs at most this many vectors from any tied group: k plus its number of exclusions.
        self.useful_ties = self.k + np.bincount(
            self.barred_rows, minlength=len(queries)
        )

    def scan(self, leaf: int, query_rows: np.ndarray) -> None:
        tree = self.tree
        start = self.tree.start[leaf]
        radius = self.tree.radius[leaf] or 1.0
        points = (
            (tree.vectors[start : tree.stop[leaf]] @ tree.axes / radius)
            .astype(np.float32)
            .T
        )
        for rows in np.split(
            query_rows, range(_SCAN_ROWS, len(query_rows), _SCAN_ROWS)
        ):
            # Prefilter on approximate scores in [-1, 1] so that only a few pairs need exact scoring.
            approx_scores = self.directions[rows].astype(np.float32) @ points
            self._strike_out(approx_scores, rows, start, tree.stop[leaf])
            scale = np.where(self.lengths[rows] > 0, self.lengths[rows] * radius, 1)
            row_idx, col_idx = _contenders(
                approx_scores, self.best.scores[rows, -1] / scale, self.k, len(points)
            )
            scores = np.einsum(
                "ij,ij->i",
                self.queries[rows[row_idx]],
                tree.vectors[start + col_idx],
                dtype=np.float64,
            )
            self.best.offer(
                rows[row_idx],
                round_scores(scores, tree.vectors.dtype),
                tree.ids[start + col_idx],
            )

    def _strike_out(
        self, rough: np.ndarray, rows: np.ndarray, start: int, stop: int
    ) -> None:
        """Mask excluded pairs and pairs guaranteed to lose a tie-break. All vectors tie for an all-zero query."""
        in_leaf = slice(*np.searchsorted(self.barred_places, [start, stop]))
        row_idx = np.searchsorted(rows, self.barred_rows[in_leaf]) % len(rows)
        in_batch = rows[row_idx] == self.barred_rows[in_leaf]
        rough[row_idx[in_batch], self.barred_places[in_leaf][in_batch] - start] = (
            -np.inf
        )

        max_ties = self.useful_ties[rows, None]
        duplicate_rank = self.tree.copy_no[start:stop]
        if duplicate_rank.max() >= self.k:
            rough[duplicate_rank >= max_ties] = -np.inf
        if (is_zero := self.lengths[rows, None] == 0).any():
            rough[
                is_zero & (self.tree.ids[start:stop].argsort().argsort() >= max_ties)
            ] = -np.inf


def _rank_duplicates(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    # Sorting by an arbitrary weighted sum makes duplicates adjacent; a collision can only lower the ranks.
    order = np.lexsort(
        (ids, (vectors * np.sqrt(np.arange(vectors.shape[1]) + np.pi)).sum(1))
    )
    is_first = np.append(True, (vectors[order[1:]] != vectors[order[:-1]]).any(1))
    positions = np.arange(len(ids))
    duplicate_rank = np.empty(len(ids), np.int32)
    duplicate_rank[order] = positions - np.maximum.accumulate(positions * is_first)
    return duplicate_rank


def _descend(
    tree: VectorTree, n_queries: int, cost_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    nodes = np.ones(n_queries, int)
    for _ in range(tree.first_leaf.bit_length() - 1):
        nodes = 2 * nodes + (cost_fn(2 * nodes + 1) < cost_fn(2 * nodes))
    return nodes


def _find_row_indices(tree: VectorTree, ids: np.ndarray) -> np.ndarray:
    """Return the row index of each id in the tree. Missing ids map to an arbitrary row."""
    return tree.id_order[
        np.searchsorted(tree.ids, ids, sorter=tree.id_order) % len(tree.ids)
    ]


def _contenders(
    rough: np.ndarray, floors: np.ndarray, k: int, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of scores that may reach their row's floor and top ``k`` within float error."""
    tolerance = np.float32((rank + 4) * 2e-7)
    thresholds = np.clip(floors, -2, 2).astype(np.float32)
    is_candidate = rough >= thresholds[:, None] - tolerance
    if np.count_nonzero(is_candidate) > (k + 2) * len(rough):
        is_candidate = (
            rough
            >= np.maximum(thresholds, np.partition(rough, -k, axis=1)[:, -k])[:, None]
            - tolerance
        )
    return np.divmod(np.flatnonzero(is_candidate), rough.shape[1])
