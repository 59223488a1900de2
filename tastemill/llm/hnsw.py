"""Hierarchical navigable small-world (HNSW) graph for inner-product search on one shard (Malkov and Yashunin, 2018).

Adjacency lists are rows of a single array, padded with -1. Searches and insertions are vectorised over batches, so
each step takes only a few numpy calls.
"""

import math
from dataclasses import dataclass, field

import numpy as np

NO_NODE = -1

_SEARCH_BATCH_SIZE = 256
_MAX_COMPONENT = 1e15
# Nodes inserted in the same batch cannot find each other by search, so keep batches small relative to the graph.
_MAX_GROWTH = 0.25


@dataclass
class Graph:
    """Node i's neighbours on layer l are in row ``first_rows[i] + l`` of ``neighbours``. Node 0 is the entry point."""

    vectors: np.ndarray
    levels: np.ndarray
    neighbours: np.ndarray
    first_rows: np.ndarray = field(init=False)

    def __post_init__(self):
        # Scale by the median magnitude and clip, so products stay within float32 range even with a few outliers.
        scaled = self.vectors / np.median(np.abs(self.vectors).max(axis=1))
        self.vectors = scaled.clip(-_MAX_COMPONENT, _MAX_COMPONENT).astype(np.float32)
        self.first_rows = np.cumsum(self.levels + 1) - (self.levels + 1)

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph with up to ``degree`` neighbours per node on each layer. ``vectors`` must be in random order.

        Each layer holds the first ``2 / degree`` of the nodes of the layer below, which is a random sample of them.
        """
        n_nodes = len(vectors)
        levels = (
            np.log(n_nodes / np.arange(1, n_nodes + 1)) / math.log(degree / 2)
        ).astype(np.int32)
        graph = cls(
            vectors,
            levels,
            np.full((n_nodes + levels.sum(), degree), NO_NODE, np.int32),
        )
        n_inserted = 1
        while n_inserted < n_nodes:
            n_new = min(
                math.ceil(n_inserted * _MAX_GROWTH),
                _SEARCH_BATCH_SIZE,
                n_nodes - n_inserted,
            )
            graph._insert(np.arange(n_inserted, n_inserted + n_new), beam)
            n_inserted += n_new
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found for each query, by descending score and padded with ``NO_NODE``."""
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        candidates = np.zeros((len(queries), 1), np.int32)
        for layer in range(self.levels[0], -1, -1):
            candidates = self._search_layer(
                queries, candidates, layer, beam if layer == 0 else self._descent_beam
            )[0]
        return candidates

    @property
    def _descent_beam(self) -> int:
        return max(self.neighbours.shape[1] // 8, 1)

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        candidates = np.zeros((len(nodes), 1), np.int32)
        for layer in range(self.levels[0], -1, -1):
            in_layer = self.levels[nodes] >= layer
            beam_width = beam if in_layer.any() else self._descent_beam
            candidates, scores = self._search_layer(
                self.vectors[nodes], candidates, layer, beam_width
            )
            if in_layer.any():
                selected = self._diverse(
                    candidates[in_layer],
                    scores[in_layer],
                    self.neighbours.shape[1] // 2,
                )
                self.neighbours[
                    self.first_rows[nodes[in_layer]] + layer, : selected.shape[1]
                ] = selected
                rows, slots = np.nonzero(selected != NO_NODE)
                self._link_back(selected[rows, slots], nodes[in_layer][rows], layer)

    def _link_back(self, sources: np.ndarray, targets: np.ndarray, layer: int) -> None:
        """Add each target to its source's neighbours, first pruning full lists to 3/4 with the diversity heuristic."""
        degree = self.neighbours.shape[1]
        while len(sources):
            unique_sources, first_indices = np.unique(sources, return_index=True)
            rows = self.first_rows[unique_sources] + layer
            if (is_full := self.neighbours[rows, -1] != NO_NODE).any():
                existing = self.neighbours[rows[is_full]]
                scores = np.einsum(
                    "nkd,nd->nk",
                    self.vectors[existing],
                    self.vectors[unique_sources[is_full]],
                )
                selected = self._diverse(
                    *_top_k_by_score(degree, scores, existing, scores), degree * 3 // 4
                )
                self.neighbours[rows[is_full]] = NO_NODE
                self.neighbours[rows[is_full], : selected.shape[1]] = selected
            self.neighbours[rows, (self.neighbours[rows] != NO_NODE).sum(axis=1)] = (
                targets[first_indices]
            )
            sources = np.delete(sources, first_indices)
            targets = np.delete(targets, first_indices)

    def _diverse(
        self, candidates: np.ndarray, scores: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select up to ``limit`` diverse neighbours from candidates sorted by descending score.

        A candidate is preferred if it is closer to the source node than to any higher-ranked preferred candidate.
        """
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        preferred = candidates != NO_NODE
        for slot in range(candidates.shape[1] - 1):
            preferred[:, slot + 1 :] &= ~(
                dominates[:, slot, slot + 1 :] & preferred[:, slot, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(~preferred, axis=1, kind="stable")[:, :limit], axis=1
        )

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search: expand each query's best unexpanded nodes until its top ``beam_width`` are all expanded."""
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        pending = np.zeros(nodes.shape, bool)
        # 1-based slot where each query first visited each node. The last column is NO_NODE, always marked as visited.
        visited_at = np.zeros((len(queries), len(self.vectors) + 1), np.int16)
        visited_at[:, NO_NODE] = 1
        active = np.arange(len(queries))
        frontier = entry_points
        n_expanded = min(math.ceil(beam_width / 16), 8)
        while len(active):
            rows, slots = np.nonzero(visited_at[active[:, None], frontier] == 0)
            visited_at[active[rows], frontier[rows, slots]] = slots + 1
            dedup_mask = visited_at[active[rows], frontier[rows, slots]] == slots + 1
            rows, slots = rows[dedup_mask], slots[dedup_mask]
            new_nodes = np.full_like(frontier, NO_NODE)
            new_scores = np.full(frontier.shape, -np.inf, np.float32)
            new_nodes[rows, slots] = new_ids = frontier[rows, slots]
            new_scores[rows, slots] = np.einsum(
                "nd,nd->n", self.vectors.take(new_ids, 0), queries.take(active[rows], 0)
            )

            merged_scores = np.hstack([scores[active], new_scores])
            merged = (
                np.hstack([nodes[active], new_nodes]),
                merged_scores,
                np.hstack([pending[active], new_nodes != NO_NODE]),
            )
            nodes[active], scores[active], pending[active] = _top_k_by_score(
                beam_width, merged_scores, *merged
            )
            active = active[pending[active].any(axis=1)]
            to_expand = (
                active[:, None],
                np.argsort(~pending[active], axis=1, kind="stable")[:, :n_expanded],
            )
            expanded = np.where(
                pending[to_expand], nodes[to_expand], nodes[to_expand][:, :1]
            )
            pending[to_expand] = False
            frontier = self.neighbours[self.first_rows[expanded] + layer]
            frontier = frontier.reshape(
                len(active), n_expanded * self.neighbours.shape[1]
            )
        return nodes, scores


def _top_k_by_score(
    k: int, scores: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray]:
    """Sort each row of the ``arrays`` by descending score and keep the top ``k``."""
    order = (
        np.argsort(-scores, axis=1)[:, :k]
        + np.arange(len(scores))[:, None] * scores.shape[1]
    )
    return [array.take(order) for array in arrays]
