"""Connected components of a graph that fits in a single task."""

import numpy as np


def component_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node id in each node's component, given edges between zero-based node ids."""
    root = np.arange(n_nodes)
    while left.size:
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root
