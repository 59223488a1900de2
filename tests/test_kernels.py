import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.kernels import vector_tree
from tastemill.kernels.components import component_roots
from tastemill.kernels.packed import pack, unpack
from tests import brute_force

NO_EXCLUSIONS = np.zeros(0, int), np.zeros(0, int)
deterministic_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
seeds = st.integers(0, 2**32)


def search(tree, queries, k, excluded=NO_EXCLUSIONS):
    top_k = vector_tree.TopMatches(
        np.full((len(queries), k), -np.inf),
        np.full((len(queries), k), vector_tree.NO_ID),
    )
    vector_tree.search(tree, queries, top_k, excluded)
    return top_k


@deterministic_settings
@given(
    seeds,
    st.integers(1, 200),
    st.integers(1, 8),
    st.integers(1, 12),
    st.sampled_from([2, 5, 64]),
    st.booleans(),
)
def test_tree_search_matches_brute_force(seed, n_targets, rank, k, leaf_size, signed):
    # Use few distinct values to produce many duplicates, zero vectors and ties.
    rng = np.random.default_rng(seed)
    targets, queries = (
        rng.integers(-2 * signed, 3, (n, rank)).astype(np.float32) / 4
        for n in (n_targets, 30)
    )
    ids = rng.permutation(n_targets) * 3 - 50
    excluded = rng.integers(0, 30, 300), rng.integers(-50, 3 * n_targets, 300)
    top_k = search(vector_tree.build(ids, targets, leaf_size), queries, k, excluded)
    expected = brute_force.best_matches(
        dict(enumerate(queries)), dict(zip(ids, targets)), k, zip(*excluded)
    )
    for row, matches in expected.items():
        assert [
            pair for pair in zip(top_k.ids[row], top_k.scores[row]) if pair[1] > -np.inf
        ] == matches


@pytest.mark.parametrize("magnitude", [1e-15, 1.0, 1e15])
def test_tree_search_is_exact_across_magnitudes(magnitude):
    rng = np.random.default_rng(0)
    targets, queries = (
        (rng.normal(size=(n, 6)) * magnitude).astype(np.float32) for n in (900, 50)
    )
    top_k = search(vector_tree.build(np.arange(900), targets, 16), queries, 5)
    expected = brute_force.best_matches(
        dict(enumerate(queries)), dict(enumerate(targets)), 5
    )
    assert top_k.ids.tolist() == [
        [target for target, _ in matches] for matches in expected.values()
    ]


@pytest.mark.parametrize("kind", ["spread", "copies", "zero queries"])
def test_tree_search_prunes_most_pairs(monkeypatch, kind):
    rng = np.random.default_rng(0)
    targets = rng.random((40_000, 4), np.float32)
    queries = rng.random((200, 4), np.float32) * (kind != "zero queries")
    if kind == "copies":
        targets[::3] = 1.25
    pair_counts = []
    original = vector_tree._contenders
    monkeypatch.setattr(
        vector_tree,
        "_contenders",
        lambda *args: pair_counts.append(args[0].size) or original(*args),
    )
    search(vector_tree.build(np.arange(len(targets)), targets, 64), queries, 5)
    assert sum(pair_counts) < 0.1 * len(targets) * len(queries)


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 39), st.integers(0, 39)), min_size=1, max_size=60)
)
def test_component_roots_are_minimum_reachable_nodes(edges):
    reachable = [{node} for node in range(40)]
    for left, right in edges:
        merged = reachable[left] | reachable[right]
        for node in merged:
            reachable[node] = merged
    assert component_roots(*np.array(edges).T, 40).tolist() == [
        min(nodes) for nodes in reachable
    ]


@pytest.mark.parametrize("query_value", [0, 1])
def test_tree_search_skips_exact_scoring_for_most_ties(monkeypatch, query_value):
    counts = []
    original = vector_tree.TopMatches.offer
    monkeypatch.setattr(
        vector_tree.TopMatches,
        "offer",
        lambda *args: counts.append(len(args[1])) or original(*args),
    )
    ids = np.random.default_rng(0).permutation(20_000)
    top_k = search(
        vector_tree.build(ids, np.ones((20_000, 3), np.float32)),
        np.full((10, 3), query_value),
        5,
    )
    assert top_k.ids.tolist() == [[0, 1, 2, 3, 4]] * 10
    assert sum(counts) < 10 * 200


@pytest.mark.parametrize("dtype", [np.int32, np.int64, np.float32, np.float64])
@pytest.mark.parametrize("n_bytes", [0, 8, 8_000])
def test_pack_round_trip_is_bit_exact(dtype, n_bytes):
    values = np.frombuffer(np.random.default_rng(0).bytes(n_bytes), dtype)
    restored = unpack(pack(values))
    assert (restored.dtype, restored.tobytes()) == (values.dtype, values.tobytes())
