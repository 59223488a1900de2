import random
from collections import Counter

import pytest

from tastemill.limits import HOT_KEY_ROWS
from tastemill.operators import graph
from tastemill.operators.frames import literal_rows
from tastemill.schemas import TRIPLES_SCHEMA
from tests.support import rows, create_isolated_session


def test_connected_components_contracts_long_paths_in_few_iterations(
    spark, monkeypatch
):
    settings = {
        HOT_KEY_ROWS.key: "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    calls, original = [], graph._islands_by_task
    monkeypatch.setattr(
        graph, "_islands_by_task", lambda *args: calls.append(args) or original(*args)
    )
    # Two paths of 20,000 edges each, with vertex IDs increasing along each path.
    edges_df = (
        create_isolated_session(spark, settings)
        .range(40_000)
        .selectExpr("id % 2 AS path", "id div 2 AS link")
    )
    triples_df = edges_df.selectExpr(
        "format_string('%d-%05d', path, link div 2) AS user_id",
        "format_string('%d-%05d', path, (link + 1) div 2) AS product_id",
    )
    assert rows(graph.connected_components(triples_df)) == [
        (f"{path}-00000", 10_000, 10_001, 20_000) for path in (0, 1)
    ]
    assert len(calls) <= 12


@pytest.mark.parametrize("min_count", [1, 3, 4])
def test_k_core_matches_iterative_filtering_to_convergence(spark, min_count):
    rng = random.Random(0)
    core = triples = {
        (f"u{rng.randrange(400)}", f"p{rng.randrange(300)}", i % 2 + 1.0)
        for i in range(1500)
    }
    while True:
        degrees = Counter(vertex for triple in core for vertex in triple[:2])
        if not (
            pruned_edges := {
                triple
                for triple in core
                if min(degrees[triple[0]], degrees[triple[1]]) < min_count
            }
        ):
            break
        core = core - pruned_edges
    assert rows(
        graph.k_core(literal_rows(spark, list(triples), TRIPLES_SCHEMA), min_count)
    ) == sorted(core)
