import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from tastemill.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from tastemill.llm import exact_links, queries, queries_sql, shingles
from tastemill.llm.chosen_path import ForestSettings
from tastemill.llm.components import label_components
from tastemill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    connect_corpus_duckdb,
    apply_random_edits,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows, create_isolated_session


def compute_expected_groups(texts, ids, threshold):
    word_lists = ((text or "").encode().lower().split() for text in texts)
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in word_lists
    ]
    groups = {doc_id: {doc_id} for doc_id in ids}
    for (left_id, left), (right_id, right) in itertools.combinations(
        zip(ids, shingle_sets), 2
    ):
        if left & right and Fraction(len(left & right), len(left | right)) >= Fraction(
            str(threshold)
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingle_set), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingle_set in zip(ids, shingle_sets)
    )


def test_query_matches_reference_sql(spark, sample):
    expected = (
        connect_corpus_duckdb(sample)
        .execute(queries_sql.NEAR_DUPLICATE_GROUPS)
        .fetchall()
    )
    assert_same_rows(rows(queries.near_duplicate_groups(spark, sample)), expected)


@pytest.mark.parametrize(
    ("settings", "threshold", "few_blocks"),
    [({}, 0.85, 1), ({BROADCAST_BYTES.key: "1"}, 0.8, 100)],
)
def test_groups_match_brute_force(spark, monkeypatch, settings, threshold, few_blocks):
    monkeypatch.setattr(exact_links, "_FEW_BLOCKS", few_blocks)
    rng = random.Random(0)
    template = generate_random_text(rng, 150)
    edit_chain = [generate_random_text(rng, 120)]
    shared_prefix = generate_random_text(rng, 60)
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    # Variants near the similarity threshold: some are linked directly, some only transitively, and some not at all.
    variants = [
        apply_random_edits(rng, template, rng.choice([1, 2, 2, 3, 4]))
        for _ in range(150)
    ]
    boundary_texts = [
        " ".join(words[:size])
        for words in [generate_random_text(rng, 104).split()]
        for size in (104, 89, 72)
    ]
    texts = [
        *edit_chain,
        *variants,
        *boundary_texts,
        *(f"{shared_prefix} {generate_random_text(rng, 30)}" for _ in range(60)),
        *[shared_prefix] * 120,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "été 🌡",
        "ÉTÉ 🌡",
        "a b c d e " * 3,
        "A b\tc d e " * 9,
    ]
    ids = [key * 2**52 for key in rng.sample(range(-1000, 1000), len(texts))]
    docs_df = create_documents_df(create_isolated_session(spark, settings), texts, ids)
    assert rows(
        group_near_duplicates(docs_df, ForestSettings(threshold, leaf_size=12))
    ) == compute_expected_groups(texts, ids, threshold)


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of texts sent to tasks by each exact comparison call."""
    counts = []
    original_compare = exact_links.ExactLinker._compare

    def count_and_compare(linker, members, group):
        counts.append(members.count())
        return original_compare(linker, members, group)

    monkeypatch.setattr(exact_links.ExactLinker, "_compare", count_and_compare)
    return counts


def test_large_near_duplicate_group_requires_linear_work(spark, shipped):
    rng = random.Random(1)
    template = generate_random_text(rng, 200)
    docs_df = create_documents_df(
        spark, [apply_random_edits(rng, template, 1) for _ in range(3_000)]
    )
    assert rows(
        group_near_duplicates(docs_df, ForestSettings(leaf_size=50))
        .groupBy("component_id")
        .count()
    ) == [(0, 3_000)]
    assert sum(shipped) < 1.5 * 3_000


def test_long_shared_passage_does_not_trigger_all_pairs_comparison(spark, shipped):
    rng = random.Random(5)
    passage = generate_random_text(rng, 104)
    texts = [
        f"{passage} {generate_random_text(rng, rng.randint(14, 30))}"
        for _ in range(900)
    ]
    texts += [f"{text} too" for text in texts[:80]] + [
        f"{passage} {generate_random_text(rng, 9)}"
    ]
    groups_df = group_near_duplicates(
        create_documents_df(spark, texts), ForestSettings(leaf_size=10)
    )
    assert rows(groups_df) == compute_expected_groups(texts, range(len(texts)), 0.8)
    assert sum(shipped) < 5 * len(texts)


@pytest.mark.parametrize("recall", [0.6, 0.9999])
def test_meets_target_recall_at_similarity_threshold(spark, recall):
    rng = random.Random(2)
    texts = [
        " ".join(words[:size])
        for _ in range(1_000)
        for words in [generate_random_text(rng, 54).split()]
        for size in (54, 44)
    ]
    n_linked = (
        group_near_duplicates(
            create_documents_df(spark, texts), ForestSettings(0.8, recall)
        )
        .filter("NOT kept")
        .count()
    )
    assert n_linked >= recall * 1_000
    assert ForestSettings(0.8, 0.6).n_trees < ForestSettings(0.8, 0.9999).n_trees


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rng = random.Random(3)
    text = generate_random_text(rng, 50)
    long_text = generate_random_text(rng, 200_000)
    records = [
        (5, text),
        (6, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
        (9, long_text),
        (10, f"{long_text} more"),
    ]
    records += [(3, text)] * 5_000
    ids, texts = zip(*records)
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, ids),
        "kept count row component_id sketch group node",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df) == rows(
        docs_df.filter("doc_id IS NULL OR doc_id IN (3, 7, 8, 9)").distinct()
    )
    assert rows(drop_near_duplicates(docs_df.limit(0))) == []


def test_labels_components_by_min_id_for_long_paths_and_skewed_star_graph(spark):
    session = create_isolated_session(
        spark,
        {
            HOT_KEY_ROWS.key: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    path_edges_df = session.range(6_000).selectExpr("id AS a", "id + 3 AS b")
    star_edges_df = session.range(1, 3_000).selectExpr("-id AS a", "-1L AS b")
    labels_df = label_components(path_edges_df.union(star_edges_df).repartition(8, "a"))
    assert rows(labels_df.groupBy("component_id").count()) == [
        (-2_999, 2_999),
        (0, 2_001),
        (1, 2_001),
        (2, 2_001),
    ]


def test_minhash_estimates_jaccard_similarity_with_binomial_variance():
    rng = random.Random(4)
    originals = (generate_random_text(rng, 104).split() for _ in range(500))
    pairs = (
        [" ".join(words[:size]).encode() for size in (104, 84)] for words in originals
    )
    sketches = np.array(
        [
            [shingles.minhash_sketch(shingles.shingle_set(text, 5)) for text in pair]
            for pair in pairs
        ]
    )
    estimates = (sketches[:, 0] == sketches[:, 1]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / shingles.SKETCH_TOKENS), rel=0.15
    )
