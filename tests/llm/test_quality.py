import random
import re
from collections import Counter

import numpy as np
import pytest

from tastemill.llm import queries, queries_sql
from tastemill.llm.quality import (
    SIGNALS,
    BetaPrior,
    evaluate_documents,
    filter_by_quality,
)
from tastemill.operators.frames import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    connect_corpus_duckdb,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows

SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_signals(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(
                ["a ", "a ", "b ", "é", "\n", "\r\n", "#|"], k=rng.randrange(60)
            )
        )
        for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        "same line\n" * 50_000,
        generate_random_text(rng, 100_000) * 2,
    ]
    docs_df = literal_rows(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)], SCHEMA
    )
    expected_signals = [
        (doc_id, *compute_expected_signals(text)) for doc_id, text in enumerate(texts)
    ]
    expected = [
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected_signals
    ]
    assert (
        rows(evaluate_documents(docs_df).select("doc_id", *SIGNALS, "base_failed"))
        == expected
    )


def test_query_matches_reference_sql(spark, sample):
    verdicts_df = queries.quality_verdicts(spark, sample)
    expected = (
        connect_corpus_duckdb(sample).execute(queries_sql.QUALITY_SIGNALS).fetchall()
    )
    assert_same_rows(
        rows(verdicts_df.select("doc_id", *SIGNALS, "base_failed")), expected
    )
    assert verdicts_df.filter("kept AND base_failed").isEmpty()
    assert_native_plan(verdicts_df)


def test_verdicts_agree_with_held_out_labels(spark, sample):
    labels_df = queries.read_corpus_table(spark, sample, "labels")
    labeled_verdicts = (
        queries.quality_verdicts(spark, sample)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.kept for row in labeled_verdicts if row.quality]) > 0.99
    assert np.mean([row.kept for row in labeled_verdicts if not row.quality]) < 0.15


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_rejects_host_only_with_sufficient_evidence(request, session):
    rng = random.Random(1)
    counts_by_host = {f"blog{i}.example": (i % 4, 20) for i in range(30)}
    counts_by_host |= {
        "hot.example": (30, 400),
        "spam.example": (45, 5),
        "new.example": (2, 1),
        None: (40, 1),
        "": (9, 1),
    }
    records = [
        (text, host)
        for host, (n_bad, n_good) in counts_by_host.items()
        for text in ["too short"] * n_bad
        + [generate_random_text(rng, 30) for _ in range(n_good)]
    ]
    records += [(generate_random_text(rng, 30), "https://WWW.Spam.example:443/page")]
    docs_df = literal_rows(
        request.getfixturevalue(session),
        [(doc_id, *record) for doc_id, record in enumerate(records)],
        SCHEMA,
    )
    verdicts = evaluate_documents(docs_df).collect()
    assert {row.host for row in verdicts if row.host_rejected} == {"spam.example"}
    assert [row.host for row in verdicts if not row.kept and not row.failed_rules] == [
        "spam.example"
    ] * 6
    failure_rates = {row.host: row.host_rate for row in verdicts}
    assert (
        failure_rates["hot.example"]
        < failure_rates["new.example"]
        < 0.5
        < failure_rates["spam.example"]
        < 45 / 51
    )
    assert failure_rates[None] is None


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5_000)
    counts = list(
        zip(sizes.tolist(), rng.binomial(sizes, rng.beta(4, 16, len(sizes))).tolist())
    )
    prior = BetaPrior.fit(
        literal_rows(spark, counts, "n_documents bigint, n_failed bigint")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.1)


def test_filter_returns_passing_rows_unmodified(spark):
    valid_text = generate_random_text(random.Random(2), 20)
    records = [
        (1, valid_text, "a"),
        (1, valid_text, "a"),
        (1, "bad", "a"),
        (None, valid_text, None),
        (None, None, None),
        (2, "", "b"),
    ]
    docs_df = add_conflicting_columns(
        literal_rows(spark, records, SCHEMA),
        "kept host n_words content_hash failed_rules",
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df) == rows(docs_df.filter(docs_df.text == valid_text))
    assert rows(filter_by_quality(docs_df.limit(0))) == []
