"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.llm import queries
from tastemill.llm.label_model import LabelModel, fit_logistic
from tastemill.llm.pii import SpanClassifier, find_personal_data, mask_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assert_native_plan,
    generate_random_text,
    read_texts,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, rows


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


BASELINE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def generate_labeled_sentences(rng):
    """Return (sentence, PII kind) pairs. The kind is None for sentences without PII."""
    area_code = rng.randint(201, 699)
    number = rng.randint(1000, 9999)
    year = rng.randint(1950, 2005)
    random_name = generate_random_text(rng, 2).title()
    return [
        (f"Please call me on ({area_code}) 555-{number} tonight.", "tel"),
        (f"my phone is {area_code} 555 {number} now", "tel"),
        (f"SSN: {area_code % 400 + 100}-45-{number}", "ssn"),
        (f"they were born on {year}-03-14 in a village", "birthdate"),
        (
            f"we met {rng.choice(['Maria Schmidt', 'John Smith', 'Priya Patel'])} at noon",
            "name",
        ),
        (f"ask Dr. {random_name} about it", "name"),
        (f"ship to {number} Maple Street today", "address"),
        ("pay into DE89 3704 0044 0532 0130 00 please", "iban"),
        (f"order {area_code}555{number} has shipped", None),
        (f"the treaty of {year}-03-14 still holds", None),
        (f"we like {random_name} a lot", None),
        (f"it rose by +{area_code}.{number} percent in {year}", None),
        (f"build 300.{area_code}.1.{number} is out", None),
        ("the GNU General Public License, version 3.", None),
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    return SpanClassifier.fit(
        create_documents_df(
            spark,
            [text for _ in range(40) for text, _ in generate_labeled_sentences(rng)],
        )
    )


def test_baseline_spans_match_reference_regexes(spark, classifier):
    rng = random.Random(1)
    fragments = [*"@@..--_ +( )é🌡\n", "a", "b.c", "1", "0", "255", "256", "1.2.3.4"]
    fragments += ["4111 1111 1111 1111", "+49 30 1234567"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1_500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0" * 30 + "1.2.3.4",
        "1 " * 30_000,
        "a@" + "b." * 30_000,
        "a@b.c " * 20_000,
    ]
    result_df = find_personal_data(
        create_documents_df(spark, [*texts, "a" * 500_000 + " @", "7" * 500_000]),
        classifier,
    )
    spans = [
        [span[:3] for span in doc_spans if span[3]]
        for _, doc_spans in rows(result_df.select("doc_id", "pii_spans"))
    ]
    assert spans == [*map(base_spans, texts), [], []]


def test_query_reports_baseline_spans_and_does_not_flag_clean_documents(spark, sample):
    result_df = queries.personal_data(spark, sample)
    texts = read_texts(sample)
    assert_native_plan(result_df)
    assert "Exchange" not in get_executed_plan(result_df)
    actual = rows(result_df)
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *counts, digest, spans in actual:
        expected = [":".join(map(str, span)) for span in base_spans(texts[doc_id])]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in BASELINE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(","))
        assert not spans or re.search(
            "[0-9]{10}|[0-9][.-][0-9]+[.-]?[0-9]|@", texts[doc_id]
        )


def test_classifier_has_high_recall_and_few_false_positives_on_unseen_text(
    spark, classifier
):
    rng = random.Random(2)
    texts, kinds = zip(
        *(sentence for _ in range(20) for sentence in generate_labeled_sentences(rng))
    )
    predictions = rows(
        find_personal_data(create_documents_df(spark, texts), classifier).select(
            "doc_id", "pii_spans.kind"
        )
    )
    assert (
        np.mean([kind in spans for (_, spans), kind in zip(predictions, kinds) if kind])
        > 0.97
    )
    assert (
        np.mean(
            [bool(spans) for (_, spans), kind in zip(predictions, kinds) if not kind]
        )
        < 0.03
    )


def test_expectation_maximisation_recovers_labeler_accuracy_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.85, 0.6, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((20_000, 5)) < accuracy, 1, -1)
        * (rng.random((20_000, 5)) < 0.8)
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracy == pytest.approx(accuracy, abs=0.03)
    model_preds = model.probability(votes) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (
        np.mean(model_preds == (true_labels[:, 0] > 0))
        > np.mean(majority_preds == (true_labels[:, 0] > 0)) + 0.05
    )


def test_logistic_regression_recovers_weights_and_keeps_prior_for_unseen_features():
    features = np.array([[1.0, 0, 0], [1, 1, 0]])
    targets = 1 / (1 + np.exp(-features @ [-1, 3, 0]))
    assert fit_logistic(
        features, targets, np.full(2, 1e9), np.full(3, 0.5)
    ) == pytest.approx([-1, 3, 0.5], abs=1e-4)


def test_masking_replaces_all_spans_and_preserves_other_data(spark, classifier):
    expected = dict(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)) | {
        "🌡 kim@example.com\n🌡 198.51.100.7.": "🌡 [EMAIL]\n🌡 [IP].",
        "198.51.100.7@example.com!": "[IP]!",
        "é" * 2_000 + " a@b.c" * 20_000: "é" * 2_000 + " [EMAIL]" * 20_000,
    }
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*expected, *expected]),
        "kind start end spans inputs pii_spans",
    )
    masked_df = mask_personal_data(docs_df, classifier)
    assert rows(masked_df.drop("text")) == rows(docs_df.drop("text"))
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == [
        *expected.values()
    ] * 2


def test_classifier_falls_back_to_priors_on_empty_corpus(spark):
    empty_df = create_documents_df(spark, [])
    classifier = SpanClassifier.fit(empty_df)
    assert {
        accuracy
        for kind in classifier.reliabilities.values()
        for accuracy in kind.values()
    } == {0.8}
    docs_df = empty_df.union(
        create_documents_df(spark, ["call (212) 555-0100"], [None])
    )
    assert rows(
        find_personal_data(docs_df, classifier).select(
            "doc_id", F.col("pii_spans.kind")
        )
    ) == [(None, ["tel"])]
