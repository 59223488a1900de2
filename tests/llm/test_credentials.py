"""Tests for credential detection. All credentials are fake."""

import hashlib
import random
import re

from tastemill.llm import queries
from tastemill.llm.credentials import find_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assert_native_plan,
    read_texts,
    add_conflicting_columns,
)
from tests.support import rows

ASSIGNMENT_PATTERN = r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASELINE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
ACCESS_ID = "AKIA" + "MADEUP00" * 2
KEY = "Made0Up1For2This3Test4Only5Not6Real7Key8"


def find_baseline_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_credential_kinds(spark, texts, **options):
    findings = rows(
        find_secrets(create_documents_df(spark, texts), **options).select(
            "doc_id", "start", "kind"
        )
    )
    return [
        [kind for doc_id, _, kind in findings if doc_id == index]
        for index in range(len(texts))
    ]


def test_query_reports_baseline_spans(spark, sample, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"\"' =:\n🌡",
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "x",
        "abcdef12",
        "abcdef12",
        "AKIA",
        "ABCDEFGH",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(2_000)]
    texts += [
        *EDGE_CASE_TEXTS,
        *read_texts(sample).values(),
        "token=token: abcdef",
        "f" * 500_000,
        "token=abcdef " * 20_000,
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.leaked_secrets(spark, str(tmp_path))
    assert_native_plan(result_df)
    for (_, *counts, digest, spans), text in zip(rows(result_df), texts, strict=True):
        expected = [":".join(map(str, span)) for span in find_baseline_spans(text)]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in BASELINE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(","))


def test_weak_matches_require_complementary_match_in_scope(spark):
    expected = {
        "user=kim host=db.example.com": [],
        f"{KEY} and pwd=abc": [],
        "see https://example.com/docs/Getting/Started/With/Version2": [],
        f"{ACCESS_ID}\n{KEY}": ["access", "key"],
        "host: db.example.com:5432\nuser: kim\npassword: ab!": [
            "endpoint",
            "user",
            "password",
        ],
        "postgres://kim:ab@db.example.com/shop": ["endpoint", "userinfo"],
        "client_id=shop client_secret=madeup": ["user", "assign"],
        "user=kim\n\npwd=abc": [],
        "[one]\nuser=kim\n[two]\npwd=abc\nlogin=lee": ["password", "user"],
        "user=kim" + " " * 201 + "token=madeup": ["user", "assign"],
    }
    assert detect_credential_kinds(spark, list(expected)) == list(expected.values())


def test_links_matches_within_but_not_across_scopes(spark):
    filler = "retries=3\n" * 2_000
    texts = [
        f"[db]\nuser=kim\n{filler}pwd=abc\n{filler}host=h.io",
        f"user=kim\n{filler}[other]\npwd=abc",
    ]
    assert rows(
        find_secrets(create_documents_df(spark, texts)).select(
            "doc_id", "kind", "linked_roles"
        )
    ) == [
        (0, "endpoint", ["secret"]),
        (0, "password", ["endpoint", "identifier"]),
        (0, "user", ["secret"]),
    ]


def test_interval_join_matches_brute_force(spark):
    rng, texts, expected = random.Random(1), [], []
    for doc_id in range(150):
        text, spans, scope = "", [], 0
        for _ in range(rng.randrange(12)):
            role, fragment = rng.choice(
                [
                    ("identifier", "uid=kk"),
                    ("secret", "pwd=xxx"),
                    ("endpoint", "host=h.io"),
                ]
            )
            fragment += "z" * rng.choice([0, 0, 15])
            spans.append((role, scope, len(text), len(text) + len(fragment)))
            ends_scope = rng.random() < 0.15
            text, scope = (
                text + fragment + " " * rng.randint(1, 12) + "\n\n" * ends_scope,
                scope + ends_scope,
            )
        texts.append(text)
        for role, scope, start, end in spans:
            nearby_roles = {
                other[0]
                for other in spans
                if other[1] == scope and max(other[2] - end, start - other[3]) <= 9
            }
            if linked_roles := sorted(
                other
                for other in nearby_roles
                if (other == "secret") != (role == "secret")
            ):
                expected.append((doc_id, start, end, linked_roles))
    findings_df = find_secrets(create_documents_df(spark, texts), max_gap=9)
    assert (
        rows(findings_df.select("doc_id", "start", "end", "linked_roles")) == expected
    )


def test_handles_nulls_duplicate_ids_and_empty_input(spark):
    texts = [
        "uid=kim pwd=abc",
        "uid=kim pwd=abc",
        "uid=kim",
        "pwd=abc",
        "token=madeup",
        None,
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, [1, 1, 2, 2, None, None]),
        "kind start end row scope cell base",
    )
    assert rows(find_secrets(docs_df).select("doc_id", "kind")) == [
        (None, "assign"),
        (1, "password"),
        (1, "user"),
    ]
    assert rows(find_secrets(docs_df.limit(0))) == []
