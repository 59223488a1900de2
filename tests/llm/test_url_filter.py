import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import queries, queries_sql
from tastemill.llm.digest_array import MISSING, Shard, build_digest_array
from tastemill.llm.url_filter import index_rules, classify_urls
from tastemill.operators.frames import literal_rows
from tests.llm.corpus import connect_corpus_duckdb, add_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, rows

RULES_SCHEMA = "host string, path string, verdict string"


def compute_expected_verdict(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *(max(matching_rules)[:1:-1] if matching_rules else (None, "allow")),
    )


def test_url_verdicts_query_matches_sql_without_shuffle(spark, sample):
    result_df = queries.url_verdicts(spark, sample)
    assert_same_rows(
        rows(result_df),
        connect_corpus_duckdb(sample).execute(queries_sql.URL_VERDICTS).fetchall(),
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert "html" not in get_executed_plan(result_df)


def test_verdicts_match_brute_force_reference(spark):
    rng = random.Random(0)

    def generate_host(labels):
        return ".".join(rng.choices(labels, k=rng.randint(1, 4)))

    def generate_path():
        return "".join(
            f"/{rng.choice(['', 'a', 'ab', '🌡'])}" for _ in range(rng.randrange(4))
        )

    rules = [
        (
            generate_host(["a", "ba", "é", "org"]),
            generate_path(),
            rng.choice(["allow", "block"]),
        )
        for _ in range(300)
    ]
    labels = ["a", "BA", "é", "É", "org", ""]
    urls = [
        f"http://{generate_host(labels)}{generate_path()}{rng.choice(['', '?/a', '#/'])}"
        for _ in range(3000)
    ]
    urls += [
        None,
        "",
        "org/a",
        "://",
        "x://org://a",
        "http://" + "a." * 100_000 + "org" + "/a" * 100_000,
        *urls[:9],
    ]
    pages_df = add_conflicting_columns(
        literal_rows(spark, list(enumerate(urls)), "page_id bigint, url string"),
        "host rule blocks",
    )
    classified_df = classify_urls(
        pages_df, index_rules(literal_rows(spark, rules, RULES_SCHEMA), shard_keys=60)
    )
    expected = [
        (page_id, *compute_expected_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert (
        rows(classified_df.select("page_id", "host", "path", "rule", "verdict"))
        == expected
    )


def test_digest_collision_is_not_a_match():
    shard_bytes = Shard.serialise(
        [b"c", b"a", b"b"], np.array([9, 5, 5], np.uint64), np.array([3, 1, 2])
    )
    keys = pa.array(
        [b"b", b"a", b"other", b"other", b"c", b"beyond"], pa.large_binary()
    )
    actual = Shard(np.frombuffer(shard_bytes, np.uint8)).lookup(
        keys, np.array([5, 5, 5, 9, 9, 10], np.uint64)
    )
    assert actual.tolist() == [2, 1, MISSING, MISSING, 3, MISSING]


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    empty_index = index_rules(literal_rows(spark, [], RULES_SCHEMA))
    pages_df = literal_rows(spark, [("http://a/",)], "url string")
    assert rows(classify_urls(pages_df, empty_index, default="block")) == [
        ("http://a/", "a", "/", None, "block")
    ]
    assert rows(classify_urls(pages_df.limit(0), empty_index)) == []


def test_rejects_invalid_rules_and_oversized_digest_arrays(spark):
    rules = [
        (None, "/", "block"),
        ("a/b", "/", "block"),
        ("a", "b", "block"),
        ("a", "/", None),
        ("a", None, "allow"),
    ]
    with pytest.raises(ValueError, match="4 rules"):
        index_rules(literal_rows(spark, rules, RULES_SCHEMA))
    with pytest.raises(ValueError, match="max_bytes"):
        build_digest_array(spark.sql("SELECT 'a' AS key, 1 AS code"), max_bytes=1)
