import pytest
from pyspark.sql import functions as F

from tastemill.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from tastemill.operators.joins import (
    HotKeys,
    fits_broadcast,
    lookup_join,
    repeated_join,
    salted_join,
)
from tests.support import TINY_LIMITS, get_executed_plan, rows, create_isolated_session


@pytest.fixture(scope="module")
def session(spark):
    return create_isolated_session(
        spark,
        TINY_LIMITS | {HOT_KEY_ROWS.key: "100", "spark.sql.shuffle.partitions": "16"},
    )


def create_skewed_facts(session):
    """Create a fact table where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return session.range(0, 9_000, 1, 4).selectExpr(key_expr, "id")


def lookup(session):
    return session.range(0, 9_000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(session, how):
    expected_df = create_skewed_facts(session).join(lookup(session), "key", how)
    salted_df = salted_join(create_skewed_facts(session), lookup(session), "key", how)
    assert salted_df.columns == expected_df.columns
    assert rows(salted_df) == rows(expected_df)


def test_hot_and_null_keys_are_distributed_across_partitions(session):
    joined_df = lookup_join(
        create_skewed_facts(session), lookup(session), "key", "left"
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("value"))
        .collect()
    )
    assert max(row[1] for row in partition_counts) < 9_000 / 8


def test_only_hot_keys_are_replicated(session):
    assert rows(HotKeys.of(create_skewed_facts(session), "key").pieces) == [
        (None, 30),
        (0, 30),
    ]
    assert HotKeys.of(lookup(session), "key").pieces is None


def test_flag_marks_hot_keys_and_preserves_all_rows(session):
    flagged_df = HotKeys.of(create_skewed_facts(session), "key").flag(
        create_skewed_facts(session), "is_hot"
    )
    assert rows(flagged_df.filter("is_hot").groupBy("key").count()) == [
        (None, 3_000),
        (0, 3_000),
    ]
    assert rows(flagged_df.drop("is_hot")) == rows(create_skewed_facts(session))


@pytest.mark.parametrize(
    "wide_value",
    [
        "repeat('x', 2000)",
        "sequence(1, 300)",
        "array(named_struct('text', repeat('é', 600)))",
    ],
)
def test_fits_broadcast_checks_byte_size_not_row_count(spark, wide_value):
    session = create_isolated_session(spark, {BROADCAST_BYTES.key: "1000"})
    assert fits_broadcast(session.range(100))
    assert not fits_broadcast(session.range(1).selectExpr(f"{wide_value} AS value"))


def test_lookup_is_broadcast_only_below_threshold(spark):
    for limit, is_broadcast in ((100_000, True), (1_000, False)):
        session = create_isolated_session(
            spark,
            {
                BROADCAST_BYTES.key: str(limit),
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        )
        assert (
            "Broadcast"
            in get_executed_plan(
                lookup_join(create_skewed_facts(session), lookup(session), "key")
            )
        ) == is_broadcast


def test_repeated_join_shuffles_once_and_unpersists_on_exit(session):
    with repeated_join(create_skewed_facts(session), "key", lookup_bytes=10**9) as join:
        joined_df = join(lookup(session))
        assert rows(joined_df) == rows(
            create_skewed_facts(session).join(lookup(session), "key")
        )
        assert (
            "Exchange" not in get_executed_plan(joined_df).split("InMemoryTableScan")[0]
        )
    assert "InMemoryTableScan" not in get_executed_plan(join(lookup(session)))
