import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tastemill.operators.frames import literal_rows
from tastemill.operators.ordering import (
    first_rows,
    number_rows,
    running_total,
    top_per_group,
)
from tests.support import get_executed_plan, rows


def test_rows_are_numbered_in_code_point_order_across_ranges(cramped):
    names = ["", " ", "U1", "U10", "U2", "u1", "é", "～", "🌡", *map(str, range(500))]
    random.Random(0).shuffle(names)
    df = literal_rows(
        cramped,
        [(side, name) for side in "ab" for name in names],
        "side string, name string",
    )
    numbered_df = number_rows(df, ["name"], "number", within=["side"])
    assert rows(numbered_df) == [
        (side, name, number)
        for side in "ab"
        for number, name in enumerate(sorted(names))
    ]
    assert "SinglePartition" not in get_executed_plan(numbered_df)


@pytest.mark.parametrize("limit", [5, 1_001, 9_999, 30_000, 0, None])
def test_first_rows_returns_sorted_prefix_for_any_limit(cramped, limit):
    # The keys are unsorted and large enough that adjacent values collide when cast to double.
    df = cramped.range(20_000).selectExpr(f"{2**60} + id * 7919 % 20000 AS key")
    expected = [(2**60 + offset, offset + 1) for offset in range(20_000)][
        : limit or None
    ]
    assert rows(first_rows(df, ["key"], limit, "place")) == expected


def test_first_rows_rejects_negative_limit(spark):
    with pytest.raises(ValueError, match="negative"):
        first_rows(spark.range(1), ["id"], -1, "place")


def test_running_total_carries_over_between_blocks(cramped):
    df = cramped.range(300).selectExpr("id * 5000 AS position", "id % 7 - 3 AS value")
    totals = [
        row[-1] for row in rows(running_total(df, "position", F.col("value"), "total"))
    ]
    assert totals == list(accumulate(i % 7 - 3 for i in range(300)))


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(1_000).selectExpr("id % 2 AS key", "id"), ["key"], [F.desc("id")], 2
    )
    assert rows(top_df) == [(0, 996, 2), (0, 998, 1), (1, 997, 2), (1, 999, 1)]
    assert "2, Partial" in get_executed_plan(top_df)
