import math
from collections import Counter

import pytest

from tastemill.operators import splits
from tastemill.plans import cleaning, ratings
from tastemill.plans.inputs import load_archive_triples, load_ratings_matrix
from tests import brute_force
from tests.support import rows


def test_split_covers_all_pairs_and_preserves_ratio_for_hot_ids(spark, sample):
    actual = rows(ratings.split_train_test(spark, sample))
    assert [row[:3] for row in actual] == brute_force.to_sorted_float32_pairs(
        brute_force.read_pairs(sample)
    )
    hot_ids = [
        Counter(row[side] for row in actual).most_common(1)[0][0] for side in (0, 1)
    ]
    for subset in (
        actual,
        *([row for row in actual if row[side] == hot_ids[side]] for side in (0, 1)),
    ):
        assert abs(sum(row[3] for row in subset) - 0.2 * len(subset)) <= 2 * math.sqrt(
            len(subset)
        )


def test_split_depends_on_seed_but_not_on_partitioning_or_id_width(spark, sample):
    ratings_df = load_ratings_matrix(spark, sample)
    repartitioned_df = ratings_df.selectExpr(
        "int(user_id)", "int(product_id)", "rating"
    ).repartition(5)
    baseline = rows(splits.random_split(ratings_df).ratings)
    assert rows(splits.random_split(repartitioned_df).ratings) == baseline
    assert rows(splits.random_split(ratings_df, seed=7).ratings) != baseline


@pytest.mark.parametrize("test_ratio", [0, 1, -0.1, math.nan])
def test_split_rejects_invalid_test_ratio(spark, sample, test_ratio):
    with pytest.raises(ValueError, match="test_ratio"):
        ratings.split_train_test(spark, sample, test_ratio)


def test_split_raises_on_empty_training_set(spark, empty):
    with pytest.raises(ValueError, match="training side is empty"):
        ratings.split_train_test(spark, empty)


def test_user_samples_preserve_full_histories_and_are_nested(spark, sample):
    triples = rows(load_archive_triples(spark, sample))
    actual = rows(cleaning.sample_reviewers(spark, sample))
    all_users, sampled_users = (
        {row[0] for row in records} for records in (triples, actual)
    )
    assert actual == [row for row in triples if row[0] in sampled_users]
    assert abs(len(sampled_users) - 0.1 * len(all_users)) <= 1.5 * math.sqrt(
        len(all_users)
    )
    assert set(actual) < set(rows(cleaning.sample_reviewers(spark, sample, share=0.3)))


def test_full_sample_retains_edge_case_ids(spark, odd):
    assert rows(cleaning.sample_reviewers(spark, odd, share=1)) == rows(
        load_archive_triples(spark, odd)
    )
