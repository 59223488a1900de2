"""Tests for jobs that incrementally update stored tables or quarantine rows. The malformed lines are synthetic."""

from tastemill.jobs import cleaning
from tastemill.jobs.training import quarantine_ratings
from tastemill.operators.frames import literal_rows
from tastemill.operators.serving import lookup_user
from tastemill.schemas import LINES_SCHEMA, STORED_DOCUMENTS_SCHEMA, TRIPLES_SCHEMA
from tests.support import rows


def test_extend_dictionaries_assigns_no_duplicate_ids_on_rerun(spark, tmp_path):
    path = str(tmp_path)
    cleaning.save_dictionaries(
        literal_rows(spark, [("m", "x", 1.0)], TRIPLES_SCHEMA), path
    )
    batch_df = literal_rows(spark, [("z", "x", 1.0), ("a", "m", 2.0)], TRIPLES_SCHEMA)
    entries = [
        ("product", "m", 1),
        ("product", "x", 0),
        ("user", "a", 1),
        ("user", "m", 0),
        ("user", "z", 2),
    ]
    assert rows(cleaning.extend_dictionaries(batch_df, path)) == [
        (*entry, entry[2] > 0) for entry in entries
    ]
    assert rows(cleaning.extend_dictionaries(batch_df, path)) == [
        (*entry, False) for entry in entries
    ]
    assert rows(cleaning.dictionary_table(spark, path).read()) == entries


def test_merge_reviews_is_idempotent(spark, tmp_path):
    def merge(*ratings):
        lines = [
            (f'{{"reviewerID": "u", "asin": "p", "overall": {rating}}}',)
            for rating in ratings
        ]
        return rows(
            cleaning.merge_reviews(
                literal_rows(spark, lines, "line string"), str(tmp_path)
            )
        )

    assert merge(5, 5.0) == [("u", "p", 5.0, 1, "inserted")]
    assert merge(5, 2) == [("u", "p", 3.5, 2, "updated")]
    assert merge(5, 2) == [("u", "p", 3.5, 2, "unchanged")]


def test_malformed_reviews_are_quarantined_with_file_name_and_raw_line(spark, tmp_path):
    lines_df = literal_rows(
        spark,
        [(1, "a.jsonl", "{}"), (2, "b.jsonl", '{"asin": "p"'), (3, "b.jsonl", " ")],
        LINES_SCHEMA,
    )
    cleaning.scan_reviews(lines_df, str(tmp_path))
    assert rows(spark.read.parquet(str(tmp_path))) == [(2, "b.jsonl", '{"asin": "p"')]


def test_rejected_ratings_are_quarantined_with_line_number_and_raw_line(
    spark, tmp_path
):
    (tmp_path / "ratings.csv").write_text(
        "rating,user_id,product_id\n5,1,2\n\nfive,1, \n"
    )
    rejected_df = quarantine_ratings(
        spark, str(tmp_path / "ratings.csv"), str(tmp_path / "rejected")
    )
    assert rows(rejected_df.drop("file_name")) == [
        (4, "product_id", "missing", "five,1, ")
    ]
