"""Tests for the batch jobs, mostly run through the CLI. The corrupted input lines are synthetic."""

import csv
import json
import logging
from collections import defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from tastemill.cli import main
from tastemill.jobs.delivery_run import IncrementalPipeline
from tastemill.jobs.full_run import FullPipeline
from tastemill.jobs.training import TrainingSettings, load_ratings
from tastemill.operators.als import AlsSettings
from tastemill.plans import cleaning_sql, ratings_sql, training
from tests import brute_force
from tests.odd_tables import write_table
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb, rows


@pytest.fixture
def tastemill(spark, capsys):
    """Run a CLI command and return its stdout parsed as JSON lines."""

    def run(*args, **options):
        flags = [
            arg
            for name, value in options.items()
            for arg in (f"--{name.replace('_', '-')}", value)
        ]
        main([str(arg) for arg in (*args, *flags)], spark)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


def export_table_files(data_dir, table, output_dir):
    output_dir.mkdir()
    sql = f"SELECT file_name, string_agg(line, chr(10) ORDER BY line_id) FROM {table} GROUP BY file_name"
    for name, text in connect_duckdb(data_dir).execute(sql).fetchall():
        (output_dir / name).write_text(text, encoding="utf-8")
    return output_dir


def read_csv_records(csv_dir: Path) -> list[dict]:
    return [
        row
        for part in sorted(csv_dir.glob("part-*"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


def document(user, *products):
    return {
        "user_id": user,
        "recommendations": [
            {"product_id": product, "score": 4.0} for product in products
        ],
    }


def assert_valid_recommendations(recommendations, ratings):
    """Assert that each user has a full list of unrated products, sorted by descending score.

    The recommended products must also average a higher rating than the global mean.
    """
    rated_by_user = defaultdict(set)
    product_ratings = defaultdict(list)
    for user, product, rating in ratings:
        rated_by_user[user].add(product)
        product_ratings[product].append(rating)
    assert recommendations.keys() == rated_by_user.keys()
    for user, entries in recommendations.items():
        products, scores = [entry.product_id for entry in entries], [
            entry.score for entry in entries
        ]
        assert (
            len(set(products) - rated_by_user[user])
            == len(entries)
            == min(5, len(product_ratings) - len(rated_by_user[user]))
        )
        assert scores == sorted(
            (abs(round(score, 4)) for score in scores), reverse=True
        )
    means = [
        np.mean(product_ratings[entry.product_id])
        for entries in recommendations.values()
        for entry in entries
    ]
    assert np.mean(means) > np.mean([rating for _, _, rating in ratings])


def test_clean_writes_all_outputs_from_text_files(
    spark, tastemill, odd, tmp_path, caplog
):
    out = tmp_path / "out"
    expected = connect_duckdb(odd).execute(cleaning_sql.CLEAN_REVIEWS).fetchall()
    input_dir = export_table_files(odd, "review_lines", tmp_path / "in")
    tastemill(
        "clean",
        input=input_dir,
        output=out,
        max_lines=7,
        min_user_reviews=1,
        min_product_reviews=1,
    )
    assert "Rows loaded: 7" in caplog.text
    (out / "notes.txt").write_text("keep me")

    tastemill("clean", input=input_dir, output=out)
    records = read_csv_records(out / "ratings.csv")
    actual = [
        (int(row["user_id"]), int(row["product_id"]), float(row["rating"]))
        for row in records
    ]
    assert_same_rows(actual, expected)
    assert f"interactions: {len(expected)}\n" in (out / "summary.txt").read_text()
    assert sum(
        int(row["n_ratings"])
        for row in read_csv_records(out / "rating_distribution.csv")
    ) == len(expected)
    assert read_csv_records(out / "top_products.csv")[0]["asin"] == "P1"
    assert (out / "notes.txt").exists()


def test_each_csv_file_is_parsed_with_its_own_header(spark, odd, tmp_path, caplog):
    input_uri = export_table_files(odd, "rating_lines", tmp_path / "in").as_uri()
    with caplog.at_level(logging.WARNING, "tastemill"):
        actual = rows(load_ratings(spark, input_uri))
    assert_same_rows(
        actual, connect_duckdb(odd).execute(ratings_sql.PREPARE_RATINGS).fetchall()
    )
    assert "short.csv, for missing columns: rating, user_id" in caplog.text
    with pytest.raises(ValueError, match="short.csv"):
        load_ratings(spark, input_uri, strict=True)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("User_ID,product_id\n1,2", "missing columns: rating, user_id"),
        ("user_id,product_id,rating\n1,2,NaN", "No valid rating"),
    ],
)
def test_load_ratings_rejects_invalid_csv(spark, tmp_path, text, complaint):
    (tmp_path / "ratings.csv").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        load_ratings(spark, str(tmp_path / "ratings.csv"))


@pytest.mark.parametrize(
    ("options", "complaint"),
    [({"top_n": 0}, "top_n"), ({"test_ratio": 1}, "test_ratio"), ({}, "not found")],
)
def test_train_rejects_invalid_options_and_missing_input(
    tastemill, tmp_path, options, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        tastemill(
            "train",
            input=tmp_path / "absent.csv",
            output=tmp_path / "out.json",
            **options,
        )


def test_training_job_recommends_highly_rated_unseen_products(spark, sample):
    ratings = connect_duckdb(sample).execute(ratings_sql.PREPARE_RATINGS).fetchall()
    actual = training.train_and_export(spark, sample).collect()
    assert_valid_recommendations(
        {row.user_id: row.recommendations for row in actual}, ratings
    )
    assert 0 < actual[0].holdout_rmse < np.std([rating for _, _, rating in ratings])


def test_full_pipeline_recommendations_map_back_to_raw_ids(spark, sample):
    sql = f"SELECT user_id, product_id, avg(rating) FROM ({cleaning_sql.ENCODE_IDS}) GROUP BY ALL"
    actual = training.reviews_to_serving(spark, sample).collect()
    ratings = connect_duckdb(sample).execute(sql).fetchall()
    assert_valid_recommendations(
        {row.user_id: row.recommendations for row in actual}, ratings
    )
    id_mappings = {("user", row.reviewer_id, row.user_id) for row in actual}
    id_mappings |= {
        ("product", entry.asin, entry.product_id)
        for row in actual
        for entry in row.recommendations
    }
    assert id_mappings <= set(
        connect_duckdb(sample).execute(cleaning_sql.BUILD_ID_DICTIONARIES).fetchall()
    )


def test_full_pipeline_serves_export_without_concatenating_part_files(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tastemill.sources.filesystem.concatenate",
        lambda *_: pytest.fail("The export was joined"),
    )
    serving_df = training.reviews_to_serving(spark, odd, str(tmp_path))
    export_df = spark.read.json(str(tmp_path / "recommendations.jsonl"))
    columns = ["user_id", "recommendations.product_id", "recommendations.score"]
    assert rows(serving_df.select(columns)) == rows(export_df.select(columns)) != []


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, tastemill, odd, tmp_path, monkeypatch, caplog
):
    def fail_stage(pipeline):
        raise OSError("stopped by the test")

    def run_and_get_stages(**options):
        caplog.clear()
        (metrics,) = tastemill(
            "run",
            input=f"{odd}/reviews.parquet",
            output=tmp_path,
            max_iter=1,
            **options,
        )
        assert metrics["holdout_rmse"] > 0
        return [
            message.split()[-1]
            for message in caplog.messages
            if message.startswith("Running stage")
        ]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FullPipeline, "generate", fail_stage)
        settings = TrainingSettings(AlsSettings(iterations=1))
        FullPipeline(
            spark, f"{odd}/reviews.parquet", str(tmp_path), training=settings
        ).run()
    assert run_and_get_stages() == ["generate", "load"]
    assert run_and_get_stages() == []
    assert run_and_get_stages(top_n=2) == ["generate", "load"]
    assert (
        max(
            len(record["recommendations"])
            for record in tastemill("list", table=tmp_path / "serving")
        )
        == 2
    )


def test_load_overwrites_by_default_and_upserts_with_merge(spark, tastemill, tmp_path):
    table_path = tmp_path / "serving"
    export_path = tmp_path / "export.json"

    def load(documents, *flags):
        export_path.write_text("\n".join(map(json.dumps, documents)))
        tastemill(
            "load",
            *flags,
            input=export_path,
            table=table_path,
            quarantine=tmp_path / "rejected",
        )
        return tastemill("list", table=table_path, limit=0)

    load([document(1, 10), document(2, 20)])
    second_batch = [document(2, 22), document(2, 21), document(3)]
    assert load([*second_batch, {"user_id": 4}]) == second_batch
    assert rows(spark.read.parquet(str(tmp_path / "rejected"))) == [
        (4, "bad_list", '{"user_id": 4}')
    ]
    assert tastemill("lookup", 2, table=table_path) == [document(2, 22)]
    (stats,) = tastemill("stats", table=table_path)
    assert stats == {
        "total_users": 3,
        "avg_score_sample": 4,
        "collection_name": "recommendations",
    }
    with pytest.raises(SystemExit, match="No recommendations for user 1"):
        tastemill("lookup", 1, table=table_path)

    merged = [document(2, 23), document(3), document(5, 50)]
    assert load([document(5), document(2, 23), document(5, 50)], "--merge") == merged
    export_path.write_text('[{"user_id": 1, "recommendations": []},\n{"user_')
    with pytest.raises(SystemExit, match="cut short"):
        tastemill(
            "load",
            input=export_path,
            table=table_path,
            quarantine=tmp_path / "rejected",
        )
    assert tastemill("list", table=table_path) == merged


def test_streams_update_the_same_serving_table_sequentially(spark, tastemill, tmp_path):
    table_path = tmp_path / "serving"
    lines_path = tmp_path / "lines.parquet"
    write_table(
        [(1, None, json.dumps(document(1, 10, 11))), (2, None, "{")],
        "export_lines",
        lines_path,
    )
    write_table([(1, 10, 5.0, None)], "interactions", tmp_path / "ratings.parquet")
    quarantine = tmp_path / "rejected"
    tastemill(
        "follow-documents",
        input=lines_path,
        table=table_path,
        quarantine=quarantine,
        checkpoint=tmp_path / "a",
    )
    tastemill(
        "follow-ratings",
        input=tmp_path / "ratings.parquet",
        table=table_path,
        checkpoint=tmp_path / "b",
    )
    assert tastemill("lookup", 1, table=table_path) == [document(1, 11)]
    assert rows(spark.read.parquet(str(quarantine)).drop("write")) == [
        (2, "malformed", "{")
    ]


def test_named_query_writes_output(spark, tastemill, odd, tmp_path):
    tastemill("query", "dedup_reviews", data=odd, output=tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), cleaning_sql.DEDUP_REVIEWS, odd
    )


def test_no_save_model_flag_skips_model_output(tastemill, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "user_id,product_id,rating\n1,10,5\n1,11,4\n2,10,3\n3,11,2\n"
    )
    paths = {
        "input": tmp_path / "ratings.csv",
        "output": tmp_path / "out.json",
        "model_output": tmp_path / "model",
    }
    tastemill("train", "--no-save-model", max_iter=1, **paths)
    exported = json.loads(paths["output"].read_text())
    assert [
        [entry["product_id"] for entry in user["recommendations"]] for user in exported
    ] == [[], [11], [10]]
    assert not paths["model_output"].exists()


def test_persisted_dictionary_and_rating_updates_are_idempotent(
    spark, tastemill, odd, tmp_path
):
    def run_query(name):
        tastemill(
            "query", name, data=odd, keep_at=tmp_path / name, output=tmp_path / "out"
        )
        return rows(spark.read.parquet(str(tmp_path / "out")))

    cases = [
        ("extend_id_dictionaries", "extend-ids", False),
        ("merge_review_deliveries", "merge-reviews", "unchanged"),
    ]
    for name, command, unchanged_status in cases:
        initial_rows = run_query(name)
        tastemill(command, input=f"{odd}/review_lines.parquet", table=tmp_path / name)
        assert any(row[-1] != unchanged_status for row in initial_rows)
        assert_same_rows(
            run_query(name), [(*row[:-1], unchanged_status) for row in initial_rows]
        )


def compute_expected_recommendations(user_factors, item_factors, ratings):
    matches = brute_force.best_matches(
        user_factors, item_factors, 5, [row[:2] for row in ratings]
    )
    return {
        user: [(product, round(score, 4)) for product, score in top_k]
        for user, top_k in matches.items()
    }


def test_backtest_rmse_beats_mean_baseline(spark, sample):
    metrics_df = training.backtest_recommendations(spark, sample)
    (rmse,) = metrics_df.selectExpr(
        "sqrt(sum(n_scored * rmse * rmse) / sum(n_scored))"
    ).first()
    baseline_sql = "SELECT stddev_pop(rating) FROM interactions WHERE isfinite(rating) AND rated_at >= '2025-10-01'"
    assert rmse < 0.8 * connect_duckdb(sample).execute(baseline_sql).fetchone()[0]


def test_backtest_requires_ratings_before_cutoff(spark, odd):
    with pytest.raises(ValueError, match="no valid rating"):
        training.backtest_recommendations(spark, odd, date(2000, 1, 1))


def test_incremental_pipeline_is_idempotent_on_retry_and_replay(
    spark, tastemill, tmp_path, monkeypatch
):
    def fail_export(*_):
        raise OSError("stopped by the test")

    def ingest_batch(day, *pairs):
        lines = (
            json.dumps({"reviewerID": user, "asin": product, "overall": 4})
            for user, product in pairs
        )
        (tmp_path / "delivery.jsonl").write_text("\n".join(lines))
        paths = {name: tmp_path / name for name in ("state", "table", "output")}
        tastemill(
            "deliver",
            input=tmp_path / "delivery.jsonl",
            date=f"2026-01-0{day}",
            max_iter=1,
            **paths,
        )
        df = IncrementalPipeline(
            spark, str(paths["state"]), str(paths["table"])
        ).served_with_raw_ids()
        return rows(
            df.selectExpr(
                "reviewer_id",
                "day(generated_at)",
                "size(recommendations)",
                "recommendations",
            )
        )

    ingest_batch(1, "ax", "by")
    # User d has rated only the new product z, so a second fold-in would incorrectly assign them a factor vector.
    second_batch = "ax", "bz", "cx", "dz"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("tastemill.jobs.delivery_run.write_export", fail_export)
        ingest_batch(2, *second_batch)
    serving_rows = ingest_batch(2, *second_batch)
    assert [row[:3] for row in serving_rows] == [
        ("a", 1, 1),
        ("b", 2, 1),
        ("c", 2, 2),
        ("d", 2, 0),
    ]
    assert ingest_batch(2, *second_batch) == ingest_batch(1, "ax", "by") == serving_rows
