"""Tests for readers, writers and stored tables. All malformed input files are synthetic."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastemill.operators.documents import parse_export
from tastemill.operators.frames import literal_rows
from tastemill.schemas import DOCUMENT_SCHEMA, FACTORS_SCHEMA
from tastemill.sources import filesystem, json_array, scratch
from tastemill.sources.csv_export import read_csv, write_ratings_csv
from tastemill.sources.json_export import read_export, read_json_array, write_export
from tastemill.sources.lines import read_lines
from tastemill.sources.stored_table import AppendTable, ConcurrentWriteError, KeyedTable
from tastemill.sources.tables import read_saved_model
from tests.support import (
    assert_same_rows,
    plain,
    get_executed_plan,
    rows,
    create_isolated_session,
)

DOCUMENTS = [
    {
        "user_id": user,
        "recommendations": [
            {"product_id": 2**40 - n, "score": 4.1234 - n} for n in range(user % 4)
        ],
    }
    for user in range(-3, 40)
]
SPARK_ERRORS = Py4JJavaError, PySparkException


@pytest.fixture(scope="module")
def small_splits(spark):
    return create_isolated_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        },
    )


def inject_failure(df):
    return df.filter(F.raise_error("stopped by the test").isNull())


def test_read_lines_numbers_sequentially_across_splits_and_files(
    small_splits, tmp_path
):
    files = {
        "a.txt": [f"a{n}" for n in range(30)],
        "b.txt": ["", *(f"b{n} é" for n in range(700))],
        "c.txt": ["c"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8-sig")
    numbered_lines = rows(read_lines(small_splits, tmp_path.as_uri()))
    actual = [
        (line_number, Path(name).name, line)
        for line_number, name, line in numbered_lines
    ]
    assert actual == [
        (n, *line)
        for n, line in enumerate(
            ((name, line) for name in files for line in files[name]), 1
        )
    ]


@pytest.mark.parametrize("read", [read_lines, read_csv, read_export, read_json_array])
def test_readers_raise_on_missing_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, str(tmp_path / "absent"))


def test_csv_export_overwrites_existing_output_and_preserves_precision(spark, tmp_path):
    schema = "user_id bigint, product_id bigint, rating float"
    path = str(tmp_path / "ratings.csv")
    ratings_df = literal_rows(
        spark, [(2**63 - 1, -1, 1 / 3), (0, 0, 5.0), (0, 0, 5.0), (1, 1, 1e-30)], schema
    )
    write_ratings_csv(literal_rows(spark, [(9, 9, 9.0)], schema), path)
    write_ratings_csv(ratings_df, path)
    assert rows(read_csv(spark, path, schema)) == rows(ratings_df)


def test_export_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_export(
            literal_rows(spark, plain(DOCUMENTS), DOCUMENT_SCHEMA), str(tmp_path)
        )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_json_array_export_writes_single_file_for_any_partition_count(
    request, session, tmp_path
):
    session = request.getfixturevalue(session)
    path = tmp_path / "out" / "recommendations.json"
    for documents in (DOCUMENTS, DOCUMENTS[:1], []):
        assert write_export(
            literal_rows(session, plain(documents[::-1]), DOCUMENT_SCHEMA),
            path.as_uri(),
        ) == len(documents)
        assert json.loads(path.read_text(encoding="utf-8")) == documents
        assert rows(read_json_array(session, str(path))) == plain(documents)
    assert list(path.parent.iterdir()) == [path]
    assert rows(read_export(session, str(path))) == []


def test_json_lines_export_writes_sorted_part_files_with_generated_at(
    cramped, tmp_path
):
    documents_df = literal_rows(
        cramped, plain(DOCUMENTS[::-1]), DOCUMENT_SCHEMA
    ).selectExpr("*", "DATE '2026-01-02' generated_at")
    write_export(documents_df, str(tmp_path), "lines")
    part_files = sorted(tmp_path.glob("part-*"))
    assert len(part_files) > 1
    actual = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert actual == [
        document | {"generated_at": "2026-01-02"} for document in DOCUMENTS
    ]


def test_single_line_json_array_is_read_in_parallel_as_small_fragments(
    small_splits, tmp_path, monkeypatch
):
    captured_dfs = []
    original_with_depth = json_array._with_depth
    monkeypatch.setattr(
        json_array,
        "_with_depth",
        lambda fragments: captured_dfs.append(fragments)
        or original_with_depth(fragments),
    )
    (tmp_path / "export.json").write_text(json.dumps(DOCUMENTS))
    assert [
        json.loads(line)
        for _, line in rows(read_export(small_splits, str(tmp_path / "export.json")))
    ] == DOCUMENTS
    assert max(len(row.line) for row in captured_dfs[0].collect()) < 100
    assert len(captured_dfs[0].inputFiles()) > 4


@pytest.mark.parametrize(
    ("lines", "loaded"),
    [
        ([[], DOCUMENTS[4], DOCUMENTS[5]], [1, 2]),
        ([[DOCUMENTS[12]], DOCUMENTS[4], [DOCUMENTS[11]]], [1]),
    ],
)
def test_json_lines_with_leading_bracket_are_not_parsed_as_array(
    spark, tmp_path, lines, loaded
):
    (tmp_path / "export.json").write_text("\n".join(map(json.dumps, lines)))
    parsed = (
        parse_export(read_export(spark, str(tmp_path / "export.json")))
        .orderBy("line_id")
        .collect()
    )
    assert [row.user_id for row in parsed if not row.reason] == loaded
    assert [row.reason for row in parsed if row.reason] == ["malformed"] * (
        3 - len(loaded)
    )
    with pytest.raises(ValueError, match="JSON array"):
        read_export(spark, str(tmp_path / "export.json"), "array")


@pytest.mark.parametrize(
    "layout",
    [
        lambda items: json.dumps(items, indent=2),
        lambda items: json.dumps(items),
        lambda items: "[\n" + ",\n".join(map(json.dumps, items)) + "\n]\n",
        lambda items: "[ " + "\n, ".join(map(json.dumps, items)) + " ]",
        lambda items: "\n\n".join(map(json.dumps, items)),
    ],
    ids=["indented", "one line", "line per item", "leading commas", "json lines"],
)
def test_read_export_handles_any_json_layout(small_splits, tmp_path, layout):
    items = [
        {"note": 'a "]}" \\', **DOCUMENTS[0]},
        {"user_id": "7"},
        None,
        [DOCUMENTS[1]],
        *DOCUMENTS[1:],
    ]
    (tmp_path / "export.json").write_text(layout(items))
    parsed = (
        parse_export(read_export(small_splits, str(tmp_path / "export.json")))
        .orderBy("line_id")
        .collect()
    )
    assert [row.reason for row in parsed if row.reason] == [
        "bad_user_id",
        "malformed",
        "malformed",
    ]
    assert [
        plain((row.user_id, row.recommendations)) for row in parsed if not row.reason
    ] == plain(DOCUMENTS)


@pytest.mark.parametrize(
    "text",
    [
        '[{"user_id": 1, "recommendations": []},\n{"user_id": 2',
        '[{"user_id": 1, "recommendations": []},\n{"user_id": 2, "recommendations": []',
        '[{"user_id": 1 "recommendations": []}]',
        '[{"user_id": 1, "recommendations": []}\n{"user_id": 2, "recommendations": []}]',
        '[{"user_id": 1, "recommendations": []}',
        '[{"user_id": 1, "recommendations": []}] junk',
    ],
)
def test_read_export_raises_on_malformed_json_array(spark, tmp_path, text):
    (tmp_path / "export.json").write_text(text)
    with pytest.raises(ValueError, match="JSON array"):
        read_export(spark, str(tmp_path / "export.json"))


def test_upserts_replace_all_rows_for_matching_keys_and_survive_compaction(
    cramped, tmp_path
):
    schema = "key int, value string"
    table = KeyedTable(
        cramped,
        str(tmp_path),
        schema,
        ["key"],
        ["key", "value"],
        repeated_keys=True,
        merge_every=2,
    )
    table.replace(
        literal_rows(
            cramped,
            [(None, "a"), (2, "a"), (2, "b"), *((1, f"v{n}") for n in range(99))],
            schema,
        )
    )
    for tag, updates in {
        "x": [(1, "x"), (3, "x")],
        "y": [(3, "y")],
        "z": [(1, "z"), (4, "z")],
    }.items():
        table.upsert(literal_rows(cramped, updates, schema), tag)
    unchanged_rows = [(None, "a"), (2, "a"), (2, "b")]
    assert_same_rows(
        rows(table.read()), [*unchanged_rows, (1, "z"), (3, "y"), (4, "z")]
    )
    assert_same_rows(
        rows(table.read(before="z")), [*unchanged_rows, (1, "x"), (3, "y")]
    )
    assert rows(table.read(matching=cramped.sql("SELECT 1 AS key"))) == [(1, "z")]
    assert "EqualTo(key,4)" in get_executed_plan(table.read(matching=F.col("key") == 4))
    assert len(table.superseded()) == 2


def test_duplicate_tag_and_failed_write_leave_table_unchanged(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert not table.exists()
    table.append(spark.range(2), "first")
    assert rows(table.append(spark.range(9), "first")) == [(0,), (1,)]
    with pytest.raises(SPARK_ERRORS):
        table.replace(inject_failure(spark.range(9)))
    table.append(spark.range(2, 3))
    assert rows(table.read()) == [(0,), (1,), (2,)]


def test_directory_count_and_filesystem_calls_stay_bounded_across_writes(
    spark, tmp_path, monkeypatch
):
    calls = []
    original_resolve = filesystem.resolve
    calls_per_batch = []
    monkeypatch.setattr(
        filesystem,
        "resolve",
        lambda *args: calls.append(args) or original_resolve(*args),
    )
    table = AppendTable(spark, str(tmp_path), "id bigint", merge_every=3)
    for batch_id in range(30):
        calls.clear()
        table.read(before=f"batch{batch_id}")
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), f"batch{batch_id}")
        calls_per_batch.append(len(calls))
    assert calls_per_batch[-1] == calls_per_batch[1]
    assert len(list(tmp_path.iterdir())) < 12
    assert rows(AppendTable(spark, str(tmp_path), "id bigint").read()) == [
        (batch_id,) for batch_id in range(30)
    ]


def test_directories_from_previous_run_are_not_deleted(spark, tmp_path):
    AppendTable(spark, str(tmp_path), "id bigint").append(spark.range(1))
    (previous_run_dir,) = tmp_path.iterdir()
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for _ in range(4):
        table.replace(spark.range(2))
    assert previous_run_dir.exists()
    assert len(table.superseded()) == 2


def test_conflicting_concurrent_write_is_rejected(spark, tmp_path):
    writer_a, writer_b = (
        KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
        for _ in range(2)
    )
    writer_a.upsert(spark.sql("SELECT 1 AS key, 0 AS value"))
    stale_df = writer_a.read()
    writer_b.upsert(writer_b.read().selectExpr("key", "value + 10 AS value"))
    with pytest.raises(ConcurrentWriteError):
        writer_a.upsert(stale_df.selectExpr("key", "value + 1 AS value"), "batch")
    writer_a.upsert(
        writer_a.read(before="batch").selectExpr("key", "value + 1 AS value"), "batch"
    )
    assert rows(writer_b.read()) == [(1, 11)]


def test_scratch_tables_use_configured_directory_and_can_be_dropped(spark):
    scratch_df = scratch.materialize(literal_rows(spark, [(1, [1.0])], FACTORS_SCHEMA))
    (file,) = (
        Path(name.removeprefix("file:")).resolve() for name in scratch_df.inputFiles()
    )
    assert file.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR))
    scratch.drop_scratch_tables(scratch_df)
    assert not file.exists()


def test_drop_scratch_tables_rejects_non_scratch_table(spark, odd):
    with pytest.raises(KeyError):
        scratch.drop_scratch_tables(read_saved_model(spark, odd).users)


def test_scratch_dir_does_not_fall_back_to_local_path_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_app_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
