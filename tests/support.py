"""Shared test helpers."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tastemill import limits
from tastemill.sources.tables import TABLES, table_path

# Low thresholds that force small tables through the large-scale code paths: salted joins, sharding and split histories.
TINY_LIMITS = {
    limits.BROADCAST_BYTES.key: "1",
    limits.HOT_KEY_ROWS.key: "20",
    limits.SHARD_VECTORS.key: "12",
    limits.TASK_ROWS.key: "60",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_isolated_session(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext whose settings do not affect other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield shuffle, output and result-size metrics for the jobs run in the block, populated when it exits."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics.update(
            shuffled_rows=stage.shuffleWriteRecords(),
            shuffled_bytes=stage.shuffleWriteBytes(),
        )
        metrics.update(
            written_rows=stage.outputRecords(), written_bytes=stage.outputBytes()
        )
        metrics.update(collected_bytes=stage.resultSize())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = table_path(data_dir, name)
        connection.read_parquet(
            f"{path}/*.parquet" if Path(path).is_dir() else path
        ).create_view(name)
    return connection


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples and lists, sorted deterministically."""
    return sorted((plain(row) for row in df.collect()), key=_sort_key)


def plain(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, tuple):
        return tuple(map(plain, value))
    return list(map(plain, value)) if isinstance(value, list) else value


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-7
) -> None:
    actual, expected = (
        sorted(map(plain, records), key=_sort_key) for records in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not _is_close(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(actual)} rows against {len(expected)}; first difference: {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 5))
    return 1, value
