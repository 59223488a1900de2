"""Intermediate tables on shared storage.

Tables are stored in a per-run directory under ``spark.checkpoint.dir``, so they survive executor loss. Only
directories whose names were generated by this module, in this process, are ever deleted.
"""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.columns import row_bytes, total
from tastemill.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"


@dataclass(frozen=True)
class TableSize:
    n_rows: int
    n_bytes: int


_lock = threading.Lock()
_app_scratch_dirs: dict[str, str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_table_sizes: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return the application's scratch directory, which is created on first use and deleted at process exit."""
    with _lock:
        app_id = spark.sparkContext.applicationId
        if app_id not in _app_scratch_dirs:
            scratch_dir = (
                f"{_get_scratch_root(spark).rstrip('/')}/tastemill-{uuid.uuid4().hex}"
            )
            fs, hadoop_path = filesystem.resolve(spark, scratch_dir)
            fs.mkdirs(hadoop_path)
            atexit.register(filesystem.remove_own, fs, hadoop_path)
            _app_scratch_dirs[app_id] = scratch_dir
        return _app_scratch_dirs[app_id]


def new_app_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is retained until the application ends."""
    return f"{get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:16]}"


def new_scoped_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is deleted when the current ``scratch_scope``, if any, exits."""
    path = new_app_scratch_path(spark, prefix)
    if (scoped_paths := _scope.get()) is not None:
        scoped_paths.append(path)
    return path


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a scan of it, truncating the lineage.

    A Parquet table is used instead of ``checkpoint()`` because it is smaller and supports column pruning on later
    reads. ``reader`` is the session of the returned DataFrame and defaults to that of ``df``.
    """
    return (
        df
        if df in _table_paths
        else _write_scratch_table(
            df, new_scoped_scratch_path(df.sparkSession, "table"), reader
        )
    )


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate scratch tables."""
    path = new_scoped_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_scratch_table(compute(), path)


def get_table_size(df: DataFrame) -> TableSize:
    """Return the row count and total size of the values in bytes. Scratch tables reuse their write-time metrics."""
    return _table_sizes.get(df) or TableSize(*df.agg(*_size_aggregates(df)).first())


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete the files of scratch tables. The tables must not be read afterwards."""
    for table in tables:
        filesystem.remove_own(
            *filesystem.resolve(table.sparkSession, _table_paths.pop(table))
        )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scoped scratch paths on exit. Streaming jobs need this after every micro-batch."""
    scoped_paths: list[str] = []
    token = _scope.set(scoped_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scoped_paths:
            filesystem.remove_own(*filesystem.resolve(spark, path))


def _write_scratch_table(
    df: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    observation = Observation()
    writer = df.observe(observation, *_size_aggregates(df)).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path
    )
    table = (reader or df.sparkSession).read.schema(df.schema).parquet(path)
    _table_paths[table], _table_sizes[table] = path, TableSize(**observation.get)
    return table


def _size_aggregates(df: DataFrame) -> tuple[Column, Column]:
    return F.count("*").alias("n_rows"), total(row_bytes(df.schema)).alias("n_bytes")


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"
