"""Sources, triggers and sinks shared by the streaming jobs."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tastemill.sources import filesystem
from tastemill.sources.scratch import materialize, scratch_scope
from tastemill.sources.stored_table import AppendTable, KeyedTable

# Late rows are never dropped, so state never expires and must be stored on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger settings for a streaming job.

    With an ``interval`` such as '1 minute', the job runs until it is stopped. Without one, it processes all available
    input and then returns. ``files_per_batch`` limits the batch size when catching up on a backlog.
    """

    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None

    def step(self, name: str) -> "StreamOptions":
        """Return options with a separate checkpoint subdirectory for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, options: StreamOptions
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    return (
        _build_file_reader(spark, path, options)
        .schema(schema)
        .parquet(_to_glob_pattern(spark, path))
    )


def read_text_stream(
    spark: SparkSession, path: str, options: StreamOptions
) -> DataFrame:
    """Read a directory of text files as a stream with ``file_name`` and ``line`` columns."""
    lines = _build_file_reader(spark, path, options).text(_to_glob_pattern(spark, path))
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column with the micro-batch timestamp, which is stable across replays."""
    return df.withColumn("batch_time", F.current_timestamp())


def is_new_group() -> Column:
    """Return an ``is_new`` aggregate that flags groups first seen in this batch. Requires ``with_batch_time``."""
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to the same task, whereas an aggregation combines them before
    the shuffle.
    """
    return (
        with_batch_time(df)
        .groupBy(df.columns)
        .agg(is_new_group())
        .filter("is_new")
        .drop("is_new")
    )


def start(
    writer: DataStreamWriter, spark: SparkSession, options: StreamOptions
) -> StreamingQuery:
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with _start_lock, _use_state_defaults(spark):
        query = (
            writer.option("checkpointLocation", options.checkpoint)
            .trigger(**trigger)
            .start()
        )
    if not options.interval:
        query.awaitTermination()
    return query


def write_batches(
    df: DataFrame, table: AppendTable, options: StreamOptions
) -> StreamingQuery:
    """Write each batch's new or changed rows to a stored table, exactly once."""
    write = table.upsert if isinstance(table, KeyedTable) else table.append

    def handle_batch(batch_df: DataFrame, tag: str) -> None:
        if table.has(tag):
            # The rows are already written, but the batch must still run to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_df, tag)

    return _for_each_batch(df, handle_batch, options)


def process_batches(
    df: DataFrame, handler: BatchHandler, options: StreamOptions
) -> StreamingQuery:
    """Call ``handler(batch_df, tag)`` for each batch, materialized so that it can be read repeatedly.

    After a restart, the last batch may be replayed with the same tag. For exactly-once semantics, the handler must
    write to stored tables with that tag and read them with ``before=tag``.
    """
    spark = df.sparkSession

    def handle_batch(batch_df: DataFrame, tag: str) -> None:
        with scratch_scope(spark):
            # Read back in the caller's session, because AQE is disabled in a stateful stream's session.
            handler(materialize(batch_df, reader=spark), tag)

    return _for_each_batch(df, handle_batch, options)


def _for_each_batch(
    df: DataFrame, handler: BatchHandler, options: StreamOptions
) -> StreamingQuery:
    spark = df.sparkSession
    # Batch IDs restart with each new checkpoint, so tags include a per-checkpoint writer ID.
    writer_id = filesystem.read_or_init_text(
        spark, f"{options.checkpoint}/writer_id", uuid.uuid4().hex[:12]
    )
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"{writer_id}-{batch_id}")
    )
    return start(writer, spark, options)


def _build_file_reader(
    spark: SparkSession, path: str, options: StreamOptions
) -> DataStreamReader:
    filesystem.require_input(spark, path)
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", options.files_per_batch)
        if options.files_per_batch
        else reader
    )


def _to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since the streaming file source accepts only directories and globs."""
    parent_dir, separator, file_name = path.rpartition("/")
    return (
        path
        if filesystem.is_directory(spark, path)
        else f"{parent_dir}{separator}{{{file_name}}}"
    )


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies when it starts."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
