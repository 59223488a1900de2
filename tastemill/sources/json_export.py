"""Read and write recommendation documents as JSON. The caller chooses the layout, regardless of export size.

``array`` is a single file that any JSON reader can open. ``lines`` is a directory of JSON Lines files, intended for
exports too large to be worth merging into one file.
"""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.columns import has_text
from tastemill.operators.documents import PUBLIC_COLUMNS
from tastemill.schemas import DOCUMENT_SCHEMA
from tastemill.sources import filesystem, json_array
from tastemill.sources.lines import is_parquet, read_lines
from tastemill.sources.scratch import (
    materialize,
    new_scoped_scratch_path,
    scratch_scope,
    get_table_size,
)

log = logging.getLogger(__name__)

LAYOUTS = ("array", "lines")


def write_export(documents: DataFrame, path: str, layout: str = "array") -> int:
    """Write one document per user as UTF-8, in ``user_id`` order, and return the document count.

    ``generated_at`` is included if present. Documents are sorted and serialized in parallel, one per line.
    """
    require_layout(layout)
    spark = documents.sparkSession
    optional_columns = {"generated_at"} & set(documents.columns)
    if layout == "array" and filesystem.is_directory(spark, path):
        raise FileExistsError(
            f"Refusing to replace the folder {path} with a JSON array file"
        )
    with scratch_scope(spark):
        json_df = materialize(
            documents.select(
                "user_id",
                F.to_json(F.struct(*PUBLIC_COLUMNS, *optional_columns)).alias("text"),
            )
        )
        n_users = get_table_size(json_df).n_rows
        if layout == "lines":
            filesystem.get_overwrite_writer(
                json_df.orderBy("user_id").select("text"), path
            ).text(path, compression="none")
        elif n_users:
            _write_array(json_df, path)
        else:
            filesystem.write_text(spark, path, "[]\n")
    log.info("Exported %d users to %s", n_users, path)
    return n_users


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Read an array written by ``write_export`` in parallel, failing on documents that do not match the schema."""
    filesystem.require_input(spark, path)
    item = F.regexp_replace("value", r"^\[|[,\]]\z", "").alias("item")
    items = spark.read.text(path).select(item).filter(has_text("item"))
    return items.select(
        F.from_json("item", DOCUMENT_SCHEMA, {"mode": "FAILFAST"}).alias("document")
    ).select("document.*")


def read_export(spark: SparkSession, path: str, layout: str | None = None) -> DataFrame:
    """Return the ``line_id`` and raw text of each document in an untrusted export.

    If ``layout`` is omitted, input starting with ``[`` is treated as an array, unless its first line is a complete
    JSON value followed by more lines. A truncated or malformed array raises an error, because a partial load would
    drop users.
    """
    filesystem.require_input(spark, path)
    if layout is None:
        layout = (
            "lines"
            if is_parquet(spark, path)
            else _detect_layout(json_array.read_head(spark, path))
        )
    require_layout(layout)
    if layout == "array":
        return json_array.read_items(spark, path)
    return read_lines(spark, path).select("line_id", "line")


def require_layout(layout: str) -> None:
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {', '.join(LAYOUTS)}, not {layout!r}")


def _write_array(json_df: DataFrame, path: str) -> None:
    spark, (first_id, last_id) = (
        json_df.sparkSession,
        json_df.agg(F.min("user_id"), F.max("user_id")).first(),
    )
    prefix = F.when(F.col("user_id") == first_id, "[").otherwise("")
    suffix = F.when(F.col("user_id") == last_id, "]").otherwise(",")
    staging_dir = new_scoped_scratch_path(spark, "export")
    json_df.orderBy("user_id").select(F.concat(prefix, "text", suffix)).write.text(
        staging_dir, compression="none"
    )
    part_files = [
        name
        for name in filesystem.list_directory(spark, staging_dir)
        if name.startswith("part-")
    ]
    # Part numbers can exceed their zero-padded width, so longer names must sort last.
    filesystem.concatenate(
        spark, [f"{staging_dir}/{name}" for name in sorted(part_files, key=len)], path
    )


def _detect_layout(head: str) -> str:
    first_line, _, rest = head.lstrip().partition("\n")
    if not first_line.startswith("["):
        return "lines"
    try:
        json.loads(first_line)
    except json.JSONDecodeError:
        return "array"
    return "lines" if rest.strip() else "array"
