"""Flat token files: little-endian ids with a separator id after each document, and no index.

Counting tokens per document requires locating the separators. Files of any size are split into blocks that are
searched in parallel, and a prefix scan over the blocks resolves documents that cross block boundaries.
"""

from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.kernels.batches import Batches, to_lists
from tastemill.llm.binary_files import list_files, write_records
from tastemill.sources.scratch import materialize
from tastemill.validation import require_positive

BLOCK_TOKENS = 8 << 20
_BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class TokenFormat:
    separator: int
    id_bytes: int = 2

    def __post_init__(self):
        if self.id_bytes not in (2, 4) or not 0 <= self.separator < 256**self.id_bytes:
            raise ValueError("id_bytes must be 2 or 4, and enough for the separator")


def write_token_files(
    docs: DataFrame, ids: Column | str, path: str, layout: TokenFormat
) -> None:
    """Write packed token ids to a new directory, one file per partition.

    The ids must not contain the separator. A null value is written as an empty document.
    """
    write_records(docs, ids, path, layout.separator.to_bytes(layout.id_bytes, "little"))


def count_tokens(
    spark: SparkSession,
    pattern: str,
    layout: TokenFormat,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Build an index of the token files matching ``pattern``, with one row per document.

    ``document`` is the zero-based index within ``file``, ``start`` is the offset of the first token, and
    ``n_tokens`` excludes the separator. Consecutive separators delimit an empty document. Tokens after a file's last
    separator form a document with ``terminated`` set to false; a trailing partial id is ignored. Empty files and
    directories produce no rows. Blocks are fetched with range reads, so the files must also be accessible to pyarrow.
    """
    require_positive("block_tokens", block_tokens)
    blocks = materialize(
        _find_separators(_plan_blocks(spark, pattern, layout, block_tokens), layout)
    )

    # The prefix scan reads one small summary row per block, not the separator arrays.
    preceding = (
        Window.partitionBy("file")
        .orderBy("first_token")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "file",
        "first_token",
        F.coalesce(F.sum("n_ends").over(preceding), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last_end").over(preceding), F.lit(-1)).alias("end_before"),
    )
    starts = F.transform(
        "ends", lambda _, i: F.coalesce(F.get("ends", i - 1), "end_before") + 1
    )
    extents = F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
    documents = blocks.join(block_offsets, ["file", "first_token"]).select(
        "file",
        "documents_before",
        "file_tokens",
        F.posexplode(extents).alias("place", "extent"),
    )
    return documents.selectExpr(
        "file",
        "documents_before + place AS document",
        "extent.start",
        "extent.end - extent.start AS n_tokens",
        "extent.end < file_tokens AS terminated",
    )


def _plan_blocks(
    spark: SparkSession, pattern: str, layout: TokenFormat, block_tokens: int
) -> DataFrame:
    files = list_files(spark, pattern).selectExpr(
        "path AS file", f"length DIV {layout.id_bytes} AS file_tokens"
    )
    block_starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    blocks = files.filter("file_tokens > 0").withColumn(
        "first_token", F.explode(block_starts)
    )
    blocks = blocks.withColumn(
        "n_tokens",
        F.least(F.lit(block_tokens), F.col("file_tokens") - F.col("first_token")),
    )
    return blocks.repartition(
        max(blocks.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism)
    )


def _find_separators(blocks: DataFrame, layout: TokenFormat) -> DataFrame:
    """Find the document end offsets in each block, relative to the start of the file."""

    def scan_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for row, block in enumerate(batch.to_pylist()):
                tokens = _read_tokens(
                    block["file"],
                    block["first_token"],
                    block["n_tokens"],
                    layout.id_bytes,
                )
                ends = np.flatnonzero(tokens == layout.separator) + block["first_token"]
                if (
                    block["first_token"] + len(tokens) == block["file_tokens"]
                    and tokens[-1] != layout.separator
                ):
                    ends = np.append(ends, block["file_tokens"])
                block_cols = {
                    name: batch[name][row : row + 1]
                    for name in ("file", "file_tokens", "first_token")
                }
                end_cols = {
                    "n_ends": [len(ends)],
                    "last_end": [ends.max(initial=-1)],
                    "ends": to_lists(ends, [len(ends)]),
                }
                yield pa.record_batch(block_cols | end_cols)

    schema = "file string, file_tokens bigint, first_token bigint, n_ends bigint, last_end bigint, ends array<bigint>"
    return blocks.mapInArrow(scan_blocks, schema)


def _read_tokens(file: str, start: int, count: int, id_bytes: int) -> np.ndarray:
    # Hadoop leaves paths unescaped and uses the s3a scheme where pyarrow expects s3.
    scheme, _, location = file.partition(":")
    filesystem, path = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
    with filesystem.open_input_file(path) as stream:
        return np.frombuffer(
            stream.read_at(count * id_bytes, start * id_bytes), f"<u{id_bytes}", count
        )
