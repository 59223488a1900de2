"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels.batches import Batches
from tastemill.llm import bins
from tastemill.llm.batches import slice_by_bytes
from tastemill.llm.expressions import text_or_empty
from tastemill.llm.vocabularies import broadcast_vocabulary
from tastemill.llm.word_tokenizer import WordTokenizer
from tastemill.operators.ordering import number_rows
from tastemill.sources.scratch import materialize, get_table_size
from tastemill.validation import require_positive

CAPACITY = 4096
BATCH_PIECES = 100_000

_ID_BYTES = 4
_TEXT_BYTES_PER_BATCH = 4 << 20


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split into pieces of ``capacity`` tokens plus any remainder.

    Each piece has a ``doc_id``, a zero-based ``piece`` index, a ``start`` and ``length`` in tokens, and token ``ids``
    encoded as little-endian uint32. Null or empty text produces one piece containing only ``end_id``. Duplicate rows
    and rows with a null id are also processed. Other columns are ignored, and empty input produces empty output.
    """
    require_positive("capacity", capacity)
    vocab = broadcast_vocabulary(docs.sparkSession, tokenizer_file)
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def tokenize_partition(batches: Batches) -> Batches:
        tokenizer = WordTokenizer(vocab.value)
        for batch in slice_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            ids = pc.binary_join_element_wise(
                tokenizer.encode(batch["text"]), end_bytes, b""
            )
            n_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // _ID_BYTES
            rows = np.repeat(np.arange(len(batch)), -(-n_tokens // capacity))
            piece_indices = np.arange(len(rows)) - np.searchsorted(rows, rows)
            lengths = np.minimum(n_tokens[rows] - piece_indices * capacity, capacity)
            # Pieces reuse the token buffer without copying; only the offsets are new.
            offsets = pa.py_buffer(
                np.append(0, np.cumsum(lengths) * _ID_BYTES).astype(np.int32)
            )
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(rows), [None, offsets, ids.buffers()[2]]
                ),
            }
            yield pa.record_batch(columns)
        # The worker is reused across tasks, so Arrow would otherwise hold its peak memory through later stages.
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, batch_pieces: int = BATCH_PIECES
) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Pieces longer than a third of the capacity are paired, and the rest use best-fit bin packing. Pieces are sorted by
    length and distributed round-robin into batches of ``batch_pieces``, so each batch has the corpus-wide length
    distribution regardless of input layout. Packing batches independently wastes about one sequence per batch.
    Batches carry only lengths and row keys, not token data.

    Ties are broken by id, so the result is independent of partitioning. Duplicate rows are packed separately. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and other columns are preserved. Empty input produces empty
    output; an out-of-range length raises an error.
    """
    require_positive("batch_pieces", batch_pieces)
    # Materialize so that row ids are stable across task retries.
    keyed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    n_batches = max(math.ceil(get_table_size(keyed).n_rows / batch_pieces), 1)

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("rank")
        lengths = batch["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"Every length must lie between 1 and {capacity}")
        bin_ids, offsets = map(np.array, bins.pack(lengths.tolist(), capacity))
        sequence_ids = bin_ids * n_batches + batch["batch"].to_numpy()
        return pa.table(
            {"_row": batch["_row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    sort_cols = ["length", "doc_id", "piece", "_row"]
    ranked = number_rows(keyed.select(sort_cols), sort_cols, "rank").selectExpr(
        "_row", "length", "rank", f"int(rank % {n_batches}) AS batch"
    )
    batches = ranked.repartitionById(n_batches, "batch").groupBy("batch")
    assignments = materialize(
        batches.applyInArrow(
            pack_batch, "_row bigint, sequence_id bigint, offset bigint"
        )
    )
    return keyed.join(assignments, "_row").drop("_row")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed ``ids`` into one row per sequence, with ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .select(
            "sequence_id",
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )
