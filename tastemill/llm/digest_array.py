"""A read-only map from strings to small codes, as sorted arrays of 64-bit xxhash digests in memory-mapped files.

Spark builds the files in parallel. Each executor fetches them once and its Python workers share the mapped pages, so
a lookup against a hundred million keys needs neither heap space nor a shuffle of the input rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.binary_files import list_files, write_records
from tastemill.sources.scratch import new_app_scratch_path, materialize, get_table_size

MISSING = -1
SHARD_KEYS = 500_000
MAX_BYTES = 32 << 30


class Shard:
    """One shard file, laid out as key count, sorted digests, key offsets, one code per key, and key bytes."""

    def __init__(self, content: np.ndarray):
        n_keys = int(content[:8].view("<u8")[0])
        _, digests, offsets, codes, keys = np.split(
            content, np.cumsum([8, 8 * n_keys, 8 * n_keys + 8, n_keys])
        )
        self.digests = digests.view("<u8")
        self.codes = codes.view(np.int8)
        self.keys = pa.Array.from_buffers(
            pa.large_binary(), n_keys, [None, pa.py_buffer(offsets), pa.py_buffer(keys)]
        )

    @staticmethod
    def serialise(keys: list[bytes], digests: np.ndarray, codes: np.ndarray) -> bytes:
        order = np.argsort(digests, kind="stable")
        keys = [keys[position] for position in order]
        int_arrays = (
            np.array([len(keys)]),
            digests[order],
            np.cumsum([0, *map(len, keys)]),
        )
        return b"".join(
            [
                *(array.astype("<u8").tobytes() for array in int_arrays),
                codes[order].astype(np.int8),
                *keys,
            ]
        )

    def lookup(self, keys: pa.LargeBinaryArray, digests: np.ndarray) -> np.ndarray:
        """Binary-search all digests at once and verify the stored keys, probing the next slot on a hash collision."""
        codes = np.full(len(keys), MISSING, np.int8)
        rows = np.arange(len(keys))
        slots = np.searchsorted(self.digests, digests)
        while len(rows):
            digest_matches = (slots < len(self.digests)) & (
                self.digests.take(slots, mode="clip") == digests[rows]
            )
            rows = rows[digest_matches]
            slots = slots[digest_matches]
            key_matches = np.asarray(
                pc.equal(self.keys.take(slots), keys.take(rows)), bool
            )
            codes[rows[key_matches]] = self.codes[slots[key_matches]]
            rows = rows[~key_matches]
            slots = slots[~key_matches] + 1
        return codes


@dataclass(frozen=True)
class DigestArray:
    """A handle to the shard files. A key's shard is its digest modulo ``n_shards``."""

    file_names: list[str]
    n_shards: int

    def open(self) -> "MappedDigestArray":
        """Memory-map the shard files in the current task."""
        shards = [
            Shard(np.asarray(np.memmap(SparkFiles.get(name), np.uint8, "r")))
            for name in self.file_names
        ]
        return MappedDigestArray(shards, self.n_shards)


class MappedDigestArray:
    def __init__(self, shards: list[Shard], n_shards: int):
        self._n_shards = n_shards
        self._shards = {
            int(self._shard_numbers(shard.digests[:1])[0]): shard for shard in shards
        }

    def lookup(self, keys: pa.Array) -> np.ndarray:
        """Return the code for each non-null key, or ``MISSING`` if it is not found."""
        keys = keys.cast(pa.large_binary())
        digests = _hash_keys(keys.to_pylist())
        codes = np.full(len(keys), MISSING, np.int8)
        for shard, rows in self._by_shard(digests):
            codes[rows] = shard.lookup(keys.take(rows), digests[rows])
        return codes

    def _by_shard(self, digests: np.ndarray) -> Iterator[tuple[Shard, np.ndarray]]:
        shard_ids = self._shard_numbers(digests)
        return (
            (shard, np.flatnonzero(shard_ids == shard_id))
            for shard_id, shard in self._shards.items()
        )

    def _shard_numbers(self, digests: np.ndarray) -> np.ndarray:
        return digests.view(np.int64) % self._n_shards


def build_digest_array(
    entries: DataFrame, shard_keys: int = SHARD_KEYS, max_bytes: int = MAX_BYTES
) -> DigestArray:
    """Build an index from ``key`` to ``code`` and distribute its files to the executors.

    Keys must be distinct, non-null strings, and codes must be from 0 to 127. Raises ``ValueError`` if the entries
    exceed ``max_bytes``, the disk budget per executor.
    """
    spark = entries.sparkSession
    entries = materialize(entries.selectExpr("binary(key) AS key", "code"))
    size = get_table_size(entries)
    if size.n_bytes > max_bytes:
        raise ValueError(
            f"The index would take {size.n_bytes} bytes on every executor; max_bytes is {max_bytes}"
        )
    n_shards = max(math.ceil(size.n_rows / shard_keys), 1)

    def serialise(shard: pa.Table) -> pa.Table:
        keys = shard["key"].to_pylist()
        return pa.table(
            {
                "content": [
                    Shard.serialise(keys, _hash_keys(keys), shard["code"].to_numpy())
                ]
            }
        )

    shards = entries.groupBy(F.pmod(F.xxhash64("key"), F.lit(n_shards))).applyInArrow(
        serialise, "content binary"
    )
    # Executors added later also fetch the files, so they must exist for the lifetime of the application.
    output_dir = new_app_scratch_path(spark, "digests")
    write_records(shards, "content", output_dir, terminator=b"\n", per_file=1)
    paths = [
        row.path for row in list_files(spark, output_dir).filter("length > 0").collect()
    ]
    for path in paths:
        spark.sparkContext.addFile(path)
    return DigestArray([path.rpartition("/")[2] for path in paths], n_shards)


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    """Hash keys with seed 42 to match Spark's ``xxhash64``, which is used to partition them into shards."""
    return np.fromiter(
        (xxhash.xxh64_intdigest(key, 42) for key in keys), np.uint64, len(keys)
    )
