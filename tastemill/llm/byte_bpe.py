"""Byte-level BPE with tiktoken and a local rank file.

Token ids are packed little-endian into one binary value per text, which is also the format that trainers read.
"""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.vocabularies import broadcast_vocabulary
from tastemill.validation import require_positive

# The split pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 32_768

# The split pattern never matches or looks ahead across these boundaries: the start of whitespace, and a letter or
# digit followed by punctuation.
_SAFE_BOUNDARY = r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[!-/:-@、。，])"


class Codec:
    """Encodes and decodes single texts, without special tokens."""

    def __init__(self, rank_file: bytes, chunk_chars: int = CHUNK_CHARS):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = self._encoding_with(SPLIT_PATTERN)
        self._unsplit: tiktoken.Encoding | None = None
        self._chunk_chars = chunk_chars

    def encode(self, text: str) -> np.ndarray:
        """Encode text in chunks, producing the same token ids as tiktoken does for the whole text."""
        return np.concatenate(
            [
                self._encode_chunk(chunk)
                for chunk in split_safely(text, self._chunk_chars)
            ]
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes. The result may be invalid UTF-8, since a token can hold a partial character."""
        step = self._chunk_chars
        return b"".join(
            self._encoding.decode_bytes(ids[i : i + step].tolist())
            for i in range(0, len(ids), step)
        )

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._encoding.encode_to_numpy(chunk, disallowed_special=())
        # A long run without a safe boundary can overflow the stack in tiktoken's regex engine.
        self._unsplit = self._unsplit or self._encoding_with(r"(?s).+")
        pieces = (match[0] for match in regex.finditer(SPLIT_PATTERN, chunk))
        return np.fromiter(
            (
                token
                for piece in pieces
                for token in self._unsplit.encode_ordinary(piece)
            ),
            np.uint32,
        )

    def _encoding_with(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def split_safely(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text into independently encodable chunks, at the first safe boundary after every ``chunk_chars``."""
    start = 0
    while len(text) - start > chunk_chars and (
        boundary := regex.search(_SAFE_BOUNDARY, text, pos=start + chunk_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class BytePairEncoding:
    """Column encoder and decoder for one rank file. Ids use ``id_bytes`` bytes: 4, or 2 if the vocabulary fits.

    Both run row by row without a shuffle, so duplicate rows, extra columns and empty input need no special handling.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str,
        id_bytes: int = 4,
        chunk_chars: int = CHUNK_CHARS,
    ):
        require_positive("chunk_chars", chunk_chars)
        self._ranks = broadcast_vocabulary(spark, rank_file)
        self._chunk_chars = chunk_chars
        self.id_bytes, self.n_ids = (
            id_bytes,
            max(map(int, self._ranks.value.split()[1::2])) + 1,
        )
        if id_bytes not in (2, 4) or self.n_ids > 256**id_bytes:
            raise ValueError(
                f"id_bytes must be 2 or 4, and enough for {self.n_ids} ids"
            )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length to packed token ids. Null is treated as empty; invalid UTF-8 becomes U+FFFD."""
        ranks = self._ranks
        chunk_chars = self._chunk_chars
        id_dtype = f"<u{self.id_bytes}"

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(ranks.value, chunk_chars)
            for values in batches:
                texts = (value.as_py().decode(errors="replace") for value in values)
                yield pa.array(
                    (codec.encode(text).astype(id_dtype).tobytes() for text in texts),
                    pa.binary(),
                )

        return encode(F.coalesce(text, F.lit("")).cast("binary"))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to raw bytes. Null is treated as empty; out-of-vocabulary ids raise an error."""
        ranks = self._ranks
        id_dtype = f"<u{self.id_bytes}"

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(ranks.value)
            for values in batches:
                yield pa.array(
                    (
                        codec.decode(np.frombuffer(value.as_py(), id_dtype))
                        for value in values
                    ),
                    pa.binary(),
                )

        return decode(F.coalesce(ids, F.lit(b"")))

    def count(self, ids: Column | str) -> Column:
        return (F.octet_length(ids) / self.id_bytes).cast("bigint")
