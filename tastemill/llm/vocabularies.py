"""Locate and broadcast vocabulary files for public tokenizers."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_BYTES = 64 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local file's bytes so that executors do not need their own copy of the file."""
    if (size := os.path.getsize(path)) > MAX_BYTES:
        raise ValueError(f"{path} has {size} bytes, too many for a vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_bytes())
