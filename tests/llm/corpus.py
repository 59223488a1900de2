"""Helpers for building and reading small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.frames import literal_rows
from tests.support import get_executed_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÉTÉ 🌡 e\u0301te\u0301 ΟΔΟΣ",
    "a\x0bb\x0cc\u00a0d\u2028e\x1cf",
    "\x00 \n\n",
]


def generate_random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_random_text(rng, 1)
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts, ids=None) -> DataFrame:
    return literal_rows(
        spark, list(zip(ids or range(len(texts)), texts)), "doc_id bigint, text string"
    )


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns(
        {name: F.lit("decoy") for name in [*column_names.split(), "odd.name"]}
    )


def read_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def assert_native_plan(df: DataFrame) -> None:
    assert not any(
        node in get_executed_plan(df)
        for node in ("Python", "Pandas", "InArrow", "ExistingRDD", "Cartesian")
    )


def connect_corpus_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection
