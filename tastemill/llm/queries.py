"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import credentials, pii_labelers
from tastemill.llm.byte_bpe import BytePairEncoding
from tastemill.llm.chosen_path import ForestSettings
from tastemill.llm.near_duplicates import group_near_duplicates
from tastemill.llm.nearest_neighbours import build_index, search_index
from tastemill.llm.packing import tokenize_and_split, pack_pieces
from tastemill.llm.pii import find_personal_data
from tastemill.llm.quality import evaluate_documents
from tastemill.llm.spans import count_spans_of_kind, format_spans
from tastemill.llm.url_filter import index_rules, classify_urls
from tastemill.llm.vocabularies import vocabulary_path
from tastemill.operators.frames import literal_rows
from tastemill.sources.tables import table_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Each rule is (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, along with all detected ``spans``."""
    annotated = find_personal_data(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return annotated.select(
        "doc_id", *_span_report(F.col("pii_spans"), pii_labelers.BASE_KINDS)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), ForestSettings(threshold=0.85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. Pages with no matching rule are allowed."""
    rules = index_rules(
        literal_rows(spark, URL_RULES, "host string, path string, verdict string")
    )
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every twentieth id, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, failed rules, host failure rate and ``kept`` flag."""
    results = evaluate_documents(read_corpus_table(spark, data_dir, "documents"))
    return results.withColumn("failed_rules", F.array_join("failed_rules", ",")).drop(
        "content_hash"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    bpe = BytePairEncoding(spark, vocabulary_path(BYTE_RANKS))
    encoded = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", bpe.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        bpe.count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document piece a position in a 4,096-token sequence, replacing its token ids with a checksum."""
    pieces = tokenize_and_split(docs, vocabulary_path(WORD_TOKENIZER), END_OF_DOCUMENT)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base secrets, and all ``spans``, including linked weak matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    kind_order = F.array_position(
        F.lit([kind.name for kind in credentials.PART_KINDS]), F.col("kind")
    )
    sorted_spans = F.sort_array(
        F.collect_set(
            F.struct("start", kind_order.alias("order"), "end", "kind", "base")
        )
    )
    secrets = (
        credentials.find_secrets(docs)
        .groupBy(F.col("doc_id").alias("owner"))
        .agg(sorted_spans.alias("found"))
    )
    annotated = docs.select("doc_id").join(
        secrets, F.col("doc_id").eqNullSafe(F.col("owner")), "left"
    )
    return annotated.select(
        "doc_id", *_span_report(F.coalesce("found", F.array()), credentials.BASE_KINDS)
    )


def _span_report(spans: Column, base_kinds: list[str]) -> list[Column]:
    base_spans = F.filter(spans, lambda span: span.base)
    counts = [
        count_spans_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in base_kinds
    ]
    return [
        *counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
