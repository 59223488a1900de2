"""Near-duplicate detection: MinHash sketches, a chosen-path search for candidates, and exact verification."""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.kernels.batches import Batches
from tastemill.llm.chosen_path import ForestSettings, find_neighbourhoods
from tastemill.llm.components import label_components
from tastemill.llm.exact_links import ExactLinker
from tastemill.llm.shingles import minhash_sketch, shingle_set
from tastemill.operators.joins import broadcast_if_small, lookup_join
from tastemill.sources.scratch import materialize, materialize_and_clean_up
from tastemill.validation import require_positive

SHINGLE_WORDS = 5


def group_near_duplicates(
    docs: DataFrame,
    forest: ForestSettings = ForestSettings(),
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is at least
    ``forest.threshold``. ``component_id`` is the smallest id in the connected component, and the document with that id
    is ``kept``. Every link is verified on the full sets of 64-bit shingle hashes; see ``ForestSettings`` for the false
    negative rate. Identical sets are deduplicated before the search, so a group of exact duplicates can be of any size.

    Text that is null or has no words has an empty set and is never linked. A row with a null id is never linked
    either; it is kept and has a null component. Rows that share an id are treated as one document with the union of
    their links. Other columns are ignored, and an empty table gives an empty result.
    """
    require_positive("width", width)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return materialize_and_clean_up(
        docs.sparkSession, lambda: _group_texts(texts, forest, width)
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: ForestSettings = ForestSettings(),
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, that ``group_near_duplicates`` marks as kept.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    labelled = group_near_duplicates(docs, forest, width).filter(
        F.col("doc_id").isNotNull()
    )
    duplicate_ids = materialize(
        labelled.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    repeated_docs = docs.join(
        broadcast_if_small(duplicate_ids).filter("kept"), "doc_id", "left_semi"
    )
    first_row = F.min_by(F.struct("*"), F.struct("text")).alias("row")
    return unique_docs.unionByName(
        repeated_docs.groupBy("doc_id").agg(first_row).select("row.*")
    ).to(docs.schema.toNullable())


def _group_texts(texts: DataFrame, forest: ForestSettings, width: int) -> DataFrame:
    sketches = materialize(
        _compute_sketches(texts, width).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    linkable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    original_aggs = F.min("doc_id").alias("original"), F.min_by("row", "doc_id").alias(
        "original_row"
    )
    by_digest = linkable.groupBy("set_digest").agg(
        *original_aggs, F.count("*").alias("n_copies")
    )
    duplicate_sets = materialize(by_digest.filter("n_copies > 1").drop("n_copies"))
    with_original = lookup_join(
        linkable, duplicate_sets, "set_digest", "left", rescan=True, reused=True
    )
    deduplicated = with_original.filter("original IS NULL OR original_row = row")

    members = find_neighbourhoods(deduplicated.select("doc_id", "sketch"), forest)
    members = members.join(deduplicated.select("doc_id", "n_shingles"), "doc_id")
    links = ExactLinker(texts, width, forest.threshold, forest.leaf_size).links(members)
    components = label_components(
        links.union(
            with_original.filter("original != doc_id").select("original", "doc_id")
        )
    )

    component = F.coalesce("component_id", "doc_id")
    labelled = lookup_join(
        sketches.select("doc_id", "n_shingles"),
        components,
        "doc_id",
        "left",
        rescan=True,
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, width: int) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles))
                sketches.append(
                    minhash_sketch(shingles).tobytes() if len(shingles) else None
                )
            columns = (
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(sketches, pa.binary()),
            )
            yield pa.record_batch(
                [batch["doc_id"], *columns],
                ["doc_id", "n_shingles", "set_digest", "sketch"],
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, set_digest binary, sketch binary",
    )
