"""Parallel reader for a single JSON array file, either pretty-printed or on one line.

The file is split on closing braces instead of newlines, so no row is longer than one object. Running totals over the
fragments track the nesting depth at each boundary and whether it falls inside a string. A chunk ends wherever the depth
returns to the array's top level. Each chunk contains only complete items and is parsed as a unit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.parsing import STRICT_JSON
from tastemill.operators.ordering import number_rows, running_total
from tastemill.sources.lines import read_lines
from tastemill.sources.scratch import drop_scratch_tables, materialize

_CUT = "}"
_OPENING_FRAGMENTS = 1_000


def read_head(spark: SparkSession, path: str) -> str:
    """Read the first file up to roughly its 1,000th closing brace."""
    fragments = spark.read.text(path, lineSep=_CUT).filter(
        "_metadata.file_block_start = 0"
    )
    indexed = fragments.select(
        "_metadata.file_path", F.monotonically_increasing_id().alias("place"), "value"
    )
    head_rows = indexed.orderBy("file_path", "place").head(_OPENING_FRAGMENTS)
    return _CUT.join(
        row.value for row in head_rows if row.file_path == head_rows[0].file_path
    )


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """Return each item's 1-based ``line_id`` and text as ``line``. Raise unless the input is a single valid array."""
    fragments = _with_depth(read_lines(spark, path, separator=_CUT))
    last_closes_array = F.max_by(F.col("ends_run") & (F.col("depth") == 0), "line_id")
    last_id, is_closed = fragments.agg(F.max("line_id"), last_closes_array).first()
    if not is_closed:
        raise ValueError(f"The JSON array in {path} is cut short")

    ends_chunk = F.col("ends_run").cast("int")
    chunk_groups = running_total(fragments, "line_id", ends_chunk, "ended").groupBy(
        (F.col("ended") - ends_chunk).alias("run")
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_id", "line"))).getField("line"), ""
    )
    chunks = chunk_groups.agg(
        text.alias("text"), (F.max("line_id") == last_id).alias("is_last")
    )
    parsed = materialize(chunks.select("run", _parse_chunk_items().alias("items")))
    if not parsed.filter("items IS NULL").isEmpty():
        raise ValueError(f"The JSON array in {path} is not valid JSON")
    numbered = number_rows(
        parsed.select("run", F.posexplode("items").alias("place", "item")),
        ["run", "place"],
        "no",
    )
    drop_scratch_tables(fragments, parsed)
    return numbered.select(
        (F.col("no") + 1).alias("line_id"),
        F.coalesce("item", F.lit("null")).alias("line"),
    )


def _with_depth(fragments: DataFrame) -> DataFrame:
    """Restore each fragment's closing brace, and add its ending ``depth`` and the chunk boundary flag ``ends_run``."""
    is_last = F.col("line_id") == fragments.count()
    restored = fragments.select(
        "line_id", F.concat("line", F.when(is_last, "").otherwise(_CUT)).alias("line")
    )
    with_delimiters = restored.withColumn(
        "marks", F.regexp_replace("line", r'\\.|[^"\\\[\]{}]++', "")
    )
    n_quotes = _count_characters(F.col("marks"), '"')
    with_quote_counts = running_total(with_delimiters, "line_id", n_quotes, "quotes")

    prefixed_delimiters = F.concat(
        F.when((F.col("quotes") - n_quotes) % 2 == 1, '"').otherwise(""), "marks"
    )
    brackets = F.regexp_replace(prefixed_delimiters, '"[^"]*+"?', "")
    depth_delta = _count_characters(brackets, "[{") - _count_characters(brackets, "]}")
    in_string = F.col("quotes") % 2 == 1
    with_deltas = materialize(
        with_quote_counts.select(
            "line_id", "line", depth_delta.alias("change"), in_string.alias("in_string")
        )
    )
    with_depths = running_total(with_deltas, "line_id", F.col("change"), "depth")
    result = materialize(
        with_depths.selectExpr(
            "line_id", "line", "depth", "depth <= 1 AND NOT in_string AS ends_run"
        )
    )
    drop_scratch_tables(with_deltas)
    return result


def _parse_chunk_items() -> Column:
    """Parse a chunk as an array slice, between a placeholder item and a sentinel that confirms a complete parse."""
    sentinel = F.xxhash64("text").cast("string")
    prefix = F.when(F.col("run") == 0, "").otherwise("[[]")
    body = F.when(
        F.col("is_last"), F.regexp_replace("text", r"\]\s*+\z", "")
    ).otherwise(F.col("text"))
    items = F.from_json(
        F.concat(prefix, body, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        STRICT_JSON,
    )
    n_placeholders = (F.col("run") > 0).cast("int")
    has_sentinel = F.try_element_at(items, F.lit(-1)) == sentinel
    chunk_items = F.when(
        has_sentinel,
        F.slice(items, n_placeholders + 1, F.size(items) - n_placeholders - 1),
    )
    return F.when(
        (F.col("run") == 0) & body.rlike(r"^\s*+\[\s*+\z"), F.array()
    ).otherwise(chunk_items)


def _count_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))
