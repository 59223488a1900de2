"""Finding, listing and masking spans of a text with built-in expressions.

A span is a struct with ``kind``, ``start`` and ``end``. Positions count code points from 0 and the end is exclusive.
The cost of every expression here stays nearly linear in the text, however many spans it has.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.llm.expressions import let, prefix_scan

_CONTEXT_CHARS = 40
_CHUNK_CHARS = 512


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches the empty string.

    Each has its ``start``, ``end`` and ``value``, and up to 40 characters ``before`` and ``after`` it, which stop at
    the neighbouring matches. Positions are running sums of the lengths of the matches and the gaps between them.
    """

    def located(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        found = let(F.split(text, pattern), lambda gaps: located(values, gaps))
        return F.when(F.size(values) > 0, found).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def format_spans(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def count_spans_of_kind(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by ``[KIND]``. Spans that overlap share the tag of the first."""

    def rebuilt(ordered: Column, reach: Column, chunks: Column) -> Column:
        def up_to_tag(span: Column, i: Column) -> Column:
            covered = F.coalesce(F.get(reach, i - 1), F.lit(0))
            tag = F.format_string("[%s]", F.upper(span.kind))
            return F.when(
                span.start >= covered,
                F.concat(_substring_from_chunks(chunks, covered, span.start), tag),
            )

        return F.concat(
            F.array_join(F.transform(ordered, up_to_tag), ""),
            F.substr(text, F.array_max(reach) + 1),
        )

    def in_order(ordered: Column) -> Column:
        in_chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
        changed = let(
            prefix_scan(ordered.getField("end"), F.greatest),
            lambda reach: let(
                in_chunks, lambda chunks: rebuilt(ordered, reach, chunks)
            ),
        )
        return F.when(F.size(ordered) > 0, changed).otherwise(text)

    by_start = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(F.sort_array(by_start), in_order)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Part of a text that was cut into chunks. ``substring`` would walk the text from its beginning every time."""
    first, last = ((position / _CHUNK_CHARS).cast("int") for position in (start, end))
    around = F.array_join(F.slice(chunks, first + 1, last - first + 1), "")
    return F.substr(around, start % _CHUNK_CHARS + 1, end - start)
