"""Text and array expressions shared by the corpus operators, composed from Spark built-in functions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def any_of(patterns: str | Iterable[str]) -> str:
    """Build a regex alternation from an iterable of patterns or a whitespace-separated string of them."""
    return (
        f"(?:{'|'.join(patterns.split() if isinstance(patterns, str) else patterns)})"
    )


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-null numbers, such as its running sum or maximum.

    The stride doubles at each step, so the cost is O(n log n). Appending to an accumulator would be O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: F.coalesce(combine(F.get(acc, i - stride), value), value),
        )

    def scan(items: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return let(values, scan)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    host = F.regexp_extract(text_or_empty(url), r"://([^/?#]*+)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return F.regexp_extract(text_or_empty(url), r"://[^/?#]*+([^?#]*+)", 1)
