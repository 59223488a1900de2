"""Vector arithmetic on fixed-length array columns.

Expressions are unrolled because ``zip_with`` and ``aggregate`` would disable whole-stage code generation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product of two array columns in double precision."""
    return F.expr(
        _balanced_sum([f"double({left}[{i}]) * {right}[{i}]" for i in range(rank)])
    )


def length(vector: str, rank: int) -> Column:
    return F.sqrt(dot(vector, vector, rank))


def squared_distance(vector: str, point: Sequence[float]) -> Column:
    return F.expr(
        _balanced_sum(
            [
                f"pow({vector}[{i}] - ({float(value)!r}D), 2)"
                for i, value in enumerate(point)
            ]
        )
    )


def _balanced_sum(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree to limit expression depth for long vectors."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
