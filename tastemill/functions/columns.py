"""Column predicates and expression builders shared by the operators."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tastemill.schemas import ID_COLUMN_BY_SIDE


def all_not_null(*columns: str) -> Column:
    """Return true if all columns are non-null. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def is_finite(column: Column | str) -> Column:
    """Return true for finite values, false for NaN (which Spark sorts last) and infinities, and null for null."""
    return F.abs(column) < float("inf")


def has_text(column: Column | str) -> Column:
    """Return true if the string contains a non-whitespace character."""
    return F.rlike(column, F.lit(r"(?U)\S"))


def array_or_empty(column: Column | str) -> Column:
    return F.coalesce(column, F.array())


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def explode_sides() -> Column:
    """Explode each rating into two ``(side, id)`` rows, one for the user and one for the product."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(s).alias("side"), F.col(c).alias("id"))
                for s, c in ID_COLUMN_BY_SIDE.items()
            )
        )
    )


def hash_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is deterministic regardless of row order, partitioning or task retries.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("bigint"), *keys), 11
    ) / float(1 << 53)


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a column name so that it parses as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size in bytes, including strings and arrays."""
    return F.expr(
        " + ".join(
            _value_bytes(quote_identifier(field.name), field.dataType)
            for field in schema
        )
    )


def _value_bytes(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        size_expr = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        size_expr = " + ".join(
            _value_bytes(f"{expr}.{quote_identifier(field.name)}", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        size_expr = f"array_size({expr}) * 8L"
    elif isinstance(data_type, ArrayType):
        size_expr = f"aggregate({expr}, 8L, (_sum, _item) -> _sum + {_value_bytes('_item', data_type.elementType)})"
    else:
        return "8L"
    return f"8L + coalesce({size_expr}, 0)"
