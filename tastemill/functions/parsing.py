"""Strict parsers for untrusted text. Invalid input returns null and never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so very long fields match in linear time without a stack overflow.
_INTEGER = r"^[+-]?[0-9]++\z"
_DECIMAL = r"^[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_CSV_FIELD = r',((?:"[^"]*+")*+[^,]*+)'

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def to_int(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer: ``007`` returns 7, while ``7.0`` returns null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_number(text: Column, data_type: str) -> Column:
    """Parse decimal or scientific notation as a finite ``data_type`` value. ``NaN`` and ``4f`` return null."""
    number = text.try_cast(data_type)
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def strip(text: Column) -> Column:
    """Trim all leading and trailing Unicode whitespace, not only spaces."""
    return F.regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")


def parse_json_object(line: Column | str, fields_ddl: str) -> Column:
    """Parse a line into a struct of the declared fields. Return null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the line is wrapped in an array and
    followed by a sentinel holding the line's hash, which the parser only reaches after consuming the whole line.
    """
    line_hash = F.xxhash64(line)
    wrapped = F.concat(
        F.lit("["), line, F.lit(',{"_seal":'), line_hash.cast("string"), F.lit("}]")
    )
    items = F.from_json(
        wrapped, f"array<struct<{fields_ddl}, _seal bigint>>", STRICT_JSON
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & (F.get(parsed, 1)["_seal"] == line_hash),
            F.get(parsed, 0).dropFields("_seal"),
        )

    # The single-element transform binds the parsed array to a variable, so the line is not reparsed on each use.
    return F.transform(F.array(items), unwrap_if_valid)[0]


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD)
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Remove a CSV field's enclosing quotes and unescape doubled quotes."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
