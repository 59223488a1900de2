"""Parsing and validation of untrusted ratings CSV files, given as rows of ``line_id``, ``file_name`` and ``line``.

Spark's CSV reader applies one header to all files, so it would silently misread a file with a different column
order. This module parses each file using its own first line as the header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.columns import has_text, total
from tastemill.functions.parsing import (
    split_csv_line,
    strip,
    to_int,
    parse_number,
    unquote,
)
from tastemill.operators.frames import with_column_computed_once
from tastemill.operators.joins import lookup_join
from tastemill.schemas import PAIR_COLUMNS, RATING_COLUMNS
from tastemill.sources.scratch import materialize


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its stripped ``header_names``, sorted ``missing_columns`` and ``accepted`` flag.

    Column names are case-sensitive. Column order and extra columns are ignored. ``data_lines`` is the number of
    non-blank lines after the header.
    """
    headers = lines.groupBy("file_name").agg(
        F.min("line_id").alias("first_id"),
        F.min_by("line", "line_id").alias("line"),
        F.count_if(has_text("line")).alias("n"),
    )
    names = F.transform(
        split_csv_line(F.col("line")), lambda field: strip(unquote(strip(field)))
    )
    missing = F.array_except(F.lit(sorted(RATING_COLUMNS)), "header_names")
    return headers.withColumn(
        "header_names", F.when(has_text("line"), names).otherwise(F.array())
    ).select(
        "file_name",
        "header_names",
        missing.alias("missing_columns"),
        (F.size(missing) == 0).alias("accepted"),
        (F.col("n") - has_text("line").cast("int")).alias("data_lines"),
        F.struct(F.col("first_id").alias("line_id"), "line").alias("header"),
    )


def extract_text_fields(
    lines: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Return each data line with its file's ``accepted`` flag and its three fields, unquoted but otherwise unchanged.

    Empty or missing fields are null. Pass the output of ``parse_headers`` as ``headers`` to avoid recomputing it.
    """
    headers = materialize(parse_headers(lines) if headers is None else headers)
    positions = (
        F.array_position("header_names", name).cast("int").alias(f"{name}_at")
        for name in RATING_COLUMNS
    )
    data = lookup_join(
        lines,
        headers.select("file_name", "header", "accepted", *positions),
        "file_name",
        rescan=True,
    )
    data = data.filter(
        (F.struct("line_id", "line") != F.col("header")) & has_text("line")
    )

    def extract_field(name: str) -> Column:
        return F.nullif(
            unquote(F.get("fields", F.col(f"{name}_at") - 1)), F.lit("")
        ).alias(name)

    tokenized = with_column_computed_once(data, "fields", split_csv_line(F.col("line")))
    return tokenized.select(
        *lines.columns, "accepted", *map(extract_field, RATING_COLUMNS)
    )


def cast_and_validate_fields(fields: DataFrame) -> DataFrame:
    """Cast the trimmed fields to 32-bit ids and a float rating, and add a rejection reason to invalid lines.

    ``reason`` is null for a valid line, and otherwise 'bad_header', 'missing' or 'unconvertible'. For the last two,
    ``bad_field`` names the first invalid field.
    """
    trimmed = {name: F.trim(name) for name in RATING_COLUMNS}
    values = [
        *(to_int(trimmed[name]).alias(name) for name in PAIR_COLUMNS),
        parse_number(trimmed["rating"], "float").alias("rating"),
    ]
    typed_lines = with_column_computed_once(fields, "value", F.struct(*values))

    def get_field_error(name: str) -> Column:
        reason = F.when(trimmed[name] != "", "unconvertible").otherwise("missing")
        return F.when(F.col("value")[name].isNull(), F.array(F.lit(name), reason))

    field_error = F.coalesce(*map(get_field_error, RATING_COLUMNS))
    first_error = F.when(F.col("accepted"), field_error).otherwise(
        F.lit([None, "bad_header"])
    )
    passthrough_columns = [
        name for name in fields.columns if name not in RATING_COLUMNS
    ]
    return typed_lines.select(
        *passthrough_columns,
        "value.*",
        first_error[0].alias("bad_field"),
        first_error[1].alias("reason"),
    )


def rejected_lines(typed_lines: DataFrame) -> DataFrame:
    return typed_lines.filter("reason IS NOT NULL").select(
        "line_id", "file_name", "bad_field", "reason", "line"
    )


def aggregate_pairs(typed_lines: DataFrame) -> DataFrame:
    """Compute the mean ``rating`` and ``n_lines`` per pair in accepted files, grouping invalid lines under null ids."""
    group_keys = [
        F.when(F.col("reason").isNull(), F.col(name)).alias(name)
        for name in PAIR_COLUMNS
    ]
    return (
        typed_lines.filter("accepted")
        .groupBy(group_keys)
        .agg(
            F.avg("rating").cast("float").alias("rating"), F.count("*").alias("n_lines")
        )
    )


def line_funnel(pair_stats: DataFrame) -> DataFrame:
    """Return one row with the counts of data lines read, valid lines, and pairs remaining after aggregation."""
    return pair_stats.agg(
        total("n_lines").alias("n_read"),
        total(F.when(F.col("user_id").isNotNull(), F.col("n_lines"))).alias("n_valid"),
        F.count("user_id").alias("n_aggregated"),
    )
