"""Tests for the parsing functions. The corrupted input text is synthetic."""

import csv
import io
import random

from pyspark.sql import functions as F

from tastemill.functions.parsing import (
    split_csv_line,
    parse_json_object,
    strip,
    to_int,
    parse_number,
    unquote,
)
from tastemill.operators.frames import literal_rows
from tests.support import plain


def apply_to_texts(spark, column_fn, texts):
    df = literal_rows(spark, [(text,) for text in texts], "text string")
    return {
        text: plain(value)
        for text, value in df.select("text", column_fn(F.col("text"))).collect()
    }


def test_to_int_accepts_only_signed_32_bit_ascii_integers(spark):
    valid = {
        "007": 7,
        "+7": 7,
        "-7": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 40 + "1": 1,
    }
    expected = valid | dict.fromkeys(
        ["", "7.0", "1e2", "2147483648", "id7", "7\n", "\t7", "٧", "-", "1_0", None]
    )
    assert apply_to_texts(spark, to_int, expected) == expected


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"4": 4.0, "4.": 4.0, ".5": 0.5, "-1.5": -1.5, "+25E-1": 2.5, "1e-99": 0.0}
    expected = valid | dict.fromkeys(
        ["", ".", "NaN", "Infinity", "inf", "1e39", "4f", "4d", "0x1p2", "4,5", "4\n"]
    )
    assert (
        apply_to_texts(spark, lambda text: parse_number(text, "float"), expected)
        == expected
    )


def test_strip_trims_ascii_and_unicode_whitespace(spark):
    expected = {" \t a b\u00a0\r": "a b", "   ": "", "a": "a"}
    assert apply_to_texts(spark, strip, expected) == expected


def test_csv_parsing_round_trips_csv_writer_output(spark):
    rng, expected = random.Random(0), {}
    fields = ["".join(rng.choices('a ,"\\é', k=rng.randrange(5))) for _ in range(1_500)]
    records = [rng.sample(fields, rng.randint(1, 5)) for _ in range(500)]
    for record in [*records, ['x,"' * 50_000, "end"]]:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(record)
        expected[buffer.getvalue()] = record
    assert (
        apply_to_texts(
            spark, lambda line: F.transform(split_csv_line(line), unquote), expected
        )
        == expected
    )


def test_parse_json_object_requires_exactly_one_complete_object(spark):
    valid = {'{"a": "x"}': ("x",), ' {"b": [1, {"a": 2}], "a": "\\u00e9"}\r': ("é",)}
    valid |= {"{}": (None,), '{"A": "x"}': (None,)}
    invalid = ['{"a": "x"', '{"a": "x"} y', '{"a": "x"},{"a": "y"}', '[{"a": "x"}]']
    invalid += ["null", "{'a': 'x'}", '{"a": NaN}', ""]
    invalid += ['{"a": "x"},null] junk', '{"a": "x"},{"_seal": 0}]']
    expected = valid | dict.fromkeys(invalid)
    assert (
        apply_to_texts(
            spark, lambda line: parse_json_object(line, "a string"), expected
        )
        == expected
    )
