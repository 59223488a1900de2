"""Tests for message threading and conversation formatting. All chat turns are synthetic."""

import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from tastemill.llm.chat import format_conversations, passages, thread_messages
from tastemill.operators.frames import literal_rows
from tests.llm.corpus import (
    assert_native_plan,
    generate_random_text,
    add_conflicting_columns,
)
from tests.support import rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def quote_text(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def generate_random_thread(rng, conv_id, n_messages):
    """Return a random conversation's messages and the expected rows after threading."""
    messages, contents, replies = [], [], {None: []}
    for turn in range(n_messages):
        content = f"{generate_random_text(rng, 9)}. {generate_random_text(rng, 7)}.\n{generate_random_text(rng, 4)}!"
        parent = (
            rng.choice([None, turn - 1, turn - 1, 0, rng.randrange(turn)])
            if turn
            else None
        )
        text = content
        if parent is not None:
            parent_tail = messages[parent][3][-600:].partition("\n")[2]
            parent_content = contents[parent]
            quote = rng.choice(
                [
                    parent_tail,
                    textwrap.fill(parent_content.upper(), 30),
                    parent_content.split(". ")[0],
                ]
            )
            text = f"Someone wrote:\n{quote_text(quote)}\n\n{content}"
        messages.append((conv_id, turn, "user", text))
        contents.append(content)
        replies[turn] = []
        replies[parent].append(turn)

    def traverse_replies(parent, depth):
        for turn in replies[parent]:
            yield turn, parent, depth, contents[turn]
            yield from traverse_replies(turn, depth + 1)

    return messages, [
        (conv_id, position, *node)
        for position, node in enumerate(traverse_replies(None, 0))
    ]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_reconstructs_reply_trees_from_quotes(request, session):
    rng = random.Random(0)
    threads = [
        generate_random_thread(rng, conv_id, size)
        for conv_id, size in enumerate([130, 1, 2, 4, 5, 8, 9, 32, 33])
    ]
    messages = [message for thread, _ in threads for message in thread]
    rng.shuffle(messages)
    threaded_df = thread_messages(
        literal_rows(request.getfixturevalue(session), messages, SCHEMA)
    )
    assert_native_plan(threaded_df)
    expected = [row for _, thread_rows in threads for row in thread_rows]
    assert (
        rows(
            threaded_df.select(
                "conv_id", "position", "turn", "reply_to", "depth", "content"
            )
        )
        == expected
    )


def test_passages_are_normalised_lines_and_sentences(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "B",
        "é",
        "Ж",
        "7",
        "字",
        " ",
        " ",
        "\t",
        ".",
        ". ",
        "!",
        "?\t",
        ",",
        "。",
        "！",
        "\nx",
        ".\ny",
        "🙂",
    ]
    texts = [
        "x" + "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
    ]

    def extract_passages(text):
        segments = text.split("\n") + re.split(r"[.!?]\s|[。！？]", text)
        return sorted(
            {"".join(filter(str.isalnum, segment.lower())) for segment in segments}
            - {""}
        )

    df = literal_rows(
        spark,
        [(quote_text(text), extract_passages(text)) for text in texts],
        "text string, units array<string>",
    )
    expected_col = F.transform(
        "units",
        lambda passage: F.struct(F.lit(1), F.xxhash64(passage), F.length(passage)),
    )
    for actual, expected in rows(
        df.select(F.sort_array(passages(F.col("text"))), F.sort_array(expected_col))
    ):
        assert actual == expected


def test_shallowest_matching_quote_determines_parent(spark):
    texts = [
        "First point.",
        "A second, much longer point.",
        "> > A second, much longer point.\r\n> First point.\r\nYes: 2 > 1.",
        ">> first   POINT\n> Said elsewhere.\nHm.\n\n> Said later.\n\nAnd more.",
        "> Said later.",
        "Said later.\nFirst point.",
        "> First point.\n> A second, much longer point.",
    ]
    messages = [(1, turn, "user", text) for turn, text in enumerate(texts)] + [
        (0, 0, "user", "Said elsewhere.")
    ]
    threaded_df = thread_messages(literal_rows(spark, messages, SCHEMA)).filter(
        "turn >= 2"
    )
    assert rows(threaded_df.select("turn", "reply_to", "quote_level", "content")) == [
        (2, 0, 1, "Yes: 2 > 1."),
        (3, 0, 2, "Hm.\n\nAnd more."),
        (4, None, None, ""),
        (5, None, None, "Said later.\nFirst point."),
        (6, 1, 1, ""),
    ]


def test_transcripts_include_edge_case_messages(spark):
    long_text = "a line\n" * 100_000 + "end"
    messages = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
    ]
    messages += [
        (None, 0, "user", long_text),
        (None, 1, "bot", f"{'>' * 50_000} deep\n{quote_text(long_text)}\nok"),
    ]
    messages += [(2, 0, "user", "tie"), (2, 0, "user", "tie\n")]
    df = add_conflicting_columns(
        literal_rows(spark, messages, SCHEMA),
        "message parent content position part depth",
    )
    assert rows(format_conversations(df, "%s: %s;", part_messages=2)) == [
        (None, 0, 2, [0, 1], [None, 0], f"user: {long_text};bot: ok;"),
        (1, 0, 2, [0, 5], [None, None], "user: hi;unknown: ;"),
        (1, 1, 1, [None], [None], "user: last;"),
        (2, 0, 2, [0, 0], [None, None], "user: tie;user: tie;"),
    ]
    assert rows(format_conversations(df.limit(0))) == []
