"""Turning threads in which people quote one another into chat transcripts. Only built-in functions are used.

Quoted passages are hashed and joined to the messages that first said them, which tells what each message answers.
The quotes are then dropped, and every reply is placed under the message it answers. All steps work on messages, so
one conversation may be larger than any task.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.expressions import let, text_or_empty
from tastemill.operators.frames import union_batches
from tastemill.operators.joins import lookup_join, salted_join
from tastemill.operators.ordering import number_rows
from tastemill.sources.scratch import materialize, materialize_and_clean_up
from tastemill.validation import require_positive

MESSAGE_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
PART_MESSAGES = 256

_QUOTE_MARKER = r"(?:[ \t]*+>)"
_ATTRIBUTION = (
    r"[^\n]{0,200}(?:wrote|writes|schrieb[^\n]{0,80}|a écrit ?|escribió):[ \t]*+\n"
)
_QUOTE = (
    rf"(?md)^(?:{_ATTRIBUTION}\n?+)?{_QUOTE_MARKER}[^\n]*+(?:\n[ \t]*+(?=\n))*+\n?+"
)
# A paragraph: lines that have text and begin with the same quote markers.
_PARAGRAPH = rf"(?md)^({_QUOTE_MARKER}*+)[ \t]*+[^\n]++(?:\n\1[ \t]*+[^>\n][^\n]*+)*+"
# Any character but a letter, a digit, a space or the end of a line or sentence. The commonest are ruled out first.
_PUNCTUATION = r"[^a-z \n\p{L}\p{N}。！？](?<![.!?](?=\s))"
_SENTENCE_END = "[.!?。！？]"


def format_conversations(
    messages: DataFrame,
    template: str = MESSAGE_TEMPLATE,
    part_messages: int = PART_MESSAGES,
) -> DataFrame:
    """Transcripts of the conversations as ``thread_messages`` orders them, one row per ``conv_id`` and ``part``.

    A conversation goes on in a new part after ``part_messages`` messages, which keeps rows bounded. ``text`` has
    each message's role and content put into ``template``; ``turns`` and ``replies_to`` list the same messages. A null
    role is written as ``unknown``, and a message that was nothing but quotes stays, with empty content.
    """
    require_positive("part_messages", part_messages)
    rendered = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "content"
    ).alias("rendered")
    parts = (
        thread_messages(messages)
        .groupBy("conv_id", F.floor(F.col("position") / part_messages).alias("part"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "turn", "reply_to", rendered))
            ).alias("messages")
        )
    )
    return parts.select(
        "conv_id",
        "part",
        F.size("messages").alias("n_messages"),
        F.col("messages.turn").alias("turns"),
        F.col("messages.reply_to").alias("replies_to"),
        F.array_join("messages.rendered", "").alias("text"),
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Link and order the messages ``conv_id, turn, role, text``. Each gets one row, with ``content`` for ``text``.

    ``content`` lacks the quoted lines and the "... wrote:" line before them. ``reply_to`` is the turn of the earlier
    message of the conversation that is quoted at the shallowest ``quote_level``; of several, the one quoted at
    greatest length, then the latest. A passage belongs to the first message that said it. A message that quotes
    nothing known opens a thread, at ``depth`` 0. ``position`` counts from 0 through the threads, each message
    followed by its replies, with threads and sibling replies in turn order.

    Repeated rows count once. Equal turns are ordered by a hash of the message, and null turns come last. Rows with
    a null ``conv_id`` form one conversation. A null text is empty, other columns are ignored, and an empty table
    gives an empty result.
    """
    parsed = materialize(_parse(messages))
    placed = materialize_and_clean_up(
        messages.sparkSession, lambda: _add_reply_order(_link_replies(parsed))
    )
    contents = parsed.select("message", "role", "content").dropDuplicates(["message"])
    return contents.join(placed, "message").select(
        "conversation.conv_id",
        "position",
        "message.turn",
        "role",
        F.col("parent.turn").alias("reply_to"),
        "quote_level",
        "depth",
        "content",
    )


def passages(text: Column) -> Column:
    """The lines and sentences of a text, each with its quote ``level`` and its normalised ``digest`` and ``length``.

    Case, spacing and punctuation are ignored. Sentences are taken across line ends, so re-wrapped quotes match.
    """

    def lines_and_sentences(bare: Column) -> Column:
        lines = F.split(F.regexp_replace(bare, _SENTENCE_END, ""), "\n")
        return F.concat(lines, F.split(F.replace(bare, F.lit("\n")), _SENTENCE_END))

    def of_paragraph(paragraph: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(paragraph, f"^{_QUOTE_MARKER}*+", 0), F.lit(">")
        )
        # Spaces go by a plain replacement, as a regular expression would pay for a match after every word.
        normal = let(
            F.replace(
                F.regexp_replace(F.lower(paragraph), _PUNCTUATION, ""), F.lit(" ")
            ),
            lines_and_sentences,
        )
        return let(
            level,
            lambda depth: F.transform(
                F.array_remove(F.array_distinct(normal), ""),
                lambda unit: F.struct(
                    depth.alias("level"),
                    F.xxhash64(unit).alias("digest"),
                    F.length(unit).alias("length"),
                ),
            ),
        )

    return F.flatten(
        F.transform(F.regexp_extract_all(text, F.lit(_PARAGRAPH), 0), of_paragraph)
    )


def _parse(messages: DataFrame) -> DataFrame:
    """``message`` identifies a message and sorts in turn order. Keys are structs so that null fields join."""
    rows = messages.select(
        "conv_id",
        "turn",
        "role",
        F.regexp_replace(text_or_empty("text"), r"\r\n?", "\n").alias("text"),
    )
    identity = F.xxhash64("role", "text").alias("identity")
    return rows.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            F.col("turn").isNull().alias("unnumbered"), "turn", identity, "conv_id"
        ).alias("message"),
        "role",
        F.btrim(F.regexp_replace("text", _QUOTE, ""), F.lit("\n")).alias("content"),
        passages(F.col("text")).alias("passages"),
    )


def _link_replies(parsed: DataFrame) -> DataFrame:
    """Each distinct ``message``, with its ``parent`` and ``quote_level`` if it quotes an earlier one."""
    found = parsed.select("conversation", "message", F.inline("passages"))
    same_passage = ["conversation", "digest"]
    # The originals are not stored, so that the join finds them partitioned by its key already.
    originals = (
        found.filter("level = 0")
        .groupBy(same_passage)
        .agg(F.min("message").alias("parent"))
    )
    quoted = salted_join(
        found.filter("level > 0"), originals.hint("merge"), same_passage
    ).filter("parent < message")
    sources = quoted.groupBy("message", "parent", "level").agg(
        F.sum("length").alias("length")
    )
    best = F.max(
        F.struct((-F.col("level")).alias("nearness"), "length", "parent")
    ).alias("best")
    links = (
        sources.groupBy("message")
        .agg(best)
        .selectExpr("message", "best.parent", "-best.nearness AS quote_level")
    )
    return materialize(
        parsed.select("conversation", "message")
        .distinct()
        .join(links, "message", "left")
    )


def _add_reply_order(nodes: DataFrame) -> DataFrame:
    """Add ``position`` and ``depth``, from a walk that enters and leaves every message once (an Euler tour).

    Siblings get consecutive slots. Step ``2 * slot`` enters a message and the next one leaves it, so each step
    follows the one numbered before it, except where the walk goes down to a first reply or comes up from a last.
    """
    slotted = materialize(
        number_rows(nodes, ["conversation", "parent", "message"], "slot")
    )
    families = slotted.groupBy("conversation", "parent").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")
    )
    turns = families.join(
        slotted.selectExpr("message AS parent", "slot"), "parent", "left"
    ).selectExpr(
        "stack(2, 2 * first, 2 * slot, 2 * slot + 1, 2 * last + 1) AS (step, comes_from)",
        "true AS is_turn",
    )
    sizes = materialize(
        slotted.groupBy("conversation").agg((2 * F.count("*")).alias("n_steps"))
    )
    steps = (
        lookup_join(
            slotted.select("conversation", "slot"), sizes, "conversation", rescan=True
        )
        .selectExpr(
            "n_steps",
            "stack(2, 2 * slot, 1L, 1L, 2 * slot + 1, 0L, -1L) AS (step, position, depth)",
        )
        .join(turns.filter("step IS NOT NULL"), "step", "left")
        .selectExpr(
            "step",
            "if(is_turn, comes_from, step - 1) AS previous",
            "n_steps",
            "position",
            "depth",
        )
    )
    entered = _compute_prefix_sums(steps).filter("step % 2 = 0")
    places = entered.selectExpr(
        "step DIV 2 AS slot", "position - 1 AS position", "depth - 1 AS depth"
    )
    return slotted.join(places, "slot")


def _compute_prefix_sums(steps: DataFrame) -> DataFrame:
    """Running sums of ``position`` and ``depth`` by pointer doubling. A walk of n steps takes part in log n rounds."""
    finished = []
    for doublings in itertools.count(1):
        earlier = steps.selectExpr(
            "step AS target",
            "previous AS farther",
            "position AS passed",
            "depth AS descended",
        )
        # Steps that have reached the start of their walk get distinct keys that match nothing; nulls would pile up.
        aiming = steps.withColumn("target", F.coalesce("previous", -1 - F.col("step")))
        jumped = materialize(
            aiming.join(earlier, "target", "left").selectExpr(
                "step",
                "farther AS previous",
                "n_steps",
                "position + coalesce(passed, 0) AS position",
                "depth + coalesce(descended, 0) AS depth",
            )
        )
        is_summed = F.col("n_steps") <= 2**doublings
        finished.append(jumped.filter(is_summed))
        steps = jumped.filter(~is_summed)
        if steps.isEmpty():
            return union_batches(finished)
