"""Render conversations as training text with a loss mask.

A conversation becomes one text in which every message stands between
``<|im_start|>role`` and ``<|im_end|>``. Neighbouring turns of one role form
one message whose turns are parted by ``<|im_sep|>``, so the turns can be read
back. Inside roles and texts every ``<|`` gets one more bar (``<||``), so no
text can imitate a control string, and taking the bar away restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideframe.llm.common import indices, let

START, SEPARATOR, END, NEWLINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    """Text in which no control string can occur."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    """Inverse of :func:`escape`."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _messages(turns: Column) -> Column:
    """Runs of equal roles in the sorted turns, as ``(role, texts)``."""

    def from_bounds(bounds: Column) -> Column:
        def message(start: Column, k: Column) -> Column:
            stop = F.coalesce(F.get(bounds, k + 1), F.size(turns))
            return F.struct(
                F.get(turns, start)["role"].alias("role"),
                F.transform(F.slice(turns, start + 1, stop - start), lambda t: t["text"]).alias("texts"),
            )

        return F.transform(bounds, message)

    starts = F.filter(
        indices(F.size(turns)),
        lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]),
    )
    return let(starts, from_bounds)


def _segments(messages: Column) -> Column:
    """Pieces of the formatted text with a flag: does the loss cover the piece?"""

    def piece(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def of_message(m: Column) -> Column:
        role = F.replace(escape(m["role"]), F.lit("\n"), F.lit(NEWLINE))
        header = F.concat(F.lit(START), role, F.lit("\n"))
        turns = F.transform(
            m["texts"],
            lambda t, i: F.array(
                piece(F.when(i == 0, header).otherwise(F.lit(SEPARATOR)), F.lit(False)),
                piece(escape(t), m["role"] == "assistant"),
            ),
        )
        return F.concat(F.flatten(turns), F.array(piece(F.lit(END + "\n"), F.lit(False))))

    return F.flatten(F.transform(messages, of_message))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted``.

    ``conversations`` needs ``conv_id, turn, role, text``; other columns are
    ignored. ``formatted`` is the joined text of ``segments``, whose
    ``in_loss`` flags are the loss mask: exactly the assistants' texts.
    Turns are ordered by ``turn``, ties by role and text, null turns first.
    Null roles and texts count as empty, repeated rows are turns of their
    own, rows without ``conv_id`` form one conversation, and no rows give no
    rows.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = turns.select("conv_id", let(let(F.col("turns"), _messages), _segments).alias("segments"))
    return segments.select(
        "conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted")
    )


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` in a formatted text, in order."""

    def of_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = unescape(F.replace(F.substring_index(header, START, -1), F.lit(NEWLINE), F.lit("\n")))
        body = F.substr(message, F.length(header) + 2)
        return let(
            role,
            lambda r: F.transform(
                F.split(body, r"<\|im_sep\|>", -1), lambda t: F.struct(r.alias("role"), unescape(t).alias("text"))
            ),
        )

    messages = F.split(formatted, r"<\|im_end\|>\n", -1)
    return let(messages, lambda m: F.flatten(F.transform(F.slice(m, 1, F.size(m) - 1), of_message)))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back.

    Per conversation: number of turns, SHA-256 of all turns (role, line feed,
    text, line feed), length and SHA-256 of the text under the loss mask, and
    the length of the formatted text. Null and empty cases are those of
    :func:`format_conversations`.
    """
    formatted = format_conversations(conversations)
    loss = F.array_join(
        F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), ""
    )
    read = formatted.select("conv_id", "formatted", loss.alias("loss"), read_turns(F.col("formatted")).alias("turns"))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(flat.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
