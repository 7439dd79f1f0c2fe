"""Chat transcripts as training text, with a loss mask over the assistant's words.

The turns of a conversation are collected, sorted and written as one string.
Neighbouring turns of one role share a header:

    <|user|>
    first message<|and|>second message<|end|>
    <|assistant|>
    reply<|end|>

Control marks inside texts or roles are broken by a backslash, and backslashes
are doubled, so the transcript reads back exactly.  Everything is built from
Spark expressions.

Null roles and texts count as empty.  Rows that tie on ``turn`` are ordered by
role and text, repeated rows stay repeated, and null turns come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AND, END = "<|and|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control marks; ``unescape`` restores it."""
    for mark, broken in (("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>")):
        text = F.replace(text, F.lit(mark), F.lit(broken))
    return text


def unescape(text: Column) -> Column:
    for broken, mark in (("<\\|", "<|"), ("|\\>", "|>"), ("\\\\", "\\")):
        text = F.replace(text, F.lit(broken), F.lit(mark))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``formatted`` transcript and
    ``loss_spans``: start and end, in code points, of each text to learn from.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("turns"))

    def piece(turn: Column, at: Column) -> Column:
        before, after = F.get("turns", at - 1)["role"], F.get("turns", at + 1)["role"]
        header = F.concat(F.lit("<|"), escape(turn["role"]), F.lit("|>\n"))
        return F.struct(
            F.when(before.eqNullSafe(turn["role"]), F.lit(AND)).otherwise(header).alias("opening"),
            escape(turn["text"]).alias("body"),
            F.when(after.eqNullSafe(turn["role"]), F.lit("")).otherwise(F.lit(END)).alias("closing"),
            (turn["role"] == LEARNED_ROLE).alias("learned"))

    def measure(state: Column, part: Column) -> Column:
        start = state["length"] + F.char_length(part["opening"])
        end = start + F.char_length(part["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + F.char_length(part["closing"])).alias("length"),
                        F.when(part["learned"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("length"),
                       F.lit(None).cast("array<struct<start:int,end:int>>").alias("spans"))
    nothing = nothing.withField("spans", F.array().cast("array<struct<start:int,end:int>>"))
    pieces = collected.select("conv_id", F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["body"], p["closing"])),
                     "").alias("formatted"),
        F.aggregate("pieces", nothing, measure, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The messages of a transcript: an array of role and text."""
    def messages(turn: Column) -> Column:
        parts = F.split(turn, r"\|>\n", 2)
        role = unescape(F.substring(parts[0], 3, 2**31 - 1))
        return F.transform(F.split(parts[1], r"<\|and\|>", -1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    turns = F.split(formatted, r"<\|end\|>\n", -1)
    return F.flatten(F.transform(F.slice(turns, 1, F.size(turns) - 1), messages))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
