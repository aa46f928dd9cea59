"""Multi-party chat formatting: every dialogue rendered once from the view of each of its participants.

The participant whose view it is speaks as the assistant; everybody else is a named user.  A mask marks the characters to
learn from: the participant's own messages with their end marks.  A dialogue is written in rows of ``TURNS_PER_ROW``
consecutive turn numbers, so one endless dialogue does not end up in one row.

Repeated rows (equal dialogue, turn, speaker and text) count once.  Turns are ordered by number, then speaker and text;
turns without a number come last.  A null speaker becomes a user named ``unknown`` and has no view of its own; a null text
is an empty message.  A dialogue whose speakers are all null has no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers that one output row spans.
TURNS_PER_ROW = 64
END_OF_TURN = "<|end|>\n"
UNKNOWN_SPEAKER = "unknown"


def _plain(text: Column) -> Column:
    """Text in which the template's marks cannot be mistaken for marks."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def render_views(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text", turns_per_row: int = TURNS_PER_ROW) -> DataFrame:
    """Rows (conversation, view, part, text, spans, n_turns, n_learned).

    ``spans`` lists the characters to learn from as (start, end), counted from 0 in the row's text.
    """
    said = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.col(speaker).alias("speaker"),
        _plain(F.coalesce(F.col(text), F.lit(""))).alias("said"),
    ).distinct()
    part = F.floor(F.coalesce("turn", F.lit(2**62)) / turns_per_row)
    message = F.struct(F.col("turn").isNull().alias("late"), "turn", "speaker", "said")
    parts = said.groupBy("conversation", part.alias("part")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    views = said.filter("speaker IS NOT NULL").select(F.col("conversation").alias("_conversation"), F.col("speaker").alias("view")).distinct()
    rows = parts.join(views, F.col("conversation").eqNullSafe(F.col("_conversation")))

    def body(m: Column) -> Column:
        return F.concat(m["said"], F.lit(END_OF_TURN))

    def own(m: Column) -> Column:
        return m["speaker"].eqNullSafe(F.col("view"))

    def head(m: Column) -> Column:
        name = _plain(F.coalesce(m["speaker"], F.lit(UNKNOWN_SPEAKER)))
        return F.when(own(m), F.lit("<|assistant|>\n")).otherwise(F.concat(F.lit("<|user name="), name, F.lit("|>\n")))

    pieces = F.transform("messages", lambda m: F.struct(head(m).alias("head"), body(m).alias("body"), own(m).alias("own")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"))

    def step(state: Column, p: Column) -> Column:
        begin = state["at"] + F.char_length(p["head"])
        end = begin + F.char_length(p["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(p["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    written = rows.withColumn("pieces", pieces)
    return written.select(
        "conversation",
        "view",
        "part",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.aggregate("pieces", start, step, lambda s: s["spans"]).alias("spans"),
        F.size("pieces").alias("n_turns"),
        F.size(F.filter("pieces", lambda p: p["own"])).alias("n_learned"),
    )
