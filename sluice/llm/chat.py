"""Training examples from dialogues, one for each participant's point of view.

Whoever speaks can be learned from.  A dialogue is rendered once for every
participant: that speaker's turns become the assistant's and are to be learned,
all others are users with names, and system turns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around a turn.
START, END = "<|im_start|>", "<|im_end|>"
#: The speaker of instructions, who takes part in no dialogue.
SYSTEM = "system"
#: Turns of one example; a longer dialogue becomes several.
MOST_TURNS = 512


def plain(text: Column) -> Column:
    """The text with its own turn marks broken up by a blank, so that it can't forge a turn."""
    for mark in (START, END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("<|", "<| ")))
    return text


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 speaker: str = "role", text: str = "text") -> DataFrame:
    """One row for each participant of each conversation.

    Returns ``conv_id``, ``part``, ``speaker``, ``rendered`` and ``learned``: the spans
    (``start``, ``end``) in characters of ``rendered`` that this speaker said, each with
    its end mark.  Everything else is masked.

    A conversation of more than ``MOST_TURNS`` rows is cut into parts by turn number,
    ``MOST_TURNS`` each.  Every part begins with the system turns of those before it,
    so that no example lacks its instructions; they are taken to be few.
    Turns of one number are ordered by speaker and text, and repeated rows count
    once.  A null text is empty, a null speaker is called ``unknown``, and a turn
    without number comes first.  A conversation with nobody but the system has one
    row, with a null speaker and nothing to learn.  Rows without a conversation id
    belong to none and are left out.
    """
    said = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv_id"),
        F.coalesce(F.floor(F.col(turn) / MOST_TURNS), F.lit(0)).alias("part"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
                 plain(F.coalesce(F.col(text), F.lit(""))).alias("text")).alias("said"))
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set("said")).alias("turns"))
    whole = said.groupBy(F.col("conv_id").alias("of")).agg(
        F.sort_array(F.collect_set(F.when(F.col("said.speaker") != SYSTEM, F.col("said.speaker")))).alias("speakers"),
        F.sort_array(F.collect_set(F.when(F.col("said.speaker") == SYSTEM, F.struct("part", "said")))).alias("system"),
        (F.count("*") <= MOST_TURNS).alias("short"))
    part = F.when(F.col("short"), F.lit(0)).otherwise(F.col("part"))
    joined = parts.join(whole, F.col("conv_id") == F.col("of")).groupBy("conv_id", "short", part.alias("part")).agg(
        F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"),
        F.first("speakers").alias("speakers"), F.first("system").alias("system"))
    earlier = F.filter("system", lambda x: ~F.col("short") & (x["part"] < F.col("part")))
    views = joined.select("conv_id", "part", F.explode_outer("speakers").alias("speaker"),
                          F.concat(F.transform(earlier, lambda x: x["said"]), "turns").alias("turns"))

    def own(said: Column) -> Column:
        return said["speaker"].eqNullSafe(F.col("speaker"))

    def head(said: Column) -> Column:
        name = F.regexp_replace(plain(said["speaker"]), r"\s+", "_")
        role = F.when(own(said), F.lit("assistant")).when(said["speaker"] == SYSTEM, F.lit(SYSTEM)).otherwise(
            F.concat(F.lit("user name="), name))
        return F.concat(F.lit(START), role, F.lit("\n"))

    def add(done: Column, said: Column) -> Column:
        start = done["at"] + F.length(head(said))
        end = start + F.length(said["text"]) + len(END)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("at"),
                        F.when(own(said), F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    whole = F.transform("turns", lambda said: F.concat(head(said), said["text"], F.lit(END + "\n")))
    return views.select("conv_id", "part", "speaker", F.array_join(whole, "").alias("rendered"),
                        F.aggregate("turns", none, add)["spans"].alias("learned"))
