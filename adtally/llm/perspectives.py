"""Renders a conversation once from the point of view of each participant.

In each rendering that speaker is the assistant, all others are users with their
names, and only what the assistant says is marked for training. System messages
stay what they are for everyone. Every row holds the whole dialogue.

Where a participant's messages lie follows from running totals over the turns of a
conversation, so the turns are shuffled once and never repeated per participant
before they are rendered.

Defined cases: a speaker without a name is called ``unknown``. NULL text renders as
an empty message. Exact repeats of a turn are rendered once; different messages with
the same turn number follow each other by speaker and text. Turns without a number
come last. Turns without a conversation form one of their own, NULL. Conversations of
system messages alone have no participant and no rendering. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.sources.tables import read_table

ASSISTANT = "<|im_start|>assistant\n"
USER = "<|im_start|>user name="
SYSTEM = "<|im_start|>system\n"
END = "<|im_end|>\n"


def _as_other(role: Column, text: Column) -> Column:
    """A message as everyone but its speaker sees it."""
    return F.concat(F.when(role == "system", SYSTEM).otherwise(F.concat(F.lit(USER), role, F.lit("\n"))), text, F.lit(END))


def render_perspectives(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``speaker``, the ``dialogue`` and its ``trained`` spans.

    Spans (``start``, ``end``) are characters of the dialogue, end exclusive.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = said.repartition("conv_id").distinct()
    order = [F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]
    all_turns = Window.partitionBy("conv_id").orderBy(*order)
    own_turns = Window.partitionBy("conv_id", "role").orderBy(*order)
    earlier = (Window.unboundedPreceding, -1)
    length = F.length(_as_other(F.col("role"), F.col("text"))).cast("long")
    # The speaker's own earlier messages have the assistant's heading in place of the name.
    longer = F.length("role") + len(USER) + 1 - len(ASSISTANT)
    start = F.coalesce(F.sum(length).over(all_turns.rowsBetween(*earlier)), F.lit(0)) - F.count("role").over(own_turns.rowsBetween(*earlier)) * longer
    placed = said.select("conv_id", "role", "text", F.row_number().over(all_turns).alias("nth"), (start + len(ASSISTANT)).alias("start"))
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("nth", "role", "text", "start"))).alias("messages"),
        F.collect_set(F.when(F.col("role") != "system", F.col("role"))).alias("speakers"),
    )
    own = lambda m: m["role"] == F.col("speaker")
    rendered = lambda m: F.when(own(m), F.concat(F.lit(ASSISTANT), m["text"], F.lit(END))).otherwise(_as_other(m["role"], m["text"]))
    span = lambda m: F.struct(m["start"].alias("start"), (m["start"] + F.length(m["text"])).alias("end"))
    return whole.select("conv_id", F.explode("speakers").alias("speaker"), "messages").select(
        "conv_id",
        "speaker",
        F.array_join(F.transform("messages", rendered), "").alias("dialogue"),
        F.transform(F.filter("messages", own), span).alias("trained"),
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of ``conversations`` as each of its participants sees it."""
    return render_perspectives(read_table(spark, folder, "conversations"))
