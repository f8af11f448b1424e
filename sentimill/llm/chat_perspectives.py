"""Multi-party dialogues rendered once for every participant.

For each speaker, the dialogue is written out with that speaker as the assistant and all
others as named users. The mask holds the character ranges to learn from: what the speaker
says, with the mark that ends a turn. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Speakers who set the scene; they keep their name and get no perspective of their own.
NARRATORS = ("system",)
#: Turn numbers that one rendered part spans, so a dialogue of any length stays in small rows.
TURNS = 256


def _other(role: Column, narrators: tuple[str, ...]) -> Column:
    """How a speaker is named in the others' perspectives."""
    return F.when(role.isin(*narrators), role).otherwise(F.concat(F.lit("user name="), role))


def _offsets(said: DataFrame, narrators: tuple[str, ...]) -> DataFrame:
    """Every part with every speaker of its dialogue, and the length of the parts before.

    Lengths are summed from counts by part and role, so no text is gathered by dialogue.
    """
    frame = len(OPEN) + len(CLOSE) + len("\n\n")
    counts = said.groupBy("dialogue", "part", "role").agg(
        F.count("*").alias("n"), F.sum(F.length("text")).alias("size"))
    sizes = counts.groupBy("dialogue", "part").agg(
        F.sum(F.col("size") + F.col("n") * (frame + F.length(_other(F.col("role"), narrators)))).alias("size"),
        F.map_from_entries(F.collect_list(F.struct("role", "n"))).alias("turns_of"))
    speakers = counts.filter(~F.col("role").isin(*narrators)).select("dialogue", F.col("role").alias("speaker")).distinct()
    own = F.coalesce(F.try_element_at("turns_of", F.col("speaker")), F.lit(0))
    shorter = F.length(_other(F.col("speaker"), narrators)) - len("assistant")
    before = Window.partitionBy("dialogue", "speaker").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.join(speakers, "dialogue").select(
        "dialogue", "part", "speaker",
        F.coalesce(F.sum(F.col("size") - own * shorter).over(before), F.lit(0)).alias("offset"))


def rotate_perspectives(turns: DataFrame, narrators: tuple[str, ...] = NARRATORS) -> DataFrame:
    """Render conversations (conv_id, turn, role, text) from every participant's side.

    Columns: conv_id, part, speaker, n_turns, rendered, mask (array of start and end in code
    points of the text to learn from), and offset (code points of the speaker's parts before
    this one). A dialogue is cut into parts of 256 turn numbers. Every part is rendered for
    every speaker of the dialogue, so a speaker's parts in order are the whole of it; who is
    silent in a part has an empty mask there. Turns come in order
    of turn, then role, then text; repeated rows count once. A null text is empty; a null role
    is the speaker ``unknown``; a null turn comes first. Rows without a conv_id belong to no
    dialogue and are each rendered alone. An empty table gives an empty result.
    """
    role = F.coalesce("role", F.lit("unknown"))
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    said = turns.select(
        F.struct("conv_id", alone.alias("alone")).alias("dialogue"), F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(0)).alias("part"),
        "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    parts = said.groupBy("dialogue", "part").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text")))
        .alias("turns"))
    each = parts.join(_offsets(said, narrators), ["dialogue", "part"])

    def head(t):
        name = F.when(t["role"] == F.col("speaker"), "assistant").otherwise(_other(t["role"], narrators))
        return F.concat(F.lit(OPEN), name, F.lit("\n"))

    lines = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), F.concat(t["text"], F.lit(CLOSE)).alias("body"),
        (t["role"] == F.col("speaker")).alias("own")))
    walked = F.aggregate(
        "lines", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["head"]) + F.length(x["body"]) + 1).alias("at"),
            F.when(x["own"], F.concat(done["mask"], F.array(F.struct(
                (done["at"] + F.length(x["head"])).alias("start"),
                (done["at"] + F.length(x["head"]) + F.length(x["body"])).alias("end")))))
            .otherwise(done["mask"]).alias("mask")))
    return each.withColumn("lines", lines).select(
        "dialogue.conv_id", "part", "speaker", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("lines", lambda x: F.concat(x["head"], x["body"], F.lit("\n"))), "").alias("rendered"),
        walked["mask"].alias("mask"), "offset")
