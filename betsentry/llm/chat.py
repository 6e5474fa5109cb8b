"""Chat formatting: every dialogue from the perspective of each of its speakers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betsentry.llm.common import saved

#: Marks around a turn. Texts cannot forge them: their own "<|" is written "< |".
START, END = "<|start|>", "<|end|>\n"

#: Turn numbers that one rendered part covers; longer dialogues go on in the next part.
PART_TURNS = 256


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Renders each dialogue once for every participant.

    ``turns`` has conv_id, turn, role and text. The participant whose view it is
    speaks as the assistant, the others as users with their names; system turns stay
    system turns and have no view of their own. ``loss_spans`` lists (start, length) in
    characters of the assistant's texts with their end mark: what the model is trained to write.

    Turns go in order of turn number (NULL first), then role and text. Numbered rows
    repeated in full count once; without a number, equal messages are all kept. A NULL role speaks as "unknown", a NULL text is empty. Turns without a
    conv_id share no dialogue: each is one of its own. Dialogues are cut at
    multiples of ``part_turns`` turn numbers, so no task gathers an unbounded one; if more than
    ``part_turns`` turns have no number, they are dealt to parts of their own, numbered below zero.
    Every part begins with the system turns of the first one, so none lacks its instructions.
    Returns conv_id, speaker, part, n_turns, text and loss_spans; other columns are ignored.
    """
    safe = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    spoken = saved(
        turns.select(
            "conv_id",
            F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("alone"),
            F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).alias("part"),
            F.struct(
                "turn",
                safe(F.coalesce(F.col("role").cast("string"), F.lit("unknown"))).alias("role"),
                safe(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"),
                F.when(F.col("turn").isNull(), F.monotonically_increasing_id()).alias("row"),
            ).alias("said"),
        ).withColumn("dialogue", F.coalesce(F.concat(F.lit("c"), F.col("conv_id").cast("string")), F.concat(F.lit("r"), F.col("alone").cast("string"))))
    )
    speakers = saved(spoken.where("said.role != 'system'").select("dialogue", F.col("said.role").alias("speaker")).distinct())
    unnumbered = spoken.where("said.turn IS NULL")
    crowded = unnumbered.groupBy("dialogue").agg(F.ceil(F.count("*") / part_turns).alias("pieces")).where("pieces > 1")
    dealt = F.coalesce(-1 - F.pmod(F.xxhash64("said.row"), F.col("pieces")), F.col("part"))
    placed = spoken.where("said.turn IS NOT NULL").unionByName(unnumbered.join(crowded, "dialogue", "left").withColumn("part", dealt).drop("pieces"))
    parts = saved(placed.groupBy("dialogue", "conv_id", "part").agg(F.sort_array(F.collect_set("said")).alias("turns")))
    # Numbered parts come before those of turns without a number.
    place = F.struct(F.col("part") < 0, F.abs("part"))
    firsts = parts.groupBy("dialogue").agg(F.count("*").alias("parts"), F.min_by("part", place).alias("first")).where("parts > 1")
    heads = parts.join(firsts, "dialogue").where("part = first").select("dialogue", "first", F.filter("turns", lambda turn: turn["role"] == "system").alias("head"))
    headed = F.when(F.col("part") != F.col("first"), F.concat("head", "turns")).otherwise(F.col("turns"))
    views = parts.join(heads, "dialogue", "left").withColumn("turns", headed).join(speakers, "dialogue")

    def head(turn: Column) -> Column:
        name = F.when(turn["role"] == F.col("speaker"), "assistant").when(turn["role"] == "system", "system")
        return F.concat(F.lit(START), F.coalesce(name, F.concat(F.lit("user name="), turn["role"])), F.lit("\n"))

    def lengthened(state: Column, turn: Column) -> Column:
        begins = state["upto"] + F.length(head(turn))
        says = F.length(turn["text"]) + len(END)
        span = F.array(F.struct(begins.alias("start"), says.alias("length")))
        spans = F.when(turn["role"] == F.col("speaker"), F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((begins + says).alias("upto"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("upto"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))
    return views.select(
        "conv_id",
        "speaker",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda turn: F.concat(head(turn), turn["text"], F.lit(END))), "").alias("text"),
        F.aggregate("turns", nothing, lengthened, lambda state: state["spans"]).alias("loss_spans"),
    )
