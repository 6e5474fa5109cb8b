"""Mixing sources to target weights with a low-discrepancy schedule of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from betsentry.llm.common import CHUNKS, WORD, running_total, saved

#: Equal cells of [0, 1) through which schedule points find their source.
CELLS = 4096


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id and source with the number of words (NULL text: 0), a key per source and a shuffled order.

    ``source_key`` sorts like the source's code points, with the NULL source last.
    """
    return saved(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1")).alias("source_key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Per source: its size and the words the mix aims to take from it.

    Sources in order weigh ``weights``, repeating, and split ``share`` times all
    words. No target exceeds ``most`` times its source: the excess goes to the
    other sources by weight until none is above. Sorted by how early they fill
    up, the sources before the first one that does not are full, so two running
    sums give the final level at once. The windows run over one row per source.
    """
    order = Window.orderBy("source_key")
    sources = (
        sized.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("place") + 1).cast("double"))
        .withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    )
    before = Window.orderBy("full_at", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (
        sources.withColumn("all_words", F.sum("source_size").over(everything))
        .withColumn("filled", F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0)))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (share * F.col("all_words") - F.col("filled")) / F.col("open_weight"))
        .withColumn("final", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_key", "level"))).over(everything))
    )
    # Rounding may leave no source below its limit when all are full: then each takes all it may.
    target = F.least(F.coalesce(F.col("final.level") * F.col("weight"), F.lit(float("inf"))), (most * F.col("source_size")).cast("double"))
    return level.select("source_key", "source_size", target.alias("target"))


def block_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """(slot, source_key, rank): which source's next block each slot of the mix takes.

    Slot i sits at the i-th van der Corput point (its binary digits mirrored
    behind the point); the cumulative target shares map the point to a source.
    Every stretch of the mix therefore holds the sources in their proportions.
    A source too small to be hit gets one slot at the end.
    """
    spark = targets.sparkSession
    slots = int(targets.agg(F.ceil(F.sum("target") / block_words)).first()[0] or 0)
    everything = Window.partitionBy()
    upto = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        targets.where("target >= 1")
        .withColumn("low", F.coalesce(F.sum("target").over(upto), F.lit(0.0)) / F.sum("target").over(everything))
        .withColumn("high", F.coalesce(F.lead("low").over(Window.orderBy("source_key")), F.lit(1.0)))
    )
    cells = shares.select(
        "source_key", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell")
    )
    point = F.conv(F.reverse(F.lpad(F.bin("id"), 48, "0")), 2, 10).cast("double") / float(1 << 48)
    hits = (
        spark.range(slots)
        .select(F.col("id").alias("slot"), point.alias("point"), F.floor(F.col("id") * F.lit(CHUNKS) / F.lit(max(slots, 1))).alias("chunk"))
        .withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell")
        .where("point >= low AND point < high")
        .select("source_key", "slot", "chunk", F.lit(1).cast("long").alias("one"))
    )
    hits = saved(hits)
    missed = shares.join(hits.select("source_key").distinct(), "source_key", "left_anti").select(
        "source_key", (F.lit(slots) + F.row_number().over(Window.orderBy("source_key")) - 1).alias("slot"), F.lit(CHUNKS).cast("long"), F.lit(1).cast("long")
    )
    return running_total(hits.unionAll(missed), "source_key", "chunk", ["slot"], "one", "rank").select("slot", "source_key", "rank")


def mix_sources(sized: DataFrame, targets: DataFrame, block_words: int = 1024, seed: int = 17) -> DataFrame:
    """The mix: one row per piece of a document in each slot.

    A source's documents, shuffled, form a stream that starts anew when it ends.
    As many equal blocks as the source has slots cover the first ``target`` words
    of it, so what is taken meets the target to the word. Returns slot, row,
    doc_id, source_key, pass (0 for a document's first use), first_word and
    words, for ``sized`` and ``targets`` as the functions above give them.
    """
    schedule = saved(block_schedule(targets, block_words))
    counts = schedule.groupBy("source_key").agg(F.count("*").alias("blocks"))
    wanted = saved(
        targets.join(counts, "source_key")
        .withColumn("wanted", F.floor("target"))
        .withColumn("blocks", F.least("blocks", "wanted"))
        .selectExpr("source_key", "source_size", "wanted", "wanted div blocks AS short", "wanted % blocks AS longer")
    )
    streams = running_total(
        sized.where("size > 0")
        .withColumn("shuffled", F.xxhash64("doc_id", "size", F.lit(seed)))
        .withColumn("chunk", F.pmod("shuffled", F.lit(CHUNKS))),
        "source_key",
        "chunk",
        ["shuffled", "doc_id", "size", "row"],
        "size",
        "start",
    )
    placed = (
        streams.join(wanted, "source_key")
        .withColumn("pass", F.explode(F.expr("sequence(0L, greatest(0L, (wanted - start - 1) div source_size))")))
        .withColumn("start", F.col("start") + F.col("pass") * F.col("source_size"))
        .where("start < wanted")
        .withColumn("end", F.least(F.col("start") + F.col("size"), F.col("wanted")))
    )

    def block_of(word: str) -> str:
        return f"if({word} < longer * (short + 1), ({word}) div (short + 1), longer + (({word}) - longer * (short + 1)) div short)"

    block_start = "rank * short + least(rank, longer)"
    pieces = (
        placed.withColumn("rank", F.explode(F.expr(f"sequence({block_of('start')}, {block_of('end - 1')})")))
        .withColumn("from", F.greatest("start", F.expr(block_start)))
        .withColumn("to", F.least("end", F.expr(f"{block_start} + short + if(rank < longer, 1, 0)")))
    )
    return pieces.join(schedule, ["source_key", "rank"]).select(
        "slot", "row", "doc_id", "source_key", "pass", (F.col("from") - F.col("start")).alias("first_word"), (F.col("to") - F.col("from")).alias("words")
    )
