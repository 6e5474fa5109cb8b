"""How text filters overlap: what each one removes in every order in which they can be applied.

Documents are counted by the set of filters that they fail. From these counts
follow the removals of every coalition of filters, and from those the figures
of every step of every order: a step removes what its filter and the earlier
ones remove together, less what the earlier ones remove alone.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from betsentry.llm.common import saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: The last filter drops documents whose text also stands under a smaller doc_id.
FILTERS = "ABCDE"


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each filter but the last: too short, too repetitive, too many capitals, holds a mark-up sign."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per ``part`` (lang) and set of failed filters, ``failed``, as bits: documents, good_documents, toxic_documents.

    ``docs`` has doc_id, text and lang; NULL texts and languages count as empty.
    ``labels`` has doc_id, quality and toxic; a document is good or toxic if any
    of its labels says 1. Of equal texts, the one with the smallest doc_id (NULL
    last; of rows that share it, one) passes the last filter. Rows of one set
    may be spread over several rows of the result, some with negative counts:
    only their sums have a meaning. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text))]
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flag = lambda name: F.coalesce(F.col(name), F.lit(False)).alias(name)
    facts = saved(read.join(marks, read["doc_id"] == marks["labelled"], "left").select(*read.columns, flag("good"), flag("toxic")))

    kind = ["part", "failed", "good", "toxic"]
    first = facts.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *kind)).alias("first"))
    everything = facts.groupBy(kind).agg(F.count("*").alias("n"))
    firsts = saved(first.select("first.*").groupBy(kind).agg(F.count("*").alias("n")))
    repeats = F.col("failed").bitwiseOR(F.lit(1 << len(bits)))
    counted = (
        everything.withColumn("failed", repeats)
        .unionByName(firsts.withColumn("failed", repeats).withColumn("n", -F.col("n")))
        .unionByName(firsts)
    )
    only = lambda name: F.when(F.col(name), F.col("n")).otherwise(0)
    return counted.select("part", "failed", F.col("n").alias("documents"), only("good").alias("good_documents"), only("toxic").alias("toxic_documents"))


def shapley_weights(players: int) -> list[list[int]]:
    """Per player and coalition (as bits): the factor of the coalition's value in players! times the player's Shapley value.

    The Shapley values are the shares whose sums come closest to the values of
    all coalitions, under the Shapley kernel's weights, and whose total is the
    value of all players together. The normal equations of this least-squares
    problem, with that condition as a further row, are solved in fractions.
    The empty coalition is worth nothing.
    """
    everyone = 2**players - 1
    rows = [[Fraction(0)] * (players + 1 + 2**players) for _ in range(players + 1)]
    for coalition in range(1, everyone):
        size = coalition.bit_count()
        weight = Fraction(players - 1, comb(players, size) * size * (players - size))
        members = [i for i in range(players) if coalition >> i & 1]
        for i in members:
            rows[i][players + 1 + coalition] += weight
            for j in members:
                rows[i][j] += weight
    for i in range(players):
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][players + 1 + everyone] = Fraction(1)

    for i in range(players + 1):
        pivot = next(k for k in range(i, players + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(players + 1):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [[int(factorial(players) * x) for x in row[players + 1 :]] for row in rows[:players]]


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per part, order of the filters and step: what the step keeps and removes.

    ``counts`` is as :func:`count_failures` gives it, with one bit per letter of
    ``filters``. Returns part, filter_order, step (from 1), kept, removed,
    redundant (failing this filter, but removed earlier), unique_fails (failing
    no other), good_lost, toxic_lost, and shapley: the filter's removals summed
    over all orders. Without documents there are no parts and no rows.
    """
    everyone = 2 ** len(filters) - 1
    removals = lambda name: F.array(
        *[F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(name))), F.lit(0)) for s in range(everyone + 1)]
    )
    names = ["documents", "good_documents", "toxic_documents"]
    tabulated = counts.groupBy("part").agg(F.sum("documents").alias("total"), *[removals(name).alias(name) for name in names])
    shares = [
        sum((F.col("documents")[s] * w for s, w in enumerate(weights) if w), F.lit(0).cast("long")) for weights in shapley_weights(len(filters))
    ]
    orders = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(filters)]))
    steps = (
        tabulated.withColumn("shares", F.array(*shares))
        .withColumn("filter_order", orders)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    )
    place = F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    earlier = sum((F.when(F.instr("filter_order", name) < F.col("step"), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    steps = steps.withColumns({"place": place, "earlier": earlier}).withColumn("own", F.expr("shiftleft(1, place)"))
    so_far = F.col("earlier") + F.col("own")
    lost = lambda name: F.col(name)[so_far] - F.col(name)[F.col("earlier")]
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.col("documents")[so_far]).alias("kept"),
        lost("documents").alias("removed"),
        (F.col("documents")[F.col("own")] - lost("documents")).alias("redundant"),
        (F.col("documents")[everyone] - F.col("documents")[everyone - F.col("own")]).alias("unique_fails"),
        lost("good_documents").alias("good_lost"),
        lost("toxic_documents").alias("toxic_lost"),
        F.col("shares")[F.col("place")].alias("shapley"),
    )
