"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betsentry.session import ensure_checkpoint_dir

#: One word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: 64-bit words in a membership filter: at most this many small rows are broadcast.
FILTER_WORDS = 1 << 18

#: Pieces into which every key's rows are dealt before running totals are taken.
CHUNKS = 1024


def saved(df: DataFrame) -> DataFrame:
    """The frame written once to the shared checkpoint folder, so that later steps and retries read it back."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def without_white_space(text: Column) -> Column:
    """The text without its ASCII white space (space and U+0009 to U+000D)."""
    for space in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def membership_filter(hashes: DataFrame) -> DataFrame:
    """A Bloom-style filter over the column ``h``: (filter_word, filter_bits), at most ``FILTER_WORDS`` rows.

    A member's bit is always set; a stranger's bit is set by chance, so what
    passes must still be confirmed. The size does not grow with the input.
    """
    return (
        hashes.select(filter_word("h").alias("filter_word"), filter_bit("h").alias("bit"))
        .groupBy("filter_word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("filter_bits"))
    )


def filter_word(h: str) -> Column:
    return F.pmod(F.col(h), F.lit(FILTER_WORDS))


def filter_bit(h: str) -> Column:
    return F.shiftrightunsigned(F.col(h), 58).cast("int")


def running_total(rows: DataFrame, key: str, chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the key's rows that come earlier in (chunk, order).

    No task holds a whole key: totals of the key's chunks are summed first (at
    most ``CHUNKS`` rows a key), then the rows inside each chunk.
    """
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(key, chunk).agg(F.sum(value).alias("chunk_total"))
    offsets = chunks.select(key, chunk, F.coalesce(F.sum("chunk_total").over(earlier), F.lit(0)).alias("chunk_start"))
    return (
        rows.join(offsets, [key, chunk])
        .withColumn(name, F.col("chunk_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("chunk_start")
    )
