"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betsentry.llm.common import filter_bit, filter_word, membership_filter, saved, without_white_space

#: Characters of the normalised text that the second level hashes.
PREFIX_CHARS = 256


def mark_duplicates(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), marked with its group of equal texts.

    Texts are equal when they are identical without ASCII white space; NULL
    counts as empty. Rows are grouped by the length of that text, then by a hash
    of its prefix; only groups that still have several rows have their full
    content hashed and compared. Those groups reach the reading tasks as a filter of
    bounded size, so no text is shuffled. ``digest_all`` also hashes the other
    texts, for callers that report the digest of each document.

    Returns doc_id, text_sha256 (NULL where the full content was not needed),
    keep_id, group_size and kept. The row with the longest original text stays,
    then the one with the smallest doc_id (NULL last); of rows that repeat in
    full, exactly one is marked as kept. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select("doc_id", F.length(text).alias("chars"), without_white_space(text).alias("bare"))
    sketched = read.select(
        "doc_id",
        "chars",
        "bare",
        F.length("bare").alias("length"),
        F.xxhash64(F.length("bare"), F.substring("bare", 1, PREFIX_CHARS)).alias("h"),
    )

    cheap = saved(sketched.select("length", "h"))
    lengths = cheap.groupBy("length").count().where("count > 1").select("length")
    prefixes = cheap.join(lengths, "length", "left_semi").groupBy("h").count().where("count > 1")

    survives = F.coalesce(F.getbit("filter_bits", filter_bit("h")), F.lit(0)) == 1
    hashed = (
        sketched.withColumn("filter_word", filter_word("h"))
        .join(F.broadcast(membership_filter(prefixes)), "filter_word", "left")
        .select(
            "doc_id",
            "chars",
            survives.alias("candidate"),
            (F.sha2("bare", 256) if digest_all else F.when(survives, F.sha2("bare", 256))).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    rows = saved(hashed)

    best = F.min(F.struct((-F.col("chars")).alias("longest"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = saved(
        rows.where("candidate")
        .groupBy("text_sha256")
        .agg(F.count("*").alias("copies"), best.alias("best"))
        .where("copies > 1")
        .select(F.col("text_sha256").alias("digest"), "copies", "best.doc_id", "best.row")
        .toDF("digest", "copies", "best_id", "best_row")
    )
    # The other rows have no copy; their own numbers keep them from meeting in one task.
    key = F.when(F.col("candidate"), F.col("text_sha256")).otherwise(F.col("row").cast("string"))
    return rows.join(groups, key == groups["digest"], "left").select(
        "doc_id",
        "text_sha256",
        F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.col("digest").isNull() | (F.col("row") == F.col("best_row"))).alias("kept"),
    )
