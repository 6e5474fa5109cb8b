"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on every document that the
stages before it kept. ``run`` writes each result to the shared checkpoint
folder and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betsentry.llm import exact_dedup, language_id, mixing, near_dedup, packing
from betsentry.llm.common import filter_bit, filter_word, membership_filter, saved, without_white_space
from betsentry.llm.queries import MIX_SHARE, MOST_PASSES, SOURCE_WEIGHTS
from betsentry.session import fresh_dir, read_table


#: Rows sent to Python at a time: whole texts and shingle sets can be long.
ARROW_ROWS = 2000

#: Pieces packed by one task. They carry their token ids, about 4 kB each.
PACKED_AT_ONCE = 5000


def send_few_rows(spark: SparkSession) -> None:
    """Limits the session's batches to Python to ``ARROW_ROWS``, so that a worker never holds many long rows."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, str(min(ARROW_ROWS, int(spark.conf.get(name)))))


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fit no language of the labelled ones, or have no letter.

    Without labelled documents there is nothing to judge by, and all stay.
    """
    send_few_rows(spark)
    models = language_id.train(docs)
    if not models.languages:
        return docs
    # Under other names, no column of the documents can clash with those that the prediction adds.
    inner = {name: name if name == "text" else f"document_{name}" for name in docs.columns}
    found = language_id.identify(docs.withColumnsRenamed(inner), models, list(inner.values()))
    return found.where("NOT rejected").select(*(F.col(f"`{new}`").alias(name) for name, new in inner.items()))


def split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents whose doc_id is surely not among ``ids``, and the others, few of which are not.

    A filter of bounded size tells them apart, so only the others ever need a shuffle.
    """
    known = membership_filter(ids.select(F.xxhash64("doc_id").alias("h"))).toDF("id_filter_word", "id_filter_bits")
    own = docs.withColumn("id_filter_hash", F.xxhash64("doc_id")).join(F.broadcast(known), filter_word("id_filter_hash") == F.col("id_filter_word"), "left")
    maybe = F.coalesce(F.getbit("id_filter_bits", filter_bit("id_filter_hash")), F.lit(0)) == 1
    return own.where(~maybe).select(*docs.columns), own.where(maybe).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts; of rows repeated in full, one."""
    hashed = exact_dedup.mark_duplicates(docs).where("text_sha256 IS NOT NULL")
    marked = hashed.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("stays"), F.count("*").alias("rows"))
    decided = saved(marked.where("NOT stays OR rows > 1"))
    rest, maybe = split_by_id(docs, decided)
    digest = F.sha2(without_white_space(F.coalesce(F.col("text"), F.lit(""))), 256)
    own = maybe.withColumn("own_copy", F.struct("doc_id", digest.alias("text_sha256")))
    named = decided.select(F.struct("doc_id", "text_sha256").alias("decided_copy"), "stays")
    same = own["own_copy"] == named["decided_copy"]
    repeated = own.join(named.where("stays"), same, "left_semi").dropDuplicates(["own_copy"])
    return rest.unionAll(own.join(named, same, "left_anti").select(*docs.columns)).unionAll(repeated.select(*docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates (five-word shingles, 80 %).

    Texts that share a doc_id are decided together: they stay if one of them does.
    """
    send_few_rows(spark)
    marked = near_dedup.near_duplicates(docs, words=5, percent=80).groupBy("doc_id").agg(F.max("kept").alias("stays"))
    dropped = saved(marked.where("NOT stays").select("doc_id"))
    rest, maybe = split_by_id(docs, dropped)
    return rest.unionAll(maybe.join(dropped.toDF("dropped_id"), F.col("doc_id").eqNullSafe(F.col("dropped_id")), "left_anti"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of the mix.

    Documents enter whole: once for every pass over their source in which the mix takes at least half of their words.
    Rows that repeat in full enter equally often, rounded up.
    """
    identity = F.struct("doc_id", F.xxhash64("text").alias("text_hash"), F.length("text").alias("chars"))
    sized = mixing.sized_documents(docs.withColumn("doc_id", identity))
    targets = saved(mixing.source_targets(sized, SOURCE_WEIGHTS, MIX_SHARE, MOST_PASSES))
    passes = mixing.mix_sources(sized, targets).groupBy("row", "pass").agg(F.sum("words").alias("taken"))
    uses = passes.join(sized.select("row", "size"), "row").where("2 * taken >= size").groupBy("row").agg(F.count("*").alias("uses"))
    per_text = sized.join(uses, "row").groupBy(F.col("doc_id").alias("used_text")).agg(F.avg("uses").alias("uses"))
    times = per_text.select("used_text", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil("uses"))).alias("use"))
    return docs.join(times, identity == F.col("used_text")).select(*(docs[name] for name in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every piece of a tokenised document with its token ids and its place in training sequences of 2048 tokens."""
    send_few_rows(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_pieces(packing.token_pieces(docs, ranks), group_pieces=PACKED_AT_ONCE)


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed sequences."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
