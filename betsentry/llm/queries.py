"""The corpus operators applied to whole tables of a data folder.

Each function takes (spark, data_dir) and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betsentry.llm import (
    chat, exact_dedup, filter_audit, html_text, infilling, language_id, licenses, mixing, near_dedup, packing, piece_encoding, quality, vector_search,
)
from betsentry.llm.common import saved
from betsentry.session import read_table

#: Weights that the sources take in turn, in the order of their names.
SOURCE_WEIGHTS = (5, 2, 1)

#: The mix holds this many times the words of all documents.
MIX_SHARE = 1.5

#: Times that a source may be used at most.
MOST_PASSES = 2


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, and how many of them a weighted mix of the sources takes (repeats counted)."""
    sized = mixing.sized_documents(read_table(spark, data_dir, "documents"))
    targets = saved(mixing.source_targets(sized, SOURCE_WEIGHTS, MIX_SHARE, MOST_PASSES))
    taken = mixing.mix_sources(sized, targets).groupBy("row").agg(F.sum("words").alias("taken"))
    return (
        sized.join(taken, "row", "left")
        .join(targets, "source_key")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of equal texts it belongs to, whether it stays, and the digest of its text."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"), digest_all=True).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per piece of a tokenised document: its place in a training sequence of at most 2048 tokens.

    ``tokenizers`` is the folder of vocabulary files (by default the one that TOKENIZER_DIR names).
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), ranks, keep_ids=False)
    return packing.pack_pieces(pieces)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of 3-word shingles and the group of documents at least 85 % similar to a member."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def held_out() -> Column:
    """Whether a document is kept out of training: a quarter of all, by the CRC-32 of its doc_id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 4 == 2


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language of its whole text, by models that learn from the documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    models = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs, models, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page: the text of its article, without the site's template."""
    texts = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector by vec_id: the five others with the highest inner product."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dialogue and participant: the dialogue as that participant's training text, with the spans to learn."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document and license: a notice of that license in the text."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely it is good, by its text, its source and the source's section in its language."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), "source", "lang")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, order of five text filters and step: the documents that the step keeps, removes and loses."""
    counts = filter_audit.count_failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_audit.audit_orders(counts)


def encoded_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: the number and digest of its sentencepiece ids, and the digest of the text that they decode to.

    ``tokenizers`` is the folder of vocabulary files (by default the one that TOKENIZER_DIR names).
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = piece_encoding.encode(read_table(spark, data_dir, "documents"), model)
    return piece_encoding.decode(tokens, model).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how it was cut and rearranged for infilling, and digests of the result and of the text rebuilt from it."""
    made = infilling.fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
