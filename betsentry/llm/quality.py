"""Quality scores: document evidence combined with what is known of its site and section."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from betsentry.llm.common import saved
from betsentry.llm.shingles import text_slices, word_hashes

#: What the document classifier looks at, besides the words.
FEATURES = ["log_words", "word_length", "capitals", "digits", "symbols", "distinct_words", "commonest_word", "repeated_pairs"]

#: Every word counts in one of so many slots, by its hash.
SLOTS = 4096

#: Labelled documents that the classifier learns from at most.
MOST_LABELLED = 100_000

#: The classifier's weights are taken to vary around 0 with this standard deviation; what few texts tell of a word then counts little.
WEIGHT_SPREAD = 30

#: The log-odds of a text alone lie within this distance of 0: a probability of about one in a million.
MOST_ODDS = 13.8

#: A sparse vector as the machine-learning library stores it.
_SPARSE = pa.struct([("type", pa.int8()), ("size", pa.int32()), ("indices", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))])

_CODES = np.arange(256)
_KINDS = {
    "capitals": (_CODES >= 65) & (_CODES <= 90),
    "digits": (_CODES >= 48) & (_CODES <= 57),
    "symbols": np.isin(_CODES, np.frombuffer(b"!#$%&*+/<=>@\\^_`{|}~[]", np.uint8)),
}


def surface(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The FEATURES of each text, from its bytes and word hashes."""
    sizes, counts = np.maximum(np.diff(offsets), 1), np.diff(starts)
    table = np.zeros((len(sizes), len(FEATURES)))
    table[:, 0] = np.log1p(counts)
    table[:, 1] = np.log1p(sizes / np.maximum(counts, 1))
    for column, kind in enumerate(_KINDS.values(), 2):
        table[:, column] = np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / sizes
    for row, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        if b > a:
            own = np.unique(words[a:b], return_counts=True)[1]
            pairs = words[a : b - 1] * np.uint64(3) + words[a + 1 : b]
            table[row, 5:] = len(own) / np.sqrt(b - a) / 10, own.max() / (b - a), 1 - len(np.unique(pairs)) / max(len(pairs), 1)
    return table


def word_slots(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(SLOTS)).astype(np.int64)


def text_vectors(docs: DataFrame) -> DataFrame:
    """The column ``label`` of ``docs`` and ``features``: the FEATURES of each whole text, then the share of its words in every slot."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                words, starts = word_hashes(data, offsets)
                vectors = []
                for row, counts in enumerate(surface(data, offsets, words, starts)):
                    own = word_slots(words[starts[row] : starts[row + 1]])
                    slots, times = np.unique(own, return_counts=True)
                    indices = np.concatenate([np.arange(len(FEATURES)), len(FEATURES) + slots])
                    vectors.append({"type": 0, "size": len(FEATURES) + SLOTS, "indices": indices, "values": np.concatenate([counts, times / max(len(own), 1)])})
                yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array(vectors, _SPARSE)], ["label", "features"])

    schema = StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])
    return docs.select("label", "text").mapInArrow(describe, schema)


def text_scores(docs: DataFrame, keep: list[str], weights: np.ndarray, intercept: float) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``text_score``, the classifier's probability for each whole text (NULL counts as empty)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                words, starts = word_hashes(data, offsets)
                sums = np.concatenate([[0.0], np.cumsum(weights[len(FEATURES) + word_slots(words)])])[starts]
                odds = surface(data, offsets, words, starts) @ weights[: len(FEATURES)] + np.diff(sums) / np.maximum(np.diff(starts), 1) + intercept
                scores = 1 / (1 + np.exp(-np.clip(odds, -MOST_ODDS, MOST_ODDS)))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), pa.array(scores)], [*keep, "text_score"])

    types = [f"`{field.name}` {field.dataType.simpleString()}" for field in docs.select(*keep).schema]
    return docs.select(*keep, "text").mapInArrow(score, ", ".join([*types, "text_score double"]))


def fit_classifier(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic classifier of the labelled texts; zeros if the labels are not of both kinds.

    It learns from about ``most_labelled`` labelled documents at most, drawn by a
    hash of doc_id, so the labels fit in every task and only their texts are described.
    """
    rated = saved(labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("double").alias("label")))
    share = min(1.0, most_labelled / max(rated.count(), 1))
    drawn = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    known = saved(text_vectors(docs.join(F.broadcast(drawn), "doc_id")))
    texts = [row["count"] for row in known.groupBy("label").count().collect()]
    if len(texts) < 2:
        return np.zeros(len(FEATURES) + SLOTS), 0.0
    model = LogisticRegression(regParam=1 / (WEIGHT_SPREAD**2 * sum(texts)), maxIter=100, standardization=False).fit(known)
    return model.coefficients.toArray(), model.intercept


def shrunken_rates(groups: DataFrame, prior: Column, name: str) -> DataFrame:
    """Adds ``name``: each group's rate of good documents, drawn towards ``prior`` where it has few.

    ``groups`` has documents, good and good_squares (sums of the documents'
    probabilities and their squares). Rates are taken to vary between groups as a beta distribution;
    the weight of its mean, in documents, follows from how much more the groups'
    rates differ than chance explains.
    """
    rate = F.col("good") / F.col("documents")
    noise = F.greatest(F.col("good_squares") / F.col("documents") - rate * rate, F.lit(1e-6)) / F.col("documents")
    spread = groups.agg(
        F.sum(F.col("documents") * ((rate - prior) * (rate - prior) - noise)).alias("between"),
        F.sum(F.col("documents") * prior * (1 - prior)).alias("most"),
    ).first()
    between = max(spread["between"] or 0.0, 1e-4 * (spread["most"] or 1.0), 1e-12)
    weight = max((spread["most"] or 1.0) / between - 1, 1.0)
    return groups.withColumn(name, (F.col("good") + weight * prior) / (F.col("documents") + weight))


def score_quality(docs: DataFrame, labels: DataFrame, site: str, section: str) -> DataFrame:
    """The probability that each document is good, from its text, its site and its section.

    A logistic classifier learns from the words and the look of the labelled texts (``labels``: doc_id, quality 0 or 1; several
    labels of a document are averaged, NULL ones ignored). Its probabilities, summed over all documents of a
    site (column ``site``) and of each section in it, give posteriors that shrink
    sparse sections towards their site and sparse sites towards the whole. A
    document's log-odds are the classifier's plus those by which its section differs from the whole.

    Returns per row of ``docs``: doc_id, text_score, site_rate, section_rate, quality_score and good (score of at
    least 0.5). NULL sites and sections are groups of their own. If the labels are not of both kinds, all texts score 0.5.
    """
    named = docs.select(
        "doc_id",
        "text",
        F.coalesce(F.concat(F.lit("0"), F.col(site).cast("string")), F.lit("1")).alias("site"),
        F.coalesce(F.concat(F.lit("0"), F.col(section).cast("string")), F.lit("1")).alias("section"),
    )
    scored = saved(text_scores(named, ["doc_id", "site", "section"], *fit_classifier(named, labels)))

    sums = (F.count("*").alias("documents"), F.sum("text_score").alias("good"), F.sum(F.col("text_score") * F.col("text_score")).alias("good_squares"))
    sections = saved(scored.groupBy("site", "section").agg(*sums))
    sites = sections.groupBy("site").agg(*(F.sum(c).alias(c) for c in ("documents", "good", "good_squares")))
    overall = sections.agg(F.sum("good") / F.sum("documents")).first()[0] or 0.5
    sites = saved(shrunken_rates(sites, F.lit(overall), "site_rate").select("site", "site_rate"))
    rates = saved(shrunken_rates(saved(sections.join(sites, "site")), F.col("site_rate"), "section_rate").select("site", "section", "site_rate", "section_rate"))

    odds = lambda p: F.log(p / (1 - p))
    total = odds(F.col("text_score")) + odds(F.col("section_rate")) - odds(F.lit(overall))
    score = 1 / (1 + F.exp(-total))
    return scored.join(rates, ["site", "section"]).select("doc_id", "text_score", "site_rate", "section_rate", score.alias("quality_score"), (score >= 0.5).alias("good"))
