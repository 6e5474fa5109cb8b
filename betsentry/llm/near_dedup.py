"""Near duplicates: fast similarity sketches, banding, and links confirmed on full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betsentry.llm.common import filter_bit, filter_word, membership_filter, saved
from betsentry.llm.shingles import mixed, shingle_sets, text_slices

#: Sketch coordinates per band. Half as similar sets share a band of eight once in 250 bands.
BAND_ROWS = 8

#: The chance at which a pair just similar enough may share no band.
MISSED = 1e-6

#: Sets on either side that one task compares.
BLOCK = 1024

#: Bytes of text worked on at a time (one document at least).
SLICE_BYTES = 1_000_000

#: Stands for a missing doc_id while rows are joined.
NO_ID = -(2**63)


def similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """A sketch of ``size`` coordinates per set (empty sets give a row without meaning).

    In every round each element falls into one bin, which keeps the smallest
    (round, hash). The first ``size`` rounds choose the bin by hash; round
    ``size + b`` sends everything to bin b, so each bin is filled in the end.
    Large sets stop after a few rounds. Two sets agree in a coordinate with
    probability equal to their similarity, with deviations as small as for
    independent coordinates.
    """
    empty = np.uint64(2**64 - 1)
    sketches = np.full(len(sets) * size, empty)
    elements = np.concatenate([*sets, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    low = np.uint64(2**32 - 1)
    salts = mixed(np.arange(1, 2 * size + 1, dtype=np.uint64))
    for turn in range(2 * size):
        h = mixed(elements + salts[turn : turn + 1])
        bins = ((h & low) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(sketches, owner * size + bins, (np.uint64(turn) << np.uint64(32)) | (h >> np.uint64(32)))
        open_ = (sketches.reshape(-1, size) == empty).any(axis=1)
        going = open_[owner]
        if not going.any():
            break
        if not going.all():
            elements, owner = elements[going], owner[going]
    return sketches.reshape(-1, size)


def band_count(percent: int) -> int:
    """Bands with which a pair of this similarity shares none with a chance of ``MISSED`` at most."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def sketched(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """Per document: set size, a 128-bit identity of the set, and one key per band."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(data, offsets, words)
                coordinates = similarity_sketches(sets, bands * BAND_ROWS).reshape(-1, bands, BAND_ROWS)
                keys = np.zeros(coordinates.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    keys = mixed(keys + coordinates[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([len(x) for x in sets], pa.int64()),
                        *(pa.array(_identity(sets, salt)) for salt in (1, 2)),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.view(np.int64).ravel()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
    )


def _identity(sets: list[np.ndarray], salt: int) -> np.ndarray:
    return np.array([mixed(x + np.uint64(salt)).sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)


def with_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document (id, text): the identity of its shingle set and the set as sorted 64-bit hashes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text", SLICE_BYTES):
                sets = shingle_sets(data, offsets, words)
                identities = [pa.array(_identity(sets, salt)) for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), *identities, pa.array([x.tobytes() for x in sets], pa.binary())], ["id", "set_a", "set_b", "hashes"]
                )

    return docs.select("id", "text").mapInArrow(build, "id long, set_a long, set_b long, hashes binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets have 100 * intersection >= percent * union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("hashes_a"), batch.column("hashes_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.searchsorted(y, x)
                common = int((y[np.minimum(both, len(y) - 1)] == x).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = lambda side: sets.select(F.col("node").alias(side), F.col("hashes").alias(f"hashes_{side}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").select("a", "b", "hashes_a", "hashes_b").mapInArrow(compare, "a long, b long")


def fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges (node, to): their number and two sums of hashes."""
    mixed_up = [F.bit_xor(F.xxhash64("node", "to", F.lit(salt))) for salt in (1, 2)]
    return tuple(edges.agg(F.count("*"), *mixed_up).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node (a, b) can reach.

    Alternating star contraction: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows, until all hang directly
    below their component's smallest node. No step gathers a component in one task.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    before, now = None, fingerprint(edges)
    while now != before and now[0]:
        both = edges.unionAll(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = saved(both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
        edges = saved(small.where("node != to").distinct())
        before, now = now, fingerprint(edges)
    return edges.withColumnRenamed("to", "component")


def links_past_hubs(around: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of components (a, b) with a link between them, among the nodes that met the same hub.

    ``around`` has hub, node and component, each hub among its own nodes. Nodes outside the hub's component are compared
    with all others of that hub, in blocks of ``BLOCK`` on either side. Pairs are counted
    inside the tasks and never become rows; a node gives one pair per component that it reaches.
    """
    home = around.where("hub = node").select("hub", F.col("component").alias("home"))
    marked = saved(around.join(home, "hub").withColumn("asks", F.col("component") != F.col("home")).drop("home"))
    sizes = marked.groupBy("hub").agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).where("asking > 0")
    full = marked.join(sizes, "hub").join(sets, "node").withColumn("part", F.xxhash64("node"))
    side = lambda count: F.ceil(F.col(count) / BLOCK)
    every = lambda count: F.explode(F.sequence(F.lit(1).cast("long"), side(count)))
    columns = ["hub", "component", "hashes"]
    members = full.select(*columns, F.lit(False).alias("asks"), (F.pmod("part", side("all")) + 1).alias("x"), every("asking").alias("y"))
    asking = full.where("asks").select(*columns, "asks", every("all").alias("x"), (F.pmod("part", side("asking")) + 1).alias("y"))

    def compare(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy().astype(bool)
        reached = group.column("component").to_numpy()
        own = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("hashes")]
        there = np.flatnonzero(~asks)
        out = set()
        if len(there):
            lengths = np.array([len(own[i]) for i in there])
            known, places = np.unique(np.concatenate([own[i] for i in there]), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            for i in np.flatnonzero(asks).tolist():
                at = np.minimum(np.searchsorted(known, own[i]), len(known) - 1)
                shared = np.zeros(len(known), np.int64)
                shared[at[known[at] == own[i]]] = 1
                common = np.add.reduceat(shared[places], starts)
                alike = (100 * common >= percent * (len(own[i]) + lengths - common)) & (reached[there] != reached[i])
                out |= {(reached[i], other) for other in np.unique(reached[there][alike])}
        a, b = zip(*out) if out else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.unionAll(asking).groupBy("hub", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose shingle sets are similar, for whole texts.

    ``docs`` has doc_id and text; other columns are ignored. Two documents are
    linked when 100 * intersection >= ``percent`` * union of their sets of
    ``words``-word shingles (A-Z lower-cased). Texts without words are linked
    with nothing. Equal sets are merged first. In each of its bands every set
    then meets one hub, the band's smallest member. Two similar sets meet a common hub; if they
    are not linked through it, they are compared with all that met it.

    Returns per row: doc_id, n_shingles, component_id (the smallest doc_id of the
    group; rows without a doc_id give none) and kept (doc_id = component_id; of
    repeated rows all are). A row without a doc_id stays only if its group has none.
    """
    rows = saved(sketched(docs, words, band_count(percent)).withColumn("row", F.monotonically_increasing_id()))
    id_or_none = F.coalesce("doc_id", F.lit(NO_ID))
    classes = saved(
        rows.where("n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id"), F.min(id_or_none).alias("id"))
    )
    members = saved(rows.join(classes, ["set_a", "set_b"], "left").select("row", "doc_id", "n_shingles", "node", "keys"))
    keyed = members.where("row = node").select("node", F.explode("keys").alias("h"))
    buckets = saved(keyed.groupBy("h").agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1").select("h", "hub"))
    passing = F.getbit("filter_bits", filter_bit("h")) == 1
    in_buckets = keyed.withColumn("filter_word", filter_word("h")).join(F.broadcast(membership_filter(buckets)), "filter_word").where(passing)
    met = in_buckets.select("h", "node").join(buckets, "h").where("hub != node")
    pairs = saved(met.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct())

    compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = saved(compared.join(classes, "node").select("node", "set_a", "set_b", "id"))
    near_texts = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.col("text").cast("string").alias("text"))
        .withColumn("h", F.xxhash64("id"))
        .withColumn("filter_word", filter_word("h"))
        .join(F.broadcast(membership_filter(wanted.select(F.xxhash64("id").alias("h")))), "filter_word")
        .where(passing)
    )
    found = with_sets(near_texts, words).join(wanted.drop("id"), ["set_a", "set_b"])
    sets = saved(found.select("node", "hashes").dropDuplicates(["node"]))

    links = saved(confirmed(pairs, sets, percent))
    groups = components(links)
    hubs = pairs.select(F.col("a").alias("hub"), F.col("a").alias("node")).distinct()
    around = pairs.toDF("hub", "node").unionAll(hubs).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    joined = components(links_past_hubs(saved(around), sets, percent)).toDF("component", "final")

    placed = classes.join(groups, "node", "left").select("node", "least_id", F.coalesce("component", "node").alias("component"))
    ids = saved(placed.join(joined, "component", "left").select("node", "least_id", F.coalesce("final", "component").alias("component")))
    least = ids.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = ids.join(least, "component").select(F.col("node").alias("key"), "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    # Rows without words belong to no class; keys of their own keep them from meeting in one task.
    keys = members.select("doc_id", "n_shingles", "node", F.coalesce("node", -F.col("row") - 1).alias("key"))
    return keys.join(named, "key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
