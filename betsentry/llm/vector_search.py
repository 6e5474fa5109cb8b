"""Exact top-k search by inner product: columnar branch and bound."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betsentry.llm.common import saved

#: Vectors and queries that meet in one task.
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 1024

#: Dimensions whose products are summed before the next round of pruning.
DIMENSIONS = 16

#: Squares of larger numbers leave the range of doubles; blocks with such numbers are searched without pruning.
LARGEST = 1e150

#: Stands for a missing vec_id: it loses every tie.
NO_ID = 2**63 - 1


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, query, vector) of the usable rows: components floor(``scale`` * x), as doubles.

    Vectors that are NULL, empty, or hold a component that is NULL or, once scaled, not finite are left out.
    """

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, vectors = [], []
            for vector in batch.column("embedding"):
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if vector.is_valid else np.empty(0)
                values = np.floor(scale * values)
                keep.append(bool(len(values)) and bool(np.isfinite(values).all()))
                if keep[-1]:
                    vectors.append(values.tobytes())
            left = batch.select(["vec_id", "query"]).filter(pa.array(keep, pa.bool_()))
            yield pa.RecordBatch.from_arrays([*left.columns, pa.array(vectors, pa.binary())], ["vec_id", "query", "vector"])

    return rows.mapInArrow(scaled, "vec_id long, query boolean, vector binary")


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    parts = [np.frombuffer(v, np.float64) for v in vectors]
    full = np.zeros((len(parts), max(map(len, parts), default=0)))
    for row, part in zip(full, parts):
        row[: len(part)] = part
    return full


def whole_products(query: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The exact products of a query with each column, as the nearest 64-bit numbers. Equal columns are multiplied once."""
    distinct, place = np.unique(columns, axis=1, return_inverse=True)
    whole = [int(x) for x in query]
    products = [sum(a * int(b) for a, b in zip(whole, column)) for column in distinct.T]
    return np.array([min(max(x, -(2**63)), 2**63 - 1) for x in products], np.int64)[place.ravel()]


def best_products(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its number, the places of its k best vectors, and their exact products.

    The vectors lie column by column. After each block of dimensions, what the
    rest can still add or take is at most the product of the two remaining lengths;
    vectors whose upper bound is below the k-th best lower bound are dropped and
    the others move together. Where numbers are too large for exact doubles, the bounds
    also allow for rounding, and only what is left is multiplied in whole numbers. ``own``
    and ``rows`` number the rows, so that a query does not find itself; ties go to the smaller of ``ids``.
    """
    size = max(queries.shape[1], vectors.shape[1])
    queries = np.pad(queries, ((0, 0), (0, size - queries.shape[1])))
    columns = np.ascontiguousarray(np.pad(vectors, ((0, 0), (0, size - vectors.shape[1]))).T)
    # Doubles hold every sum exactly below 2**53; beyond, Python's integers do.
    largest = float(np.abs(queries).max(initial=0)), float(np.abs(columns).max(initial=0))
    exact = largest[0] * largest[1] * size < 2**53
    rounding = np.zeros(columns.shape[1]) if exact else np.sqrt((columns**2).sum(axis=0)) * size * 2.0**-50
    cuts = list(range(0, size, DIMENSIONS))
    rest = [np.sqrt((columns[cut:] ** 2).sum(axis=0)) for cut in cuts[1:]] + [np.zeros(columns.shape[1])]
    first = queries[:, :DIMENSIONS] @ columns[:DIMENSIONS]
    for number, query in enumerate(queries):
        left = np.flatnonzero(rows != own[number])
        sums = first[number, left]
        for step, cut in enumerate(cuts):
            if step:
                sums = sums + query[cut : cut + DIMENSIONS] @ columns[cut : cut + DIMENSIONS, left]
            error = 0.0 if exact else np.sqrt((query**2).sum()) * rounding[left]
            bound = np.sqrt((query[cut + DIMENSIONS :] ** 2).sum()) * rest[step][left] * (1 + 1e-9) + error
            if max(largest) < LARGEST and len(left) > k:
                low = np.partition(sums - bound, len(left) - k)[len(left) - k]
                # Scores beyond 64 bits count as equal.
                low = min(low, 2.0**63) if low > -(2.0**63) else -np.inf
                alive = sums + bound >= low - 1e-6 * abs(low) if np.isfinite(low) else np.ones(len(left), bool)
                left, sums = left[alive], sums[alive]
        if not exact:
            sums = whole_products(query, columns[:, left])
        scores = sums.astype(np.int64)
        order = np.lexsort((ids[left], ~scores))[:k]
        yield number, left[order], scores[order]


def top_k(rows: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` best inner products of every query with every other row.

    ``rows`` has vec_id and embedding; ``is_query`` says which rows ask. Vectors are
    turned into whole numbers floor(``scale`` * x). Vectors and queries are dealt
    into blocks; each pair of blocks is searched in one task and gives at most ``k`` rows a query.
    Repeated rows are rows of their own; a missing vec_id loses ties; scores
    beyond 64 bits become the nearest such number. Returns query_id, rank (from 1), vec_id and score.
    """
    asked = rows.select(F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("query"), "embedding")
    vectors = saved(whole_vectors(asked, scale).withColumn("row", F.monotonically_increasing_id()))
    counts = vectors.agg(F.count("*").alias("all"), F.count_if("query").alias("queries")).first()
    blocks, query_blocks = (max(1, -(-n // size)) for n, size in ((counts["all"], VECTOR_BLOCK), (counts["queries"], QUERY_BLOCK)))
    dealt = F.xxhash64("row")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = vectors.drop("query").withColumn("block", F.pmod(dealt, F.lit(blocks)).cast("int")).withColumn("query_block", each(query_blocks))
    queries = vectors.where("query").drop("query").withColumn("query_block", F.pmod(dealt, F.lit(query_blocks)).cast("int")).withColumn("block", each(blocks))

    def search(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(found):
            ids = found["vec_id"].fillna(NO_ID).to_numpy(np.int64) if found["vec_id"].hasnans else found["vec_id"].to_numpy(np.int64)
            rows, own, names = found["row"].to_numpy(), asking["row"].to_numpy(), asking["vec_id"].to_numpy()
            for number, places, scores in best_products(matrix(asking["vector"]), own, matrix(found["vector"]), rows, ids, k):
                out += [(own[number], names[number], ids[place], score) for place, score in zip(places, scores)]
        return pd.DataFrame(out, columns=["row", "query_id", "vec_id", "score"])

    near = queries.groupBy("query_block", "block").cogroup(candidates.groupBy("query_block", "block")).applyInPandas(search, "row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.when(F.col("vec_id") != NO_ID, F.col("vec_id")).alias("vec_id"), "score")
