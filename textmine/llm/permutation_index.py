"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order of its nearest pivots and posted to the
inverted file of each. For a query, the vectors that share pivots with it are
ranked by the footrule distance between the two orders, and the best of them
by true distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from textmine.llm.vectors import matrix, usable

BLOCK_ROWS = 16_384


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` nearest pivots of each vector, nearest first."""
    far = (pivots * pivots).sum(axis=1) - 2 * vectors @ pivots.T
    some = np.argpartition(far, length - 1, axis=1)[:, :length]
    return np.take_along_axis(some, np.argsort(np.take_along_axis(far, some, axis=1), axis=1), axis=1)


def search_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 pivots: np.ndarray, length: int, rerank: int, k: int):
    """Per query the numbers of its ``k`` nearest rows and their distances.
    ``ids`` ascend; a query's own row (id in ``own``) is no candidate."""
    posted = pivot_order(vectors, pivots, length)
    order = np.argsort(posted, axis=None, kind="stable")
    files = np.searchsorted(posted.ravel()[order], np.arange(len(pivots) + 1))
    row, place = np.divmod(order, length)
    for query, me, asked in zip(queries, own, pivot_order(queries, pivots, length)):
        spans = [slice(files[p], files[p + 1]) for p in asked]
        # The footrule distance, less that of two orders without a common pivot.
        nearer = np.concatenate([length - np.maximum(i, 0) - place[s] + 2 * np.minimum(i, place[s])
                                 for i, s in enumerate(spans)])
        score = np.bincount(np.concatenate([row[s] for s in spans]), nearer, minlength=len(vectors))
        score[ids == me] = -1
        if len(score) > rerank:
            cut = np.partition(score, -rerank)[-rerank]
            best = np.concatenate((np.flatnonzero(score > cut), np.flatnonzero(score == cut)))[:rerank]
        else:
            best = np.arange(len(score))
        best = np.sort(best[score[best] >= 0])
        away = np.sqrt(((vectors[best] - query) ** 2).sum(axis=1))
        first = np.argsort(away, kind="stable")[:k]
        yield best[first], away[first]


def nearest_vectors(vectors: DataFrame, every: int = 100, k: int = 10, pivots: int = 256,
                    length: int = 64, rerank: int = 4096, seed: int = 11) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each vector whose id is divisible
    by ``every``, the ``k`` nearest others by Euclidean distance in double
    precision, nearest first and ties to the smaller id.

    All rows are indexed, in blocks of about ``BLOCK_ROWS``; ``rerank`` rows a
    block are compared by true distance, so recall does not fall as the table
    grows. Pivots are ``pivots`` vectors drawn by a hash of the id. Vectors that
    are null, zero, or hold null or non-finite components take no part; those
    of different length are no neighbours.
    """
    valid = (vectors.where(usable("embedding"))
             .select("vec_id", "embedding", F.size("embedding").alias("width")))
    shape = valid.agg(F.count("*"), F.count_if(F.col("vec_id") % every == 0)).first()
    blocks, teams = (max(1, -(-n // BLOCK_ROWS)) for n in shape)
    drawn = (valid.withColumn("n", F.row_number().over(
        Window.partitionBy("width").orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id")))
        .where(F.col("n") <= pivots).select("width", "embedding").toPandas())
    chosen = {w: matrix(part["embedding"]) for w, part in drawn.groupby("width")}
    shared = vectors.sparkSession.sparkContext.broadcast(chosen)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))))

    keys = ["width", "block", "team"]
    asked = dealt(valid.where(F.col("vec_id") % every == 0), "team", teams, "block", blocks)

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id")
            ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            points = shared.value[int(rows["width"].iloc[0])]
            found = search_block(matrix(queries["embedding"]), own, matrix(rows["embedding"]), ids,
                                 points, min(length, len(points)), rerank, k)
            out = [pd.DataFrame({"query_id": q, "vec_id": ids[at], "score": away})
                   for q, (at, away) in zip(own, found)]
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = (asked.groupBy(*keys).cogroup(dealt(valid, "block", blocks, "team", teams).groupBy(*keys))
            .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (near.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
