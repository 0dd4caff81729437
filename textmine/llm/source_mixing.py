"""Mixing sources to target weights by subset-sum budget fitting.

Every source gets a budget of words. Documents are counted by exact length;
whole passes over a source and an even share of every length cover most of
its budget, and bounded-knapsack dynamic programming fits what remains. Which
documents of a length are taken follows a seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from textmine.session import new_table_path

#: Words that an even share may leave to the dynamic programming.
KNAPSACK_WORDS = 1 << 17
_SLOTS = 1024


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: float) -> np.ndarray:
    """How many documents of each length to take, at most ``counts``, so that
    their words come as near to ``budget`` as found."""
    total = int((lengths * counts).sum())
    if budget <= 0 or not total:
        return np.zeros(len(lengths), dtype=np.int64)
    if budget >= total:
        return counts.astype(np.int64)
    take = np.floor(counts * (budget / total)).astype(np.int64)
    rest = int(round(budget)) - int((lengths * take).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if rest <= KNAPSACK_WORDS:
            break
        if take[i] < counts[i] and lengths[i] <= rest:
            take[i] += 1
            rest -= int(lengths[i])
    take += _knapsack(lengths, counts - take, max(rest, 0))
    if budget <= KNAPSACK_WORDS and int((lengths * take).sum()) != int(round(budget)):
        return _knapsack(lengths, counts, int(round(budget)))  # few documents: try them all
    return take


def _knapsack(lengths: np.ndarray, free: np.ndarray, rest: int) -> np.ndarray:
    """Documents of each length whose words sum nearest to ``rest``; counts are
    split into powers of two, and each sum remembers the bundle that first
    reached it."""
    extra = np.zeros(len(lengths), dtype=np.int64)
    reached = np.zeros(2 * rest + 1, dtype=bool)
    reached[0] = True
    via = np.zeros(len(reached), dtype=np.int32)
    bundles: list[tuple[int, int]] = []
    for i in np.argsort(-lengths, kind="stable"):
        length, left, n = int(lengths[i]), int(free[i]), 1
        while left > 0 and length * min(n, left) < len(reached) and not reached[rest]:
            n = min(n, left)
            new = reached[:-length * n] & ~reached[length * n:]
            via[length * n:][new] = len(bundles)
            reached[length * n:] |= new
            bundles.append((i, n))
            left, n = left - n, 2 * n
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - rest))])
    while at:
        i, n = bundles[via[at]]
        extra[i] += n
        at -= int(lengths[i]) * n
    return extra


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``source, k, source_size, target``: sources in code-point order, null
    last, weigh ``weights`` in turn and share all words; a target stops at
    ``most`` times its source's words, and the excess goes to the others by
    weight. One row a source."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("k") - 1) % len(weights) + 1)
    ranked = (sources.withColumn("k", F.row_number().over(order)).withColumn("w", turn)
              .withColumn("most", F.col("source_size") * most))
    by_room = Window.orderBy(F.col("most") / F.col("w"), "k")
    # With the sources before this one at their limit, the others share by this much per weight.
    level = ((F.sum("source_size").over(Window.partitionBy())
              - F.sum("most").over(by_room) + F.col("most"))
             / (F.sum("w").over(Window.partitionBy()) - F.sum("w").over(by_room) + F.col("w")))
    found = (ranked.withColumn("level", level).where(F.col("level") * F.col("w") <= F.col("most"))
             .agg(F.min_by("level", F.struct(F.col("most") / F.col("w"), "k"))).first()[0])
    share = F.col("w") * F.lit(float(found or 0))
    return ranked.select("source", "k", "source_size",
                         F.least(F.col("most").cast("double"), share).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3,
                seed: int = 17) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` of every document.

    ``size`` counts runs of characters outside space and 0x09-0x0D (null
    text: 0); ``copies`` is how often the mix takes the document, 0 to
    ``most``, and ``taken`` the words that makes. Null is a source of its own.
    Documents of equal length are told apart by a seeded hash of ``doc_id``,
    repeated ids by chance. Word counts are written once and read again.
    """
    spark = docs.sparkSession
    path = new_table_path(spark, "document_sizes")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs.select("doc_id", "source", size.alias("size")).write.parquet(path)
    sized = spark.read.parquet(path)
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, most)
    draw = F.xxhash64(F.lit(seed), "doc_id")
    drawn = (sized.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
             .select("doc_id", "size", "k", "source_size", "target", draw.alias("draw"),
                     F.pmod(draw, F.lit(_SLOTS)).alias("slot")))
    slots = drawn.groupBy("k", "size", "slot", "source_size", "target").agg(F.count("*").alias("n"))
    lengths = slots.groupBy("k", "size", "source_size", "target").agg(F.sum("n").alias("n"))

    def plan(one: pd.DataFrame) -> pd.DataFrame:
        words, target = int(one["source_size"].iloc[0]), float(one["target"].iloc[0])
        passes = min(int(target // words), most) if words else 0
        lengths, counts = one["size"].to_numpy(), one["n"].to_numpy()
        some = lengths > 0
        extra = np.zeros(len(one), dtype=np.int64)
        if passes < most:
            extra[some] = fit_budget(lengths[some], counts[some], target - passes * words)
        return pd.DataFrame({"k": one["k"], "size": lengths, "passes": passes, "extra": extra})

    plans = lengths.groupBy("k").applyInPandas(plan, "k int, size long, passes int, extra long")
    before = Window.partitionBy("k", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    quota = (slots.select("k", "size", "slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
             .join(plans, ["k", "size"])
             .select("k", "size", "slot", "passes", (F.col("extra") - F.col("before")).alias("quota")))
    place = F.row_number().over(Window.partitionBy("k", "size", "slot").orderBy("draw", "doc_id"))
    copies = F.col("passes") + (F.col("place") <= F.col("quota")).cast("int")
    return (drawn.withColumn("place", place).join(quota, ["k", "size", "slot"])
            .select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))
