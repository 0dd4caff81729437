"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from textmine.session import shared_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component`` for every linked id, where a component is the
    smallest id reachable over the links.

    Alternates two steps until the links stop changing: every node first
    hands its larger neighbours, then itself and its smaller neighbours, to
    the smallest id it knows. A chain of n nodes takes about log(n) rounds.
    Links pass through no Python and are checkpointed after each round; the
    minimum of a node is combined before the shuffle, so a node with very many
    links is no special case. Null ids and self-links are ignored.
    """
    shared_dir(links.sparkSession)
    edges = _kept(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = _fingerprint(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = _kept(small.select("u", F.col("m").alias("v"))
                      .unionByName(small.where("v > m").select(F.col("v").alias("u"),
                                                               F.col("m").alias("v")))
                      .distinct())
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def _kept(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.select(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]
