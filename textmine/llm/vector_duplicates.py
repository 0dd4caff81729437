"""Near-duplicate vectors by random projection passes.

Each pass puts the vectors of a label whose signs under random projections are
equal into one bucket and compares all of a bucket. The chance that two vectors
share a bucket depends only on their angle, so the number of passes follows from
the number of signs and the loss allowed, whatever the size of the label. Linked
vectors are joined into components, within which all links are then counted.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from textmine.llm.blocks import BLOCK_ROWS, block_pairs, in_block_pairs
from textmine.llm.vectors import matrix, usable, with_unit_length
from textmine.operators.components import connected_components
from textmine.session import new_table_path, stored

MISSED = 0.0001
_MOST_BITS = 40


def passes_needed(bits: int, threshold: float, missed: float = MISSED) -> int:
    """Passes after which a pair at the threshold has shared no bucket of
    ``bits`` signs with probability ``missed`` at most."""
    together = min(1 - math.acos(threshold) / math.pi, 1 - 1e-9) ** bits
    return 1 if together == 1 else math.ceil(math.log(missed) / math.log1p(-together))


def _projected(vectors: DataFrame, seed: int) -> DataFrame:
    """The bucket of every vector in each of its ``passes``: ``bits`` signs."""
    def run(batches):
        for batch in batches:
            for (width, bits, passes), part in batch.groupby(["width", "bits", "passes"]):
                planes = np.random.default_rng([seed, width, bits]).standard_normal((width, passes * bits))
                signs = (matrix(part["embedding"]) @ planes > 0).reshape(len(part), passes, bits)
                keys = signs @ (1 << np.arange(bits - 1, -1, -1))
                rows = part[["vec_id", "label", "width"]]
                yield rows.iloc[np.repeat(np.arange(len(part)), passes)].assign(
                    turn=np.tile(np.arange(passes), len(part)), place=keys.ravel())

    return vectors.mapInPandas(run, "vec_id long, label int, width int, turn int, place long")


def _plan(nodes: DataFrame, threshold: float, seed: int) -> DataFrame:
    """``label, width, bits, passes``: the cheapest way to compare each label,
    by the bucket sizes of a trial pass. Small labels are one bucket (no bits)."""
    choices = range(0, _MOST_BITS + 1, 2)
    trial = _projected(nodes.withColumns({"bits": F.lit(_MOST_BITS), "passes": F.lit(1)}), seed)
    ways = F.array(*[F.struct(F.lit(b).alias("bits"), F.lit(passes_needed(b, threshold)).alias("passes"))
                     for b in choices])
    sizes = (trial.select("label", "width", "place", F.explode(ways).alias("way"))
             .groupBy("label", "width", "way", F.expr(f"shiftright(place, {_MOST_BITS} - way.bits)").alias("bucket"))
             .agg(F.count("*").cast("double").alias("n")))
    # Moving a row costs about as much as comparing it with half a block.
    cost = F.col("way.passes") * F.sum(F.col("n") + F.col("n") * F.col("n") * 2 / BLOCK_ROWS)
    return (sizes.groupBy("label", "width", "way").agg(cost.alias("cost"))
            .groupBy("label", "width").agg(F.min_by("way", F.struct("cost", "way")).alias("way"))
            .select("label", "width", "way.*"))


def _smallest_linked(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids ``a`` (rows) and ``b`` (columns) that have a link in ``near``, each
    with the smallest id that the links of this table lead to."""
    rows, columns = near.any(axis=1), near.any(axis=0)
    near, a, b = near[rows][:, columns], a[rows], b[columns]
    least_a, least_b, before = a, b, None
    while len(a) and (before is None or (before != least_a).any()):
        before, none = least_a, np.iinfo(np.int64).max
        least_b = np.minimum(least_b, np.where(near, least_a[:, None], none).min(axis=0))
        least_a = np.minimum(least_a, np.where(near, least_b[None, :], none).min(axis=1))
    return [(a, least_a), (b, least_b)]


def _links(nodes: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Links ``a, b`` that join all vectors found to be similar."""
    plan = stored(_plan(nodes, threshold, seed), "projection_plan")
    keys = stored(_projected(nodes.join(F.broadcast(plan), ["label", "width"]), seed)
                  .select("vec_id", F.xxhash64("label", "width", "turn", "place").alias("bucket")), "vector_buckets")
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("mates")).where("mates > 1")
    mates = stored(keys.join(sizes, "bucket"), "bucket_mates")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, dtype=np.int64),) * 2]
        # Buckets are told apart by a hash, so one may hold two labels or widths.
        for _, rows in part.groupby(["label", "width"]):
            ids, vector = rows["vec_id"].to_numpy(), rows["embedding"]
            for left, right, same in block_pairs(rows, "bucket"):
                if not len(left) or not len(right):
                    continue
                near = (with_unit_length(matrix(vector.iloc[left]))
                        @ with_unit_length(matrix(vector.iloc[right])).T) >= threshold
                if same:
                    np.fill_diagonal(near, False)
                found += _smallest_linked(near, ids[left], ids[right])
        links = pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})
        return links[links["a"] != links["b"]].drop_duplicates()

    return (in_block_pairs(mates, "bucket", "mates", "vec_id")
            .join(nodes.select("vec_id", "label", "width", "embedding"), "vec_id")
            .groupBy("part").applyInPandas(compare, "a long, b long"))


def vector_duplicates(vectors: DataFrame, threshold: float = 0.93, seed: int = 3) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    Vectors of equal, non-null label are linked at a cosine of ``threshold`` or
    more, in double precision; ``component_id`` is the smallest id reachable
    and ``kept`` marks it. Null and zero vectors and those with null or
    non-finite components have no links, nor have vectors of different length.
    Equal vectors are one node; ``n_links`` counts them all. A pair at the
    threshold is never compared with probability ``MISSED`` at most, in labels
    of any size; labels of a few thousand vectors are compared in full.
    """
    spark = vectors.sparkSession
    valid = vectors.where(usable("embedding") & F.col("label").isNotNull())
    path = new_table_path(spark, "distinct_vectors")
    valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")) \
        .write.parquet(path)
    nodes = spark.read.parquet(path).withColumn("width", F.size("embedding"))
    components = connected_components(_links(nodes, threshold, seed)).withColumnRenamed("id", "vec_id").checkpoint()
    sizes = components.groupBy("component").agg(F.count("*").alias("members"))

    def count(part: pd.DataFrame) -> pd.DataFrame:
        ids, copies = part["vec_id"].to_numpy(), part["copies"].to_numpy()
        vector, out = part["embedding"], []
        for left, right, same in block_pairs(part, "component"):
            near = (with_unit_length(matrix(vector.iloc[left]))
                    @ with_unit_length(matrix(vector.iloc[right])).T) >= threshold
            if same:
                np.fill_diagonal(near, False)
            else:
                out.append((ids[right], copies[left] @ near))
            out.append((ids[left], near @ copies[right]))
        return pd.DataFrame({"vec_id": np.concatenate([a for a, _ in out]),
                             "n": np.concatenate([n for _, n in out])})

    members = nodes.join(components, "vec_id").join(sizes, "component")
    links = (in_block_pairs(members, "component", "members", "vec_id").groupBy("part")
             .applyInPandas(count, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n")))
    found = (nodes.join(links, "vec_id", "left").join(components, "vec_id", "left")
             .select("label", "embedding", F.coalesce("component", "vec_id").alias("component"),
                     (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id", "label", "embedding").join(found, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))
