"""Ranking helpers shared by the search and similarity operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmine.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_per_group(df: DataFrame, group_cols, order_cols, k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so a hot group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))


def global_rank(df: DataFrame, order_cols: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n in a total order without a single-task window.

    The rows are range-partitioned and sorted, each partition's size is
    counted, and a row's rank is the number of rows in earlier partitions
    plus its position in its own. The per-partition counts are one row per
    partition, so the offsets are small and broadcast. ``order_cols`` must
    define a total order (end with a unique key) for the ranks to be
    deterministic.

    The sorted rows are checkpointed to the shared folder first, so both
    uses of the partition numbering read the same materialized partitions
    and a lost executor cannot renumber them.
    """
    shared_dir(df.sparkSession)
    ordered = (df.orderBy(*order_cols)
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    ordered = (ordered.withColumn("_part", F.shiftright("_mid", _ROW_BITS))
                      .withColumn("_row", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)))
    sizes = ordered.groupBy("_part").agg((F.max("_row") + 1).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    return (ordered.join(F.broadcast(offsets), "_part")
                   .withColumn(rank_col, (F.col("_offset") + F.col("_row") + 1).cast("int"))
                   .drop("_mid", "_part", "_row", "_offset"))
