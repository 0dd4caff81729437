"""Comparing all rows of a group with each other, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

BLOCK_ROWS = 1024
_PART_ROWS = 20_000


def in_block_pairs(rows: DataFrame, group: str, size: str, item: str) -> DataFrame:
    """Deal the rows of each group into blocks and send each pair of blocks to
    one of many parts (column ``part``), so that no task holds a whole large
    group and small groups travel together. ``size`` has the group's rows."""
    blocks = F.ceil(F.col(size) / BLOCK_ROWS)
    dealt = (rows.withColumn("block", F.pmod(F.xxhash64(item), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumn("lo", F.least("block", "other")).withColumn("hi", F.greatest("block", "other")))
    total = rows.agg(F.sum(F.ceil(F.col(size) / BLOCK_ROWS))).first()[0] or 0
    parts = max(1, -(-total // _PART_ROWS))
    return (dealt.withColumn("part", F.pmod(F.xxhash64(group, "lo", "hi"), F.lit(parts)))
            .drop("other"))


def block_pairs(part: pd.DataFrame, group: str) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Row numbers of the two blocks of each pair in a part, and whether they
    are one and the same block."""
    keys = part[[group, "lo", "hi"]].to_numpy()
    order = np.lexsort(keys.T[::-1])
    sorted_keys = keys[order]
    cuts = np.flatnonzero((sorted_keys[1:] != sorted_keys[:-1]).any(axis=1)) + 1
    block = part["block"].to_numpy()
    for rows in np.split(order, cuts):
        lo, hi = keys[rows[0], 1:]
        if lo == hi:
            yield rows, rows, True
        else:
            yield rows[block[rows] == lo], rows[block[rows] == hi], False
