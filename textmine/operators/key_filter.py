"""Rows of a large table whose key is in a list, without shuffling the rows.

Rows with texts are costly to shuffle, and a long list of keys is costly to send
to every task. A bitmap of hashed keys takes two bytes a key. Rows that share a
bit with a listed key by chance are found from the keys alone, so the answer is
exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from textmine.session import stored

#: Bits a listed key; one in so many other keys shares a bit with a listed one.
BITS = 16
#: Longer lists are joined by a shuffle, as their bitmap would be too large to send.
MOST_SENT = 100_000_000


def _has_bit(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1


def rows_with_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose column ``key`` is in the only column of ``keys``, in which
    values may repeat. Null is a value like any other. ``rows`` is read twice,
    first for its keys only."""
    listed = stored(keys.select(F.col(keys.columns[0]).cast(rows.schema[key].dataType).alias("listed")).distinct(),
                    "listed_keys")
    n = listed.count()
    if n > MOST_SENT:
        return rows.join(listed, rows[key].eqNullSafe(listed["listed"]), "left_semi")

    def slot(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(max(n, 1) * BITS))

    # Dealt by bitmap first, so that no task sends a nearly empty copy of each.
    slots = listed.select(slot(F.col("listed")).alias("slot"))
    bitmaps = stored(slots.select(F.bitmap_bucket_number("slot").alias("number"),
                                  F.bitmap_bit_position("slot").alias("position"))
                     .repartition("number").groupBy("number")
                     .agg(F.bitmap_construct_agg("position").alias("bitmap")), "key_bitmaps")

    def possible(table: DataFrame) -> DataFrame:
        at = slot(table[key])
        return table.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(at) == bitmaps["number"])
                          & _has_bit(bitmaps["bitmap"], F.bitmap_bit_position(at)), "left_semi")

    found = possible(rows.select(key))
    chance = stored(found.join(listed, found[key].eqNullSafe(listed["listed"]), "left_anti")
                    .select(F.col(key).alias("other")).distinct(), "other_keys")
    likely = possible(rows)
    return likely.join(F.broadcast(chance), likely[key].eqNullSafe(chance["other"]), "left_anti")
