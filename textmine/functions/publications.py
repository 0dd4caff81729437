"""Matching delivered outlet names to the publications table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def outlet_key(col) -> Column:
    """Outlet name without surrounding white space, lowercased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def with_publication_id(df: DataFrame, publications: DataFrame,
                        col: str = "publication") -> DataFrame:
    """Add ``publication_id`` by matching ``col`` to ``publications.name``
    ignoring case and surrounding white space; null when nothing matches.

    Callers aggregate on the outlet key before this join wherever they can,
    so only one row per key meets the publications table.
    """
    keys = publications.select(outlet_key("name").alias("_key"), "publication_id")
    return (df.withColumn("_key", outlet_key(col))
              .join(keys, "_key", "left").drop("_key"))
