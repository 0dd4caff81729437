"""Stored tables that change by runs.

Every update writes only the ids it touched and their new rows, in files of
its own, and is published last by one small file. Readers take each id's rows
from the newest published run that touched it; a touched id without rows is
deleted. Nothing is overwritten or removed, so a run that stops half-way
leaves the table as it was, and a run that is repeated changes nothing. After
many runs the table is written anew as a whole, so that reading it takes as
long as before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from textmine.session import new_table_path

MERGE_AFTER = 8


def _published(spark: SparkSession, path: str, whole: bool) -> dict[int, str]:
    """The file group of each published run; the first publication counts."""
    found: dict[int, str] = {}
    for run, group in (spark.read.parquet(f"{path}/published").where(F.col("whole") == whole)
                       .select("run", "files").orderBy("run", "at", "files").collect()):
        found.setdefault(run, group)
    return found


def published_runs(spark: SparkSession, path: str) -> dict[int, str]:
    """Number and file group of every update so far; 0 is the first table."""
    return _published(spark, path, whole=False)


def _current(spark: SparkSession, path: str) -> tuple[int, str, dict[int, str]]:
    """The newest run written as a whole, its files, and the updates since."""
    runs, wholes = published_runs(spark, path), _published(spark, path, whole=True)
    base = max(wholes, default=0)
    return base, wholes.get(base, runs[0]), {n: g for n, g in runs.items() if n > base}


def _publish(spark: SparkSession, path: str, run: int, group: str, whole: bool = False) -> None:
    spark.range(1).select(F.lit(run).cast("long").alias("run"), F.lit(group).alias("files"),
                          F.lit(whole).alias("whole"), F.current_timestamp().alias("at")) \
        .coalesce(1).write.mode("append").parquet(f"{path}/published")


def write_versioned(df: DataFrame, name: str, folder: str | None = None) -> str:
    """Write a new table as run 0, under the shared folder or in ``folder``;
    returns its path."""
    path = f"{folder}/{name}" if folder else new_table_path(df.sparkSession, name)
    df.write.parquet(f"{path}/rows/first")
    _publish(df.sparkSession, path, 0, "first")
    return path


def apply_run(spark: SparkSession, path: str, key: str, touched: DataFrame, rows: DataFrame,
              run: int | None = None) -> None:
    """Give the ``touched`` keys exactly these ``rows``.

    ``run`` numbers the update, from 1; a run that is published already is
    skipped, so a repeated stream batch is harmless. Without a number the
    update follows the newest run.
    """
    runs = published_runs(spark, path)
    run = max(runs) + 1 if run is None else run
    if run in runs:
        return
    group = f"{run}-{uuid.uuid4().hex}"
    touched.select(key).distinct().write.parquet(f"{path}/touched/{group}")
    rows.write.parquet(f"{path}/rows/{group}")
    _publish(spark, path, run, group)


def _read(spark: SparkSession, path: str, kind: str, groups: dict[int, str]) -> DataFrame:
    parts = [spark.read.parquet(f"{path}/{kind}/{group}").withColumn("run", F.lit(n).cast("long"))
             for n, group in sorted(groups.items())]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


def read_touched(spark: SparkSession, path: str, runs: Iterable[int]) -> DataFrame:
    """The keys that these updates touched."""
    published = published_runs(spark, path)
    return _read(spark, path, "touched", {n: published[n] for n in runs}).drop("run").distinct()


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the last whole table and of all updates since, outdated ones
    included, with the ``run`` that wrote them (see :func:`live`)."""
    base, group, updates = _current(spark, path)
    return _read(spark, path, "rows", {base: group, **updates})


def live(spark: SparkSession, path: str, rows: DataFrame, key: str = "id") -> DataFrame:
    """Those of ``rows`` (with column ``run``) whose key no later run touched."""
    base, _, updates = _current(spark, path)
    if not updates:
        return rows.drop("run")
    newest = _read(spark, path, "touched", updates).groupBy(key).agg(F.max("run").alias("newest"))
    return (rows.join(newest, key, "left").where(F.col("run") == F.coalesce("newest", F.lit(base)))
            .drop("run", "newest"))


def read_versioned(spark: SparkSession, path: str, key: str = "id") -> DataFrame:
    """The table as of the runs published now."""
    return live(spark, path, stored_rows(spark, path), key)


def merge_runs(spark: SparkSession, path: str, rows: DataFrame | None = None, after: int = MERGE_AFTER,
               key: str = "id") -> None:
    """Write the table anew as a whole once it has more than ``after`` updates.
    ``rows`` are its current rows, if another form than they have is wanted."""
    _, _, updates = _current(spark, path)
    if len(updates) > after:
        run, group = max(updates), f"whole-{uuid.uuid4().hex}"
        (read_versioned(spark, path, key) if rows is None else rows).write.parquet(f"{path}/rows/{group}")
        _publish(spark, path, run, group, whole=True)
