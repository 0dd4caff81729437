"""Stored tables that change by runs, and components of long chains."""

import random

from pyspark.sql import functions as F

from textmine.operators.components import connected_components
from textmine.plans import storage


def rows(spark, path):
    return sorted(map(tuple, storage.read_versioned(spark, path).collect()))


def table(spark, values):
    return spark.createDataFrame(values, "id long, term string")


def test_updates_deletes_and_reruns(spark):
    path = storage.write_versioned(table(spark, [(1, "a"), (1, "b"), (2, "c")]), "t")
    storage.apply_run(spark, path, "id", table(spark, [(1, ""), (3, "")]), table(spark, [(3, "d")]), run=1)
    assert rows(spark, path) == [(2, "c"), (3, "d")]
    storage.apply_run(spark, path, "id", table(spark, [(2, "")]), table(spark, [(2, "x")]), run=1)
    assert rows(spark, path) == [(2, "c"), (3, "d")]  # run 1 is published already
    storage.apply_run(spark, path, "id", table(spark, [(2, ""), (3, "")]), table(spark, []))
    assert rows(spark, path) == []


def test_a_stop_before_publishing_changes_nothing(spark):
    path = storage.write_versioned(table(spark, [(1, "a")]), "t")
    table(spark, [(1, "half")]).write.parquet(f"{path}/rows/1-stopped")
    assert rows(spark, path) == [(1, "a")]
    storage.apply_run(spark, path, "id", table(spark, [(1, "")]), table(spark, [(1, "b")]), run=1)
    assert rows(spark, path) == [(1, "b")]


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    more = spark.createDataFrame([(900, 800), (900, 900), (None, 5)], "a long, b long")
    got = dict(map(tuple, connected_components(links.unionByName(more)).collect()))
    assert got == {i: 1 for i in range(1, 301)} | {800: 800, 900: 800}
