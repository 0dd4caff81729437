"""Rows chosen by a list of keys, which must be exact without shuffling them."""

import contextlib
import io

from textmine.operators.key_filter import rows_with_keys


def test_exactly_the_listed_rows_stay(spark):
    rows = spark.range(40_000).selectExpr("id * 977 key", "id bitmap").union(spark.sql("select null, 1L"))
    keys = spark.range(0, 40_000, 3).selectExpr("id * 977 k")
    got = [r.key for r in rows_with_keys(rows.union(rows), "key", keys.union(keys)).collect()]
    assert sorted(got) == sorted(2 * [i * 977 for i in range(0, 40_000, 3)])
    assert rows_with_keys(rows, "key", keys.limit(0)).collect() == []
    assert [r.key for r in rows_with_keys(rows, "key", spark.sql("select cast(null as int)")).collect()] == [None]


def test_rows_are_not_shuffled_for_a_long_list(spark, tmp_path):
    spark.range(2_000).selectExpr("id key", "repeat('made up ', 50) text").write.parquet(f"{tmp_path}/rows")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        found = rows_with_keys(spark.read.parquet(f"{tmp_path}/rows"), "key", spark.range(1_500))
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            found.explain()
        assert "hashpartitioning" not in plan.getvalue() and found.count() == 1_500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
