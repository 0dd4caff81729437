"""Streams fed in several files, stopped and restarted, end with exactly the
batch answer: nothing lost, nothing counted twice."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_of_spark
from conftest import data_dir
from textmine.operators import index as ix
from textmine.operators import revisions as rev
from textmine.operators.cleaning import clean_articles
from textmine.plans import storage
from textmine.streaming import jobs as streams


def _land_in_files(df, folder, order_col, n_files):
    """Write ``df`` as ``n_files`` Parquet files in ``order_col`` order, the
    way a feed lands them; returns the file folders in landing order."""
    ranked = df.withColumn("_slot", F.ntile(n_files).over(Window.orderBy(order_col)))
    paths = []
    for slot in range(1, n_files + 1):
        path = os.path.join(folder, f"part_{slot:03d}")
        ranked.where(F.col("_slot") == slot).drop("_slot").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(parts, landing):
    """Move the written parts into the landing folder one file at a time."""
    for part in parts:
        for name in sorted(os.listdir(part)):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name),
                        os.path.join(landing, f"{os.path.basename(part)}.parquet"))


def _run_twice(spark, start_query, parts, landing):
    half = len(parts) // 2
    _feed(parts[:half], landing)
    start_query().awaitTermination()
    _feed(parts[half:], landing)
    start_query().awaitTermination()


def _setup(spark, table, order_col, n_files=6):
    base = data_dir("sf0.01")
    df = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = _land_in_files(df, os.path.join(work, "parts"), order_col, n_files)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    return df, work, parts, landing


def test_article_ingest_survives_restart(spark):
    df, work, parts, landing = _setup(spark, "news_articles", "landed_at")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _run_twice(spark, lambda: streams.article_ingest(
        streams.read_stream(spark, landing, df.schema, files_per_batch=1), out, ckpt),
        parts, landing)
    want = clean_articles(df, extra=("source_file", "line_no", "landed_at"))
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(want)


def test_term_counts_survive_restart(spark):
    df, work, parts, landing = _setup(spark, "news_articles", "landed_at")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _run_twice(spark, lambda: streams.term_counts(
        streams.read_stream(spark, landing, df.schema, files_per_batch=1), out, ckpt),
        parts, landing)
    tf, _ = ix.build_index(df)
    assert rows_of_spark(streams.read_term_counts(spark, out)) == \
        rows_of_spark(ix.corpus_word_count(tf))


def test_trending_terms_survive_restart(spark):
    df, work, parts, landing = _setup(spark, "news_articles", "landed_at")
    state, out, ckpt = (os.path.join(work, x) for x in ("state", "out", "ckpt"))
    _run_twice(spark, lambda: streams.trending_terms(
        streams.read_stream(spark, landing, df.schema, files_per_batch=1), state, out, ckpt),
        parts, landing)
    got = streams.read_trending(spark, state, out)
    counted = streams.trending_rows(df)
    totals = ix.explode_terms(counted, keep=("day",)).groupBy("day", "term").agg(
        F.count("*").alias("total"))
    want = streams.top_n_per_day(totals.withColumn("batch", F.lit(0)))
    assert rows_of_spark(got) == rows_of_spark(want)
    emitted = spark.read.parquet(out)
    assert emitted.count() > 0


def test_revision_stream_out_of_order_and_restart(spark):
    base = data_dir("sf0.01")
    news = spark.read.parquet(os.path.join(base, "news_articles.parquet"))
    revs, work, parts, landing = _setup(spark, "article_revisions", "received_at")
    state = storage.write_versioned(rev.latest_events(rev.row_events(news)), "article_state")
    quarantine, ckpt = os.path.join(work, "quarantine"), os.path.join(work, "ckpt")
    _run_twice(spark, lambda: streams.apply_revisions(
        streams.read_stream(spark, landing, revs.schema, files_per_batch=1), state, quarantine,
        ckpt), parts, landing)
    got = rev.current_articles(storage.read_versioned(spark, state))
    assert rows_of_spark(got) == rows_of_spark(rev.apply_article_revisions(news, revs))
