"""The stored search index: built once, updated by runs, opened by path.

One folder holds the current articles, the term counts, the title catalogue and
the inverted index. An update merges the revisions that are new to the index
into the articles and then brings the other tables up to date with them; a
table that a stopped update left behind is caught up by the next one. Answers
come from the stored tables alone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from textmine.operators import index as ix
from textmine.operators import revisions as rev
from textmine.operators import search
from textmine.plans import storage
from textmine.session import new_table_path

ARTICLES, COUNTS, TITLES, POSTINGS = "articles", "term_counts", "titles", "postings"


def create(news: DataFrame) -> str:
    """Store the index of delivered rows; returns its folder."""
    spark = news.sparkSession
    folder = new_table_path(spark, "search_index")
    tf, catalog = ix.build_index(news)
    counts = storage.write_versioned(tf, COUNTS, folder)
    storage.write_versioned(ix.posting_blocks(storage.read_versioned(spark, counts)), POSTINGS, folder)
    storage.write_versioned(catalog, TITLES, folder)
    storage.write_versioned(rev.latest_events(rev.row_events(news)), ARTICLES, folder)
    _mark(spark, folder, None)
    return folder


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``id, term, tf`` of the articles as they are now."""
    return storage.read_versioned(spark, f"{folder}/{COUNTS}").select("id", "term", "tf")


def titles(spark: SparkSession, folder: str) -> DataFrame:
    """``id, title`` of the articles as they are now."""
    return storage.read_versioned(spark, f"{folder}/{TITLES}").select("id", "title")


def postings(spark: SparkSession, folder: str, terms: DataFrame | None = None) -> DataFrame:
    """``id, term, tf`` from the inverted index, of all terms or of those in
    ``terms(term)``: only blocks of these terms are unpacked."""
    blocks = storage.stored_rows(spark, f"{folder}/{POSTINGS}")
    if terms is not None:
        blocks = blocks.join(terms, "term", "left_semi")
    rows = blocks.select("term", "run", F.inline("postings"))
    return storage.live(spark, f"{folder}/{POSTINGS}", rows).select("id", "term", "tf")


def _mark(spark: SparkSession, folder: str, until: datetime | None) -> None:
    spark.createDataFrame([(until,)], "until timestamp").coalesce(1).write.mode("append").parquet(f"{folder}/taken")


def _taken_until(spark: SparkSession, folder: str) -> datetime | None:
    """When the newest revision arrived that the index has, or null."""
    return spark.read.parquet(f"{folder}/taken").agg(F.max("until")).first()[0]


def update(spark: SparkSession, folder: str, revisions: DataFrame, merge_after: int = storage.MERGE_AFTER) -> None:
    """Bring the index up to date with a revision feed.

    Only revisions that arrived since the last update are read; those of the
    very last moment are taken again, which changes nothing. Without new
    revisions the index stays as it is.
    """
    articles = f"{folder}/{ARTICLES}"
    until = _taken_until(spark, folder)
    new = revisions if until is None else revisions.where(F.col("received_at") >= F.lit(until))
    latest = new.agg(F.max("received_at")).first()[0]
    if latest is not None and latest != until:
        changed, touched = rev.merge_events(storage.read_versioned(spark, articles), new)
        storage.apply_run(spark, articles, "id", touched, changed)
        _mark(spark, folder, latest)  # an update that stops before this is taken again
    catch_up(spark, folder)
    for name in (ARTICLES, COUNTS, TITLES):
        storage.merge_runs(spark, f"{folder}/{name}", after=merge_after)
    storage.merge_runs(spark, f"{folder}/{POSTINGS}", ix.posting_blocks(postings(spark, folder)), merge_after)


def catch_up(spark: SparkSession, folder: str) -> None:
    """Apply to each derived table the article updates that it lacks: touched
    articles get rows from their current title and content, deleted ones none."""
    articles = f"{folder}/{ARTICLES}"
    done = set(storage.published_runs(spark, articles))
    for name in (COUNTS, POSTINGS, TITLES):
        path = f"{folder}/{name}"
        for run in sorted(done - set(storage.published_runs(spark, path))):
            touched = storage.read_touched(spark, articles, [run])
            current = rev.current_articles(storage.read_versioned(spark, articles)).join(touched, "id", "left_semi")
            if name == TITLES:
                rows = current.select("id", "title")
            else:
                rows = ix.term_frequency(ix.explode_terms(current))
                rows = ix.posting_blocks(rows) if name == POSTINGS else rows
            storage.apply_run(spark, path, "id", touched, rows, run)


def answer_searches(spark: SparkSession, folder: str, requests: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` articles that use each request's word most, from the stored
    tables: ``(request_id, rank, tf, id, title)``."""
    words = requests.select(F.col("word").alias("term")).where(F.col("term").isNotNull()).distinct()
    return search.batch_keyword_search(postings(spark, folder, words), titles(spark, folder), requests, k)
