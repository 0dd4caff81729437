"""Streaming jobs run to completion over the corpus tables.

Each job reads its table as a stream (``Trigger.AvailableNow``: everything
present now, then stop), writes through the stream's sink and checkpoint in
the shared folder, and returns the resulting table. Rerunning a job with the
same checkpoint and output processes only files that arrived since.
"""

from __future__ import annotations

import os


from textmine.operators import index as ix
from textmine.operators import revisions as rev
from textmine.operators import search
from textmine.plans import storage
from textmine.plans.index_jobs import TOP_K, write_table
from textmine.session import new_table_path
from textmine.sources.tables import (
    news_articles,
    table_path,
)
from textmine.streaming import alerts
from textmine.streaming import jobs as streams


def _stream_of(spark, base_dir, name):
    """Table ``name`` of ``base_dir`` read as a stream of its files."""
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    # The bracket makes the name a glob that matches only this table's file
    # or folder, so the stream source can take the whole corpus folder.
    return streams.read_stream(spark, base_dir, schema, pattern=f"{name}.parque[t]")


def _run(query):
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_article_ingest(spark, base_dir):
    """Landing articles cleaned into the cleaned-articles table."""
    root = new_table_path(spark, "stream_article_ingest")
    out = os.path.join(root, "table")
    _run(streams.article_ingest(_stream_of(spark, base_dir, "news_articles"), out,
                                os.path.join(root, "checkpoint")))
    return streams.read_ingested(spark, out).select(
        "id", "title", "content", "source_file", "line_no", "landed_at")


def stream_term_counts(spark, base_dir):
    """Running corpus-wide term totals from landing articles."""
    root = new_table_path(spark, "stream_term_counts")
    out = os.path.join(root, "table")
    _run(streams.term_counts(_stream_of(spark, base_dir, "news_articles"), out,
                             os.path.join(root, "checkpoint")))
    return streams.read_term_counts(spark, out)


def stream_keyword_search(spark, base_dir):
    """Search requests answered as they arrive from the stored index."""
    tf, catalog = ix.build_index(news_articles(spark, base_dir))
    answers = write_table(search.top_articles_per_term(tf, catalog, TOP_K), "term_answers",
                          ["term", "rank"])
    root = new_table_path(spark, "stream_keyword_search")
    out = os.path.join(root, "table")
    _run(streams.keyword_answers(_stream_of(spark, base_dir, "search_requests"), answers, out,
                                 os.path.join(root, "checkpoint")))
    return spark.read.parquet(out).select("request_id", "rank", "tf", "id", "title")


def stream_search_alerts(spark, base_dir):
    """For searches that found nothing, the first article that uses the word,
    told as articles and requests arrive."""
    state = alerts.new_alert_state(spark)
    _run(alerts.search_alerts(_stream_of(spark, base_dir, "news_articles"),
                              _stream_of(spark, base_dir, "search_requests"), state,
                              os.path.join(state, "checkpoint")))
    return alerts.read_alerts(spark, state)


def stream_apply_revisions(spark, base_dir):
    """The current-articles table kept up to date from the revision feed."""
    news = news_articles(spark, base_dir)
    state = storage.write_versioned(rev.latest_events(rev.row_events(news)), "article_state")
    root = new_table_path(spark, "stream_apply_revisions")
    _run(streams.apply_revisions(_stream_of(spark, base_dir, "article_revisions"), state,
                                 os.path.join(root, "quarantine"),
                                 os.path.join(root, "checkpoint")))
    return rev.current_articles(storage.read_versioned(spark, state))


def windowed_trending_terms(spark, base_dir):
    """Top ten terms per publication day from landing articles, late rows
    dropped."""
    root = new_table_path(spark, "windowed_trending_terms")
    state, out = os.path.join(root, "state"), os.path.join(root, "table")
    _run(streams.trending_terms(_stream_of(spark, base_dir, "news_articles"), state, out,
                                os.path.join(root, "checkpoint")))
    return streams.read_trending(spark, state, out)


