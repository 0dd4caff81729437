"""Jobs that merge the revision feed into stored article and index tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from textmine.operators import revisions as rev
from textmine.plans import search_index, storage
from textmine.plans.index_jobs import TOP_K, write_table
from textmine.sources.tables import article_revisions, news_articles, search_requests


def orphan_revisions(spark, base_dir):
    """Revisions with a bad op, missing text or an unknown article id."""
    return rev.orphan_revisions(news_articles(spark, base_dir), article_revisions(spark, base_dir))


def store_article_state(news):
    """Write the winning event of every article id (the current-articles
    table with the key of the event behind each row); returns its path."""
    return storage.write_versioned(rev.latest_events(rev.row_events(news)), "article_state")


def merge_revisions(spark, state_path, revisions):
    """Merge a batch of revisions into the stored state: quarantine the
    invalid ones, write new rows for the touched ids only, keep deletes as
    tombstones. Returns the quarantined rows and the touched ids."""
    quarantine = write_table(rev.quarantined_revisions(revisions), "revision_quarantine")
    changed, touched = rev.merge_events(storage.read_versioned(spark, state_path), revisions)
    storage.apply_run(spark, state_path, "id", touched, changed)
    return quarantine, touched


def apply_article_revisions(spark, base_dir):
    """Current articles after merging the revision feed:
    ``(id, title, content, updated_at)``."""
    state = store_article_state(news_articles(spark, base_dir))
    merge_revisions(spark, state, article_revisions(spark, base_dir))
    return rev.current_articles(storage.read_versioned(spark, state))


def incremental_index_update(spark, base_dir):
    """The term-count table brought up to date after the revision feed, along
    with the title catalogue and the inverted index."""
    index = search_index.create(news_articles(spark, base_dir))
    search_index.update(spark, index, article_revisions(spark, base_dir))
    return search_index.term_counts(spark, index)


def search_updated_index(spark, base_dir):
    """Every logged search answered from the stored index after the revision
    feed reached it in two updates, cut at the middle of its arrival times."""
    revisions = article_revisions(spark, base_dir)
    index = search_index.create(news_articles(spark, base_dir))
    middle = revisions.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    for arrived in (revisions.where(F.col("received_at") <= F.lit(middle)), revisions):
        search_index.update(spark, index, arrived)
    return search_index.answer_searches(spark, index, search_requests(spark, base_dir), TOP_K)
