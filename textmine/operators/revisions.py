"""Merging the revision feed into the current-articles table.

Every state of an article is an *event* with an ordering key
``(time, priority, revision_id, title, content)``: a usable delivered row
has priority 0 and revision 0 (ties between rows go to the greater title,
then content), a revision has priority 1 and its own id, so at equal times
a revision beats a row and the larger revision id beats the smaller. The
newest event of an id wins; a winning delete removes the id.

The stored tables keep the key of the event that produced each row, and
deletes are kept as tombstones with their key, so merging a feed in one run
or in many gives the same result, and merging the same feed again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmine.functions.publications import _EDGE_SPACE
from textmine.operators.articles import usable_articles

UPSERT, DELETE, ROW = "upsert", "delete", "row"


def normalized_op() -> F.Column:
    return F.lower(F.regexp_replace("op", _EDGE_SPACE, ""))


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions with repeated deliveries removed (rows equal in
    revision_id are copies)."""
    return revisions.dropDuplicates(["revision_id"])


def revision_problem() -> F.Column:
    """Why a revision cannot be applied: bad_op or missing_text; null when
    it is valid."""
    op = normalized_op()
    return (F.when(~op.isin(UPSERT, DELETE), "bad_op")
             .when((op == UPSERT) & (F.col("title").isNull() | F.col("content").isNull()),
                   "missing_text"))


def valid_revisions(revisions: DataFrame) -> DataFrame:
    """Applicable revisions: ``(revision_id, article_id, op, title, content,
    changed_at)`` with ``op`` normalised."""
    return (distinct_revisions(revisions).where(revision_problem().isNull())
            .select("revision_id", "article_id", normalized_op().alias("op"),
                    "title", "content", "changed_at"))


def quarantined_revisions(revisions: DataFrame) -> DataFrame:
    """Revisions that cannot be applied, with the reason."""
    return (distinct_revisions(revisions)
            .select("revision_id", "article_id", "op", "title", "content", "changed_at",
                    revision_problem().alias("reason"))
            .where(F.col("reason").isNotNull()))


def orphan_revisions(news: DataFrame, revisions: DataFrame) -> DataFrame:
    """Validation report: revisions with a bad op, an upsert missing text, or
    an id no usable row carries."""
    known = usable_articles(news).select(F.col("id").alias("article_id")).distinct() \
        .withColumn("known", F.lit(True))
    reason = F.coalesce(revision_problem(),
                        F.when(F.col("known").isNull(), F.lit("unknown_id")))
    return (distinct_revisions(revisions).join(known, "article_id", "left")
            .select("revision_id", "article_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# Events: (id, kind, title, content, time, prio, rev)
def row_events(news: DataFrame) -> DataFrame:
    """Usable delivered rows as events."""
    return usable_articles(news, "landed_at").select(
        "id", F.lit(ROW).alias("kind"), "title", "content",
        F.col("landed_at").alias("time"), F.lit(0).alias("prio"),
        F.lit(0).cast("bigint").alias("rev"))


def revision_events(revisions: DataFrame) -> DataFrame:
    """Applicable revisions as events."""
    return valid_revisions(revisions).select(
        F.col("article_id").alias("id"), F.col("op").alias("kind"), "title", "content",
        F.col("changed_at").alias("time"), F.lit(1).alias("prio"),
        F.col("revision_id").alias("rev"))


def latest_events(events: DataFrame) -> DataFrame:
    """The winning event of every id, as a plain aggregate (``max_by`` is
    combined map-side, so a much-revised id does not end up in one task)."""
    key = F.struct("time", "prio", "rev", "title", "content")
    win = F.max_by(F.struct("kind", "title", "content", "time", "prio", "rev"), key)
    return (events.groupBy("id").agg(win.alias("w"))
                  .select("id", "w.kind", "w.title", "w.content", "w.time", "w.prio", "w.rev"))


def current_articles(state: DataFrame) -> DataFrame:
    """Live articles of a merged state: ``(id, title, content, updated_at)``."""
    return (state.where(F.col("kind") != DELETE)
                 .select("id", "title", "content", F.col("time").alias("updated_at")))


def apply_article_revisions(news: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row per live id after merging the feed into the delivered rows:
    ``(id, title, content, updated_at)``."""
    return current_articles(latest_events(row_events(news).unionByName(revision_events(revisions))))


def merge_events(state: DataFrame, revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of revisions into a stored state of events.

    ``state`` holds the winning event per id (live rows and tombstones).
    Returns ``(changed, touched)``: the new winning events of the ids the
    batch touches, and those ids. Untouched ids are not read again.
    """
    incoming = revision_events(revisions)
    touched = incoming.select("id").distinct()
    before = state.join(touched, "id", "left_semi").select(
        "id", "kind", "title", "content", "time", "prio", "rev")
    return latest_events(before.unionByName(incoming)), touched
