"""Article-level operators: usable rows, the title catalogue, rejects,
deduplication and repeated-id reports.

A delivered row is *usable* when its id parses as a 64-bit integer (see
:func:`textmine.functions.parse_id`) and its title and content are present;
blank strings count as present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmine.functions.ids import parse_id


def fill_missing(articles: DataFrame, value: str = "null", cols=None) -> DataFrame:
    """Replace null text columns (all, or those in ``cols``) with a literal
    text."""
    return articles.na.fill(value, subset=list(cols) if cols else None)


def usable_articles(news: DataFrame, *extra: str) -> DataFrame:
    """Usable delivered rows with the parsed id: ``id, title, content`` plus
    any ``extra`` columns. Repeated rows stay."""
    return (news.select(parse_id("id").alias("id"), "title", "content", *extra)
                .where(F.col("id").isNotNull() & F.col("title").isNotNull()
                       & F.col("content").isNotNull()))


def title_catalog(usable: DataFrame) -> DataFrame:
    """One row per article id: the greatest raw title (code-point order) of
    its usable rows. The partial aggregate collapses repeats of a hot id
    before the shuffle."""
    return usable.groupBy("id").agg(F.max("title").alias("title"))


def article_count(catalog: DataFrame) -> DataFrame:
    """Number of distinct articles, wordless ones included."""
    return catalog.agg(F.count("id").alias("n_articles"))


def reject_reason() -> F.Column:
    """Why a delivered row is not usable, or null when it is."""
    return (F.when(F.col("id").isNull(), "null_id")
             .when(parse_id("id").isNull(), "bad_id")
             .when(F.col("title").isNull(), "null_title")
             .when(F.col("content").isNull(), "null_content"))


def article_rejects(news: DataFrame) -> DataFrame:
    """Quarantine report: every unusable delivered row with the first
    reason that applies (null_id, bad_id, null_title, null_content)."""
    return (news.select("source_file", "line_no", F.col("id").alias("raw_id"),
                        reject_reason().alias("reason"))
                .where(F.col("reason").isNotNull()))


def dedupe_articles(news: DataFrame) -> DataFrame:
    """One current row per article id: the usable row landed last wins,
    ties by greater title, then content, then publication (nulls last).

    ``max_by`` over a struct ordering key is a plain aggregate, so repeats of
    a hot id are combined map-side instead of being sorted in one task.
    """
    usable = usable_articles(news, "publication", "landed_at")
    # Nulls sort first in a struct comparison; a flag makes a null
    # publication lose ties against any present one.
    key = F.struct("landed_at", "title", "content",
                   F.col("publication").isNotNull().alias("has_pub"), "publication")
    row = F.struct("title", "content", "publication", "landed_at")
    return (usable.groupBy("id")
                  .agg(F.max_by(row, key).alias("r"), F.count("*").alias("n_rows"))
                  .select("id", "r.title", "r.content", "r.publication", "r.landed_at",
                          "n_rows"))


def repeated_article_ids(news: DataFrame) -> DataFrame:
    """Ids with two or more usable rows: how many rows, how many distinct
    (title, content) versions, and the first and last landing times."""
    usable = usable_articles(news, "landed_at")
    return (usable.groupBy("id")
                  .agg(F.count("*").alias("n_rows"),
                       F.count_distinct("title", "content").alias("n_versions"),
                       F.min("landed_at").alias("first_landed"),
                       F.max("landed_at").alias("last_landed"))
                  .where(F.col("n_rows") >= 2))
