"""Keyword search over the term-count table.

A search word is matched exactly against terms: no trimming or case folding,
so a capitalised word, a stop word or a phrase finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmine.operators.index import document_frequency, explode_terms, term_frequency
from textmine.operators.articles import usable_articles, title_catalog
from textmine.operators.ranking import global_rank, top_per_group

def hit_order():
    """Search order: tf descending, then id ascending."""
    return [F.desc("tf"), F.asc("id")]


def term_postings(tf: DataFrame, word: str) -> DataFrame:
    """The whole posting list of one word: ``(rank, id, tf)``, tf descending
    then id. The filter on ``term`` reaches the Parquet scan of a stored
    index; the numbering runs distributed (see :func:`global_rank`)."""
    hits = tf.where(F.col("term") == F.lit(word)).select("id", "tf")
    return global_rank(hits, hit_order()).select("rank", "id", "tf")


def attach_titles(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the raw title to hit rows. ``hits`` must be small (a top-k), since
    it is broadcast to the catalogue."""
    return catalog.join(F.broadcast(hits), "id")


def keyword_search(tf: DataFrame, catalog: DataFrame, word: str, k: int = 5) -> DataFrame:
    """The ``k`` articles with the largest count of ``word``, ties by smaller
    id: ``(rank, tf, id, title)``. The top-k runs as a partial top-k per task
    (``TakeOrderedAndProject``), so only ``k`` rows per task move."""
    top = (tf.where(F.col("term") == F.lit(word)).select("id", "tf")
             .orderBy(*hit_order()).limit(k))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*hit_order())))
    return attach_titles(ranked, catalog).select("rank", "tf", "id", "title")


def top_articles_per_term(tf: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Precomputed answers: for every term its ``k`` best articles,
    ``(term, rank, id, tf, title)``."""
    top = top_per_group(tf, ["term"], hit_order(), k)
    return top.join(catalog, "id").select("term", "rank", "id", "tf", "title")


def batch_keyword_search(tf: DataFrame, catalog: DataFrame, requests: DataFrame,
                         k: int = 5) -> DataFrame:
    """Answer every logged request: ``(request_id, rank, tf, id, title)``.

    Each distinct word is answered once: the index is semi-joined to the
    asked words, cut to ``k`` rows per word, given titles, and joined back to
    the requests. A very popular word's many requests meet at most ``k``
    answer rows, and adaptive execution splits that skewed join.
    """
    words = requests.select(F.col("word").alias("term")).where(F.col("term").isNotNull()).distinct()
    asked = tf.join(words, "term", "left_semi")
    answers = top_per_group(asked, ["term"], hit_order(), k).join(catalog, "id")
    return (requests.select("request_id", F.col("word").alias("term"))
                    .join(answers, "term")
                    .select("request_id", "rank", "tf", "id", "title"))


def title_keyword_search(news: DataFrame, word: str, k: int = 5) -> DataFrame:
    """The ``k`` articles whose titles use ``word`` most: ``(rank, tf, id,
    title)``; counts add up over an id's usable rows, the title shown is the
    catalogue's."""
    usable = usable_articles(news)
    title_tf = term_frequency(explode_terms(usable, text_cols=("title",)))
    return keyword_search(title_tf, title_catalog(usable), word, k)


def unanswered_searches(tf: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests whose word is no term of any article, null and empty words
    included: ``(request_id, word, requested_at)``."""
    terms = tf.select(F.col("term").alias("word")).distinct()
    return (requests.join(terms, "word", "left_anti")
                    .select("request_id", "word", "requested_at"))


def search_word_counts(tf: DataFrame, requests: DataFrame) -> DataFrame:
    """Per distinct logged word: how often it was asked and how many articles
    it finds (0 when none, and for the null word)."""
    asked = requests.groupBy("word").agg(F.count("*").alias("n_requests"))
    found = document_frequency(tf).withColumnRenamed("term", "word")
    return (asked.join(found, "word", "left")
                 .select("word", "n_requests",
                         F.coalesce(F.col("df"), F.lit(0)).cast("bigint").alias("n_articles")))
