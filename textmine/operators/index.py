"""The term index: term counts per article and the tables derived from them.

The central table is flat, ``tf(id, term, tf)``; the inverted index and the
article vectors are nested views of it. Search and similarity read the flat
table, so no query depends on one oversized cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textmine.functions.stopwords import ENGLISH_STOP_WORDS
from textmine.functions.text import TERM_PATTERN
from textmine.operators.articles import article_count, title_catalog, usable_articles
from textmine.operators.ranking import top_per_group

TERM_VECTOR = T.ArrayType(T.StructType([T.StructField("term", T.StringType()),
                                        T.StructField("tf", T.LongType())]))
POSTINGS = T.ArrayType(T.StructType([T.StructField("id", T.LongType()),
                                     T.StructField("tf", T.LongType())]))

BLOCK_POSTINGS = 4096


def explode_terms(articles: DataFrame, text_cols=("title", "content"),
                  stop_words=ENGLISH_STOP_WORDS, keep=("id",)) -> DataFrame:
    """One row per term occurrence: ``keep`` columns plus ``term``.

    Title and content are joined by a space so their letter runs stay apart,
    the runs are exploded, and stop words are removed as a row filter (an
    ``InSet`` that stays inside code generation).
    """
    text = F.concat_ws(" ", *[F.col(c) for c in text_cols])
    runs = F.explode(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0))
    return (articles.select(*keep, runs.alias("run"))
                    .select(*keep, F.lower("run").alias("term"))
                    .where(~F.col("term").isin(list(stop_words))))


def term_frequency(terms: DataFrame, keys=("id",)) -> DataFrame:
    """Occurrences of each term per key: ``(*keys, term, tf)``."""
    return terms.groupBy(*keys, "term").agg(F.count("*").alias("tf"))


def build_index(news: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The term-count table and the title catalogue of a delivered corpus.

    Returns ``(tf, catalog)``: ``tf(id, term, tf)`` over all usable rows of
    each id (repeats add up), and ``catalog(id, title)`` with one row per
    article, wordless articles included.
    """
    usable = usable_articles(news)
    tf = term_frequency(explode_terms(usable))
    return tf, title_catalog(usable)


def inverted_index(tf: DataFrame) -> DataFrame:
    """For each term its postings ``(id, tf)``, tf descending then id.

    The list of a term is one cell, so this is an output format; stored
    indexes keep the flat table sorted by term instead (see
    :func:`sorted_postings`).
    """
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("tf")).alias("k"), "id")))
    return (tf.groupBy("term").agg(ordered.alias("p"))
              .select("term", F.transform("p", lambda e: F.struct(
                  e["id"].alias("id"), (-e["k"]).alias("tf"))).cast(POSTINGS).alias("postings")))


def sorted_postings(tf: DataFrame) -> DataFrame:
    """The flat index in posting order: term, then tf descending, then id.

    Written as Parquet, the term column's min/max statistics let a lookup of
    one term skip all other row groups, and range partitioning on the whole
    sort key lets a very common term span several files.
    """
    return tf.select("term", "id", "tf").orderBy("term", F.desc("tf"), "id")


def posting_blocks(tf: DataFrame) -> DataFrame:
    """The inverted index as it is stored: ``term, block, most, postings``.

    The postings of a term, tf descending then id, are cut into blocks of at
    most ``BLOCK_POSTINGS``, so that no cell grows with the corpus; ``block``
    ascends in that order and ``most`` is the largest tf in the block. The
    postings are sorted over all tasks, and a block is a piece of a task's rows.
    """
    placed = sorted_postings(tf).withColumn("place", F.monotonically_increasing_id())
    block = F.floor(F.col("place") / BLOCK_POSTINGS)
    ordered = F.sort_array(F.collect_list(F.struct("place", "id", "tf")))
    return (placed.groupBy("term", block.alias("block"))
            .agg(F.max("tf").alias("most"), ordered.alias("p"))
            .select("term", "block", "most",
                    F.transform("p", lambda e: F.struct(e["id"].alias("id"), e["tf"].alias("tf")))
                    .cast(POSTINGS).alias("postings"))
            .sortWithinPartitions("term", "block"))


def article_vectors(tf: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every article with its terms ``(term, tf)``, tf descending then term;
    an article without terms gets an empty list."""
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("tf")).alias("k"), "term")))
    vectors = (tf.groupBy("id").agg(ordered.alias("v"))
                 .select("id", F.transform("v", lambda e: F.struct(
                     e["term"].alias("term"), (-e["k"]).alias("tf"))).alias("terms")))
    empty = F.array().cast(TERM_VECTOR)
    return (catalog.select("id").join(vectors, "id", "left")
                   .select("id", F.coalesce("terms", empty).cast(TERM_VECTOR).alias("terms")))


def corpus_word_count(tf: DataFrame) -> DataFrame:
    """Total occurrences of each term over the corpus."""
    return tf.groupBy("term").agg(F.sum("tf").alias("total"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """Number of articles using each term (its posting-list length)."""
    return tf.groupBy("term").agg(F.count("*").alias("df"))


def top_terms(tf: DataFrame, n: int = 10, min_tf: int = 2) -> DataFrame:
    """Each article's profile: its ``n`` most frequent terms with tf at least
    ``min_tf``, tf descending then term; ``(id, rank, term, tf)``."""
    return (top_per_group(tf.where(F.col("tf") >= min_tf), ["id"],
                          [F.desc("tf"), F.asc("term")], n)
            .select("id", "rank", "term", "tf"))


def term_tfidf(tf: DataFrame, catalog: DataFrame) -> DataFrame:
    """``tf * ln((N + 1) / (df + 1))`` for every article-term count, with N
    the number of articles and df the term's document frequency.

    N is a scalar subquery, evaluated once; df is joined on term, and a
    common term's many rows are split by the adaptive skew-join handling.
    """
    n = article_count(catalog).scalar()
    df = document_frequency(tf)
    return (tf.join(df, "term")
              .select("id", "term", "tf",
                      (F.col("tf") * F.log((n + 1) / (F.col("df") + 1))).alias("tfidf")))


def article_lengths(tf: DataFrame, catalog: DataFrame) -> DataFrame:
    """Number of terms of each article, 0 for a wordless one."""
    lengths = tf.groupBy("id").agg(F.sum("tf").alias("n_terms"))
    return (catalog.select("id").join(lengths, "id", "left")
                   .select("id", F.coalesce("n_terms", F.lit(0)).alias("n_terms")))


def corpus_statistics(news: DataFrame, tf: DataFrame, catalog: DataFrame) -> DataFrame:
    """One-row size profile of a corpus and its index."""
    usable = usable_articles(news)
    rows = news.agg(F.count("*").alias("n_rows"))
    n_usable = usable.agg(F.count("*").alias("n_usable"))
    worded = tf.select("id").distinct()
    articles = (catalog.join(worded.withColumn("has_terms", F.lit(True)), "id", "left")
                       .agg(F.count("*").alias("n_articles"),
                            F.count_if(F.col("has_terms").isNull()).alias("n_wordless")))
    pairs = tf.agg(F.coalesce(F.sum("tf"), F.lit(0)).alias("n_tokens"),
                   F.count("*").alias("n_pairs"))
    dfs = document_frequency(tf).agg(F.count("*").alias("n_terms"),
                                     F.coalesce(F.max("df"), F.lit(0)).alias("longest_posting"))
    return rows.select(
        "n_rows",
        n_usable.scalar().alias("n_usable"),
        articles.select("n_articles").scalar().alias("n_articles"),
        articles.select("n_wordless").scalar().alias("n_wordless"),
        pairs.select("n_tokens").scalar().cast("bigint").alias("n_tokens"),
        pairs.select("n_pairs").scalar().alias("n_pairs"),
        dfs.select("n_terms").scalar().alias("n_terms"),
        dfs.select("longest_posting").scalar().cast("bigint").alias("longest_posting"),
    )


__all__ = [
    "article_lengths",
    "article_vectors",
    "build_index",
    "corpus_statistics",
    "corpus_word_count",
    "document_frequency",
    "explode_terms",
    "inverted_index",
    "posting_blocks",
    "sorted_postings",
    "term_frequency",
    "term_tfidf",
    "top_terms",
]
