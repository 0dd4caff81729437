"""Jobs that build and query the term index of a delivered news corpus.

Each job takes a session and the folder holding the corpus tables
(``news_articles.parquet`` and friends) and returns a DataFrame. Jobs that
produce a stored table write it under the session's shared folder and
return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmine.operators import index as ix
from textmine.operators import cooccurrence, phrases, relevance, search
from textmine.operators.articles import article_count as count_articles
from textmine.operators.articles import usable_articles
from textmine.session import new_table_path
from textmine.sources.tables import news_articles, related_requests, search_requests

# Parameters of the single-word and single-article jobs.
SEARCH_WORD = "groatfaix"
QUERY_ARTICLE = 100000007
TOP_K = 5


def load_index(spark: SparkSession, base_dir: str):
    """``(news, tf, catalog)`` for the corpus in ``base_dir``."""
    news = news_articles(spark, base_dir)
    tf, catalog = ix.build_index(news)
    return news, tf, catalog


def write_table(df: DataFrame, name: str, sort_cols=None) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and return
    the written table."""
    spark = df.sparkSession
    path = new_table_path(spark, name)
    out = df.orderBy(*sort_cols) if sort_cols else df
    out.write.parquet(path)
    return spark.read.parquet(path)


def build_term_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the four index tables and return the term-count table.

    * term counts ``(id, term, tf)``, sorted by term so a one-term lookup
      reads only the row groups holding that term;
    * the title catalogue ``(id, title)``;
    * the inverted index: each term with its postings, tf descending then
      id, in blocks of bounded size (see :func:`ix.posting_blocks`);
    * the article vectors ``(id, terms)``.
    """
    _, tf, catalog = load_index(spark, base_dir)
    tf = write_table(tf, "term_counts", ["term", "id"])
    catalog = write_table(catalog, "title_catalog")
    write_table(ix.posting_blocks(tf), "inverted_index")
    write_table(ix.article_vectors(tf, catalog), "article_vectors")
    return tf


def title_catalog(spark, base_dir):
    """One raw title per article id."""
    return load_index(spark, base_dir)[2]


def article_count(spark, base_dir):
    """Number of distinct articles, wordless ones included."""
    return count_articles(load_index(spark, base_dir)[2])


def inverted_index(spark, base_dir):
    """Nested inverted index: postings per term, most frequent first."""
    return ix.inverted_index(load_index(spark, base_dir)[1])


def article_vectors(spark, base_dir):
    """Per-article term vectors, most frequent first."""
    _, tf, catalog = load_index(spark, base_dir)
    return ix.article_vectors(tf, catalog)


def corpus_word_count(spark, base_dir):
    """Occurrences of every term over the corpus."""
    return ix.corpus_word_count(load_index(spark, base_dir)[1])


def document_frequency(spark, base_dir):
    """Number of articles using each term."""
    return ix.document_frequency(load_index(spark, base_dir)[1])


def top_terms(spark, base_dir):
    """Ten-term profile of every article."""
    return ix.top_terms(load_index(spark, base_dir)[1])


def term_tfidf(spark, base_dir):
    """Term counts weighted by inverse document frequency."""
    _, tf, catalog = load_index(spark, base_dir)
    return ix.term_tfidf(tf, catalog)


def corpus_statistics(spark, base_dir):
    """One-row size profile of the corpus and its index."""
    news, tf, catalog = load_index(spark, base_dir)
    return ix.corpus_statistics(news, tf, catalog)


def term_postings(spark, base_dir):
    """Full posting list of the search word."""
    return search.term_postings(load_index(spark, base_dir)[1], SEARCH_WORD)


def keyword_search(spark, base_dir):
    """The five articles that use the search word most."""
    _, tf, catalog = load_index(spark, base_dir)
    return search.keyword_search(tf, catalog, SEARCH_WORD, TOP_K)


def title_keyword_search(spark, base_dir):
    """The five articles whose titles use the search word most."""
    news = news_articles(spark, base_dir)
    return search.title_keyword_search(news, SEARCH_WORD, TOP_K)


def top_articles_per_term(spark, base_dir):
    """Precomputed top-five answers for every term, written as a table."""
    _, tf, catalog = load_index(spark, base_dir)
    return write_table(search.top_articles_per_term(tf, catalog, TOP_K), "term_answers",
                       ["term", "rank"])


def batch_keyword_search(spark, base_dir):
    """Answers to every logged search request."""
    _, tf, catalog = load_index(spark, base_dir)
    return search.batch_keyword_search(tf, catalog, search_requests(spark, base_dir), TOP_K)


def unanswered_searches(spark, base_dir):
    """Logged search requests that found nothing."""
    return search.unanswered_searches(load_index(spark, base_dir)[1],
                                      search_requests(spark, base_dir))


def search_word_counts(spark, base_dir):
    """How often each logged word was asked and how many articles it finds."""
    return search.search_word_counts(load_index(spark, base_dir)[1],
                                     search_requests(spark, base_dir))


def relevance_search(spark, base_dir):
    """The five most relevant articles for every logged search, phrases and
    capitalised words included."""
    tf, catalog = _stored_index(spark, base_dir)
    return relevance.relevance_search(tf, catalog, search_requests(spark, base_dir), TOP_K)


def phrase_search(spark, base_dir):
    """The five articles that use each logged search most often as an exact
    phrase, found in a stored index of word positions."""
    positions, catalog = _stored_positions(spark, base_dir)
    return phrases.phrase_search(positions, catalog, search_requests(spark, base_dir), TOP_K)


def key_phrases(spark, base_dir):
    """The five phrases that tell most about each article."""
    return phrases.key_phrases(*_stored_positions(spark, base_dir), TOP_K)


def term_cooccurrence(spark, base_dir):
    """For every term the five that most often appear in the same articles,
    written as a table of query suggestions."""
    tf, _ = _stored_index(spark, base_dir)
    return write_table(cooccurrence.term_cooccurrence(tf, TOP_K), "term_suggestions", ["term", "rank"])


def search_spelling_suggestions(spark, base_dir):
    """The closest term for every logged search word that finds nothing."""
    return relevance.spelling_suggestions(load_index(spark, base_dir)[1], search_requests(spark, base_dir))


def related_articles_by_tfidf(spark, base_dir):
    """Answers to every logged related-articles request by the direction of
    term weights, so that long articles do not dominate."""
    tf, catalog = _stored_index(spark, base_dir)
    asked = related_requests(spark, base_dir).select("request_id", F.col("article_id").alias("q"))
    answers = relevance.related_by_tfidf(tf, catalog, asked.where("q is not null"), TOP_K)
    return asked.join(answers, "q").select("request_id", "rank", "id", "similarity")


def _stored_index(spark, base_dir):
    """Term counts and catalogue written once, for jobs that read them often."""
    _, tf, catalog = load_index(spark, base_dir)
    return write_table(tf, "term_counts"), write_table(catalog, "title_catalog")


def _stored_positions(spark, base_dir):
    """The stored index of word positions and the catalogue of its articles."""
    usable = usable_articles(news_articles(spark, base_dir))
    return write_table(phrases.word_positions(usable), "word_positions"), ix.title_catalog(usable)
