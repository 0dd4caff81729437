"""Index and search jobs against their reference SQL on the corpus tables."""

import pytest

from compare import assert_same
from textmine.plans import index_jobs as jobs
from textmine.plans import index_sql as sql

CASES = [
    ("build_term_index", "BUILD_TERM_INDEX_SQL"),
    ("title_catalog", "TITLE_CATALOG_SQL"),
    ("article_count", "ARTICLE_COUNT_SQL"),
    ("corpus_word_count", "CORPUS_WORD_COUNT_SQL"),
    ("document_frequency", "DOCUMENT_FREQUENCY_SQL"),
    ("top_terms", "TOP_TERMS_SQL"),
    ("term_tfidf", "TERM_TFIDF_SQL"),
    ("term_postings", "TERM_POSTINGS_SQL"),
    ("keyword_search", "KEYWORD_SEARCH_SQL"),
    ("title_keyword_search", "TITLE_KEYWORD_SEARCH_SQL"),
    ("top_articles_per_term", "TOP_ARTICLES_PER_TERM_SQL"),
    ("batch_keyword_search", "BATCH_KEYWORD_SEARCH_SQL"),
    ("unanswered_searches", "UNANSWERED_SEARCHES_SQL"),
    ("search_word_counts", "SEARCH_WORD_COUNTS_SQL"),
    ("corpus_statistics", "CORPUS_STATISTICS_SQL"),
    ("relevance_search", "RELEVANCE_SEARCH_SQL"),
    ("related_articles_by_tfidf", "RELATED_ARTICLES_BY_TFIDF_SQL"),
    ("search_spelling_suggestions", "SEARCH_SPELLING_SUGGESTIONS_SQL"),
    ("phrase_search", "PHRASE_SEARCH_SQL"),
    ("key_phrases", "KEY_PHRASES_SQL"),
    ("term_cooccurrence", "TERM_COOCCURRENCE_SQL"),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, query, scale):
    from conftest import data_dir

    base = data_dir(scale)
    assert_same(getattr(jobs, job)(spark, base), base, getattr(sql, query))
