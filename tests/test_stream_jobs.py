"""Streaming jobs run to completion equal their reference SQL."""

import pytest

from compare import assert_same
from conftest import data_dir
from textmine.plans import stream_jobs, stream_sql

CASES = [
    (stream_jobs.stream_article_ingest, stream_sql.STREAM_ARTICLE_INGEST_SQL),
    (stream_jobs.stream_term_counts, stream_sql.STREAM_TERM_COUNTS_SQL),
    (stream_jobs.stream_keyword_search, stream_sql.STREAM_KEYWORD_SEARCH_SQL),
    (stream_jobs.stream_search_alerts, stream_sql.STREAM_SEARCH_ALERTS_SQL),
    (stream_jobs.stream_apply_revisions, stream_sql.STREAM_APPLY_REVISIONS_SQL),
    (stream_jobs.windowed_trending_terms, stream_sql.WINDOWED_TRENDING_TERMS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_job_matches_reference_sql(spark, job, query, scale):
    base = data_dir(scale)
    assert_same(job(spark, base), base, query)
