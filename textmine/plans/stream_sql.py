"""Reference SQL (DuckDB dialect) for the streaming jobs, stating their
final result once every input row has arrived."""

from textmine.plans import index_sql, revision_sql
from textmine.plans.article_sql import _PARSED_ID, _clean
from textmine.plans.index_sql import _STOP, with_index

STREAM_ARTICLE_INGEST_SQL = f"""
SELECT {_PARSED_ID} AS id, {_clean('title')} AS title, {_clean('content')} AS content,
       source_file, line_no, landed_at
FROM news_articles WHERE id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL"""

STREAM_TERM_COUNTS_SQL = index_sql.CORPUS_WORD_COUNT_SQL

STREAM_KEYWORD_SEARCH_SQL = index_sql.BATCH_KEYWORD_SEARCH_SQL

STREAM_APPLY_REVISIONS_SQL = revision_sql.APPLY_ARTICLE_REVISIONS_SQL

STREAM_SEARCH_ALERTS_SQL = with_index(f"""
, uses AS (
  SELECT landed_at, id, title, lower(unnest(regexp_extract_all(concat_ws(' ', title, content),
         '[A-Za-z]{{2,}}'))) AS term FROM usable_rows),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY term ORDER BY landed_at, id, title DESC) AS r
    FROM uses WHERE term NOT IN ({_STOP})) WHERE r = 1)
SELECT request_id, id, title, landed_at FROM search_requests JOIN firsts ON term = word
WHERE landed_at > requested_at""")

WINDOWED_TRENDING_TERMS_SQL = with_index(f"""
, counted AS (
  SELECT CAST(try_strptime(published, '%Y-%m-%d') AS DATE) AS day, title, content
  FROM usable_rows
  WHERE regexp_full_match(published, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(published, '%Y-%m-%d') IS NOT NULL
    AND timezone('UTC', landed_at) < try_strptime(published, '%Y-%m-%d') + INTERVAL 4 DAY),
occ AS (
  SELECT day, term FROM (
    SELECT day, lower(unnest(regexp_extract_all(concat_ws(' ', title, content),
           '[A-Za-z]{{2,}}'))) AS term FROM counted)
  WHERE term NOT IN ({_STOP})),
tot AS (SELECT day, term, count(*)::BIGINT AS total FROM occ GROUP BY day, term)
SELECT day, rank, term, total FROM (
  SELECT day, term, total,
         row_number() OVER (PARTITION BY day ORDER BY total DESC, term)::INTEGER AS rank
  FROM tot) WHERE rank <= 10""")
