"""Reference SQL (DuckDB dialect) for the revision jobs."""

from textmine.plans.index_sql import _STOP, with_index

_REVISIONS = """
, revs AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, lower(regexp_replace(op, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS nop,
           row_number() OVER (PARTITION BY revision_id) AS r
    FROM article_revisions) WHERE r = 1),
valid AS (
  SELECT * FROM revs
  WHERE nop = 'delete' OR (nop = 'upsert' AND title IS NOT NULL AND content IS NOT NULL)),
events AS (
  SELECT id, 'row' AS kind, title, content, landed_at AS t, 0 AS prio, 0::BIGINT AS rev
  FROM usable_rows
  UNION ALL
  SELECT article_id, nop, title, content, changed_at, 1, revision_id FROM valid),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY t DESC, prio DESC, rev DESC,
                                 title DESC, content DESC) AS r
    FROM events) WHERE r = 1),
merged AS (SELECT id, title, content, t AS updated_at FROM winners WHERE kind <> 'delete')
"""

ORPHAN_REVISIONS_SQL = with_index(_REVISIONS + """
SELECT revision_id, article_id,
       CASE WHEN nop NOT IN ('upsert', 'delete') THEN 'bad_op'
            WHEN nop = 'upsert' AND (title IS NULL OR content IS NULL) THEN 'missing_text'
            ELSE 'unknown_id' END AS reason
FROM revs
WHERE nop NOT IN ('upsert', 'delete')
   OR (nop = 'upsert' AND (title IS NULL OR content IS NULL))
   OR article_id NOT IN (SELECT id FROM usable_rows)""")

APPLY_ARTICLE_REVISIONS_SQL = with_index(_REVISIONS + "SELECT * FROM merged")

_UPDATED = _REVISIONS + f"""
, touched AS (SELECT DISTINCT article_id AS id FROM valid),
fresh AS (
  SELECT id, term, count(*)::BIGINT AS tf FROM (
    SELECT id, lower(unnest(regexp_extract_all(concat_ws(' ', title, content),
           '[A-Za-z]{{2,}}'))) AS term
    FROM merged WHERE id IN (SELECT id FROM touched))
  WHERE term NOT IN ({_STOP}) GROUP BY id, term),
updated_tf AS (
  SELECT id, term, tf FROM tf WHERE id NOT IN (SELECT id FROM touched)
  UNION ALL SELECT id, term, tf FROM fresh),
updated_titles AS (
  SELECT id, title FROM catalog WHERE id NOT IN (SELECT id FROM touched)
  UNION ALL SELECT id, title FROM merged WHERE id IN (SELECT id FROM touched))
"""

INCREMENTAL_INDEX_UPDATE_SQL = with_index(_UPDATED + "SELECT id, term, tf FROM updated_tf")

SEARCH_UPDATED_INDEX_SQL = with_index(_UPDATED + """
, answers AS (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY tf DESC, id)::INTEGER AS rank FROM updated_tf)
SELECT request_id, rank, tf, id, title
FROM search_requests JOIN answers ON word = term JOIN updated_titles USING (id) WHERE rank <= 5""")
