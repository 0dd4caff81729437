"""Reference SQL (DuckDB dialect) for the cleaning, validation and
monitoring jobs."""

from textmine.functions.stopwords import (
    CONTRACTION_PIECES,
    ENGLISH_STOP_WORDS,
    PUNCTUATION_TOKENS,
)
from textmine.plans.index_sql import _STOP, _WS, with_index

_PUNCT_DROP = ", ".join("'" + w.replace("'", "''") + "'"
                        for w in list(ENGLISH_STOP_WORDS) + list(CONTRACTION_PIECES)
                        + list(PUNCTUATION_TOKENS))

_PARSED_ID = (f"CASE WHEN regexp_full_match(id, '{_WS}[+-]?[0-9]+{_WS}') THEN "
              f"try_cast(regexp_extract(id, '^{_WS}([+-]?[0-9]+){_WS}$', 1) AS BIGINT) END")


def _clean(col: str) -> str:
    return (f"array_to_string(list_filter(list_transform(regexp_extract_all({col}, "
            f"'[A-Za-z]{{2,}}'), lambda x: lower(x)), lambda x: x NOT IN ({_STOP})), ' ')")


_WORD = (r"[\p{L}\p{M}\p{N}]+(?:[-.][\p{L}\p{M}\p{N}]+|[,:]\p{N}+)*|\.\.\.|"
         r"[^\p{L}\p{M}\p{N}\p{Z}\s\x0B]")


def _clean_punct(col: str) -> str:
    return (f"array_to_string(list_filter(list_transform(regexp_extract_all("
            f"coalesce({col}, 'null'), '{_WORD}'), lambda x: lower(x)), lambda x: x NOT IN ({_PUNCT_DROP})), ' ')")


CLEAN_ARTICLES_SQL = f"""
SELECT {_PARSED_ID} AS id, {_clean('title')} AS title, {_clean('content')} AS content
FROM news_articles WHERE id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL"""

CLEAN_ARTICLES_PUNCT_SQL = f"""
SELECT id, {_clean_punct('title')} AS title, {_clean_punct('content')} AS content
FROM news_articles"""

ARTICLE_REJECTS_SQL = f"""
SELECT source_file, line_no, id AS raw_id,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN ({_PARSED_ID}) IS NULL THEN 'bad_id'
            WHEN title IS NULL THEN 'null_title'
            ELSE 'null_content' END AS reason
FROM news_articles
WHERE id IS NULL OR ({_PARSED_ID}) IS NULL OR title IS NULL OR content IS NULL"""

DEDUPE_ARTICLES_SQL = with_index("""
SELECT id, title, content, publication, landed_at, n_rows FROM (
  SELECT id, title, content, publication, landed_at,
         count(*) OVER (PARTITION BY id)::BIGINT AS n_rows,
         row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, title DESC, content DESC,
                            publication DESC NULLS LAST) AS r
  FROM usable_rows) WHERE r = 1""")

REPEATED_ARTICLE_IDS_SQL = with_index("""
SELECT id, count(*)::BIGINT AS n_rows, count(DISTINCT (title, content))::BIGINT AS n_versions,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM usable_rows GROUP BY id HAVING count(*) >= 2""")

DUPLICATE_CONTENT_GROUPS_SQL = with_index(f"""
, latest AS (
  SELECT id, {_clean('content')} AS k FROM (
    SELECT id, content, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, content DESC) r
    FROM usable_rows) WHERE r = 1),
g AS (SELECT k, min(id) AS group_id, count(*)::BIGINT AS group_size FROM latest
      WHERE k <> '' GROUP BY k HAVING count(*) >= 2)
SELECT id, group_id, group_size FROM latest JOIN g USING (k)""")

_PUB = """
pubs AS (SELECT lower(trim(name)) AS k, publication_id FROM publications),
rows_p AS (
  SELECT n.*, p.publication_id,
         ({parsed}) IS NOT NULL AND n.title IS NOT NULL AND n.content IS NOT NULL AS usable
  FROM news_articles n
  LEFT JOIN pubs p ON p.k = lower(regexp_replace(n.publication, '^{ws}|{ws}$', '', 'g')))
""".format(parsed=_PARSED_ID.replace("id,", "n.id,").replace("(id", "(n.id"),
           ws=r"[ \t\n\x0B\f\r]+")

DAILY_LANDING_COUNTS_SQL = "WITH " + _PUB + """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, publication_id,
       count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE usable)::BIGINT AS n_usable,
       count(DISTINCT source_file)::BIGINT AS n_files
FROM rows_p GROUP BY 1, 2"""

LATE_ARRIVALS_SQL = "WITH " + _PUB + """
, d AS (
  SELECT publication_id,
         CASE WHEN regexp_full_match(published, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(published, '%Y-%m-%d') END AS pday,
         timezone('UTC', landed_at) AS landed
  FROM rows_p)
SELECT publication_id, count(*)::BIGINT AS n_rows, count(pday)::BIGINT AS n_dated,
       count(*) FILTER (WHERE landed >= pday + INTERVAL 4 DAY)::BIGINT AS n_late,
       CASE WHEN count(pday) > 0
            THEN (count(*) FILTER (WHERE landed >= pday + INTERVAL 4 DAY)) / count(pday) END
         AS late_share
FROM d GROUP BY publication_id"""

PUBLICATION_ARTICLE_STATS_SQL = "WITH " + _PUB + f"""
, r AS (
  SELECT publication_id, usable,
         CASE WHEN usable THEN {_PARSED_ID} END AS pid,
         CASE WHEN usable THEN len(list_filter(list_transform(regexp_extract_all(
              concat_ws(' ', title, content), '[A-Za-z]{{2,}}'), lambda x: lower(x)),
              lambda x: x NOT IN ({_STOP}))) END AS n_terms
  FROM rows_p)
SELECT publication_id, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE usable)::BIGINT AS n_usable,
       count(DISTINCT pid)::BIGINT AS n_articles, coalesce(sum(n_terms), 0)::BIGINT AS n_terms,
       CASE WHEN count(*) FILTER (WHERE usable) > 0
            THEN sum(n_terms) / count(*) FILTER (WHERE usable) END AS avg_terms
FROM r GROUP BY publication_id"""

PUBLICATION_WORD_COUNTS_SQL = "WITH " + _PUB + f"""
, t AS (
  SELECT publication_id, term FROM (
    SELECT publication_id, lower(unnest(regexp_extract_all(concat_ws(' ', title, content),
           '[A-Za-z]{{2,}}'))) AS term FROM rows_p WHERE usable)
  WHERE term NOT IN ({_STOP})),
tot AS (SELECT publication_id, term, count(*)::BIGINT AS total FROM t GROUP BY 1, 2)
SELECT publication_id, rank, term, total FROM (
  SELECT publication_id, term, total,
         row_number() OVER (PARTITION BY publication_id ORDER BY total DESC, term)::INTEGER AS rank
  FROM tot) WHERE rank <= 10"""

MONTHLY_TERM_COUNTS_SQL = with_index(f"""
, rowterms AS (
  SELECT row_number() OVER () AS rid,
         CAST(date_trunc('month', timezone('UTC', landed_at)) AS DATE) AS month,
         list_filter(list_transform(regexp_extract_all(concat_ws(' ', title, content),
           '[A-Za-z]{{2,}}'), lambda x: lower(x)), lambda x: x NOT IN ({_STOP})) AS ts
  FROM usable_rows),
occ AS (SELECT rid, month, unnest(ts) AS term FROM rowterms)
SELECT month, term, count(*)::BIGINT AS total, count(DISTINCT rid)::BIGINT AS n_rows
FROM occ GROUP BY month, term""")

