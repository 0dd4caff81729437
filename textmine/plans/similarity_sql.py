"""Reference SQL (DuckDB dialect) for the related-article jobs."""

from textmine.plans.index_jobs import QUERY_ARTICLE
from textmine.plans.index_sql import with_index
from textmine.plans.similarity_jobs import PROFILE_ARTICLE

Q = QUERY_ARTICLE

# Scores of every ordered pair of distinct articles, zero when they share
# nothing; built by brute force over the catalogue.
_PAIR_SCORES = """
, shared AS (
  SELECT a.id AS q, b.id, sum(a.tf + b.tf) AS similarity, count(*) AS words
  FROM tf a JOIN tf b ON a.term = b.term AND a.id <> b.id GROUP BY a.id, b.id),
pairs AS (
  SELECT c1.id AS q, c2.id, coalesce(s.similarity, 0)::BIGINT AS similarity,
         coalesce(s.words, 0)::BIGINT AS words
  FROM catalog c1 JOIN catalog c2 ON c1.id <> c2.id
  LEFT JOIN shared s ON s.q = c1.id AND s.id = c2.id)
"""

_PROFILES = """
, prof AS (
  SELECT id, term, tf FROM (
    SELECT id, term, tf,
           row_number() OVER (PARTITION BY id ORDER BY tf DESC, term) AS r
    FROM tf WHERE tf >= 2) WHERE r <= 10),
prof_pairs AS (
  SELECT a.id AS q, b.id, sum(a.tf + b.tf)::BIGINT AS similarity, count(*)::BIGINT AS words
  FROM prof a JOIN prof b ON a.term = b.term AND a.id <> b.id GROUP BY a.id, b.id)
"""

SHARED_TERMS_SQL = with_index(f"""
SELECT d.id, d.term, q.tf AS query_tf, d.tf
FROM tf d JOIN tf q ON q.term = d.term AND q.id = {Q} WHERE d.id <> {Q}""")

RANK_SIMILAR_SQL = with_index(_PAIR_SCORES + f"""
SELECT row_number() OVER (ORDER BY similarity DESC, id)::INTEGER AS rank, id, similarity, words
FROM pairs WHERE q = {Q}""")

RELATED_ARTICLES_SQL = with_index(_PAIR_SCORES + f"""
SELECT c.id, c.title,
       (SELECT list(id ORDER BY similarity DESC, id) FROM (
          SELECT id, similarity FROM pairs WHERE q = {Q} ORDER BY similarity DESC, id LIMIT 5))
         AS related_ids
FROM catalog c WHERE c.id = {Q}""")

RELATED_BY_TOP_TERMS_SQL = with_index(_PROFILES + f"""
SELECT rank, id, similarity, words FROM (
  SELECT row_number() OVER (ORDER BY similarity DESC, id)::INTEGER AS rank, id, similarity, words
  FROM prof_pairs WHERE q = {PROFILE_ARTICLE}) WHERE rank <= 5""")

ARTICLE_LOOKUP_SQL = with_index(f"""
SELECT c.id, c.title,
       coalesce((SELECT list({{'term': term, 'tf': tf}} ORDER BY tf DESC, term)
                 FROM tf WHERE tf.id = c.id), []) AS terms
FROM catalog c WHERE c.id = {Q}""")

BATCH_RELATED_ARTICLES_SQL = with_index(_PAIR_SCORES + """
, ranked AS (
  SELECT q, id, similarity, words,
         row_number() OVER (PARTITION BY q ORDER BY similarity DESC, id)::INTEGER AS rank
  FROM pairs)
SELECT r.request_id, k.rank, k.id, k.similarity, k.words
FROM related_requests r JOIN ranked k ON k.q = r.article_id WHERE k.rank <= 5""")

BATCH_RELATED_BY_TOP_TERMS_SQL = with_index(_PROFILES + """
, ranked AS (
  SELECT q, id, similarity, words,
         row_number() OVER (PARTITION BY q ORDER BY similarity DESC, id)::INTEGER AS rank
  FROM prof_pairs)
SELECT r.request_id, k.rank, k.id, k.similarity, k.words
FROM related_requests r JOIN ranked k ON k.q = r.article_id WHERE k.rank <= 5""")

ALL_PAIRS_RELATED_SQL = with_index(_PAIR_SCORES + """
SELECT q AS id, rank, id AS related_id, similarity, words FROM (
  SELECT q, id, similarity, words,
         row_number() OVER (PARTITION BY q ORDER BY similarity DESC, id)::INTEGER AS rank
  FROM pairs) WHERE rank <= 5""")

ALL_PAIRS_RELATED_PROFILES_SQL = with_index(_PROFILES + """
SELECT q AS id, rank, id AS related_id, similarity, words FROM (
  SELECT q, id, similarity, words,
         row_number() OVER (PARTITION BY q ORDER BY similarity DESC, id)::INTEGER AS rank
  FROM prof_pairs) WHERE rank <= 5""")

DOCUMENT_VECTORS_SQL = with_index("""
SELECT c.id,
       coalesce((SELECT list({'term': term, 'tf': tf} ORDER BY tf DESC, term)
                 FROM tf WHERE tf.id = c.id), []) AS terms
FROM catalog c""")

INVERTED_INDEX_SQL = with_index("""
SELECT term, list({'id': id, 'tf': tf} ORDER BY tf DESC, id) AS postings
FROM tf GROUP BY term""")
