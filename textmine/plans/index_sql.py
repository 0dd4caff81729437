"""Reference SQL (DuckDB dialect) for the index and search jobs.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns; the tests run it with
DuckDB and compare. The shared prefix defines usable rows, term counts and
the title catalogue exactly as the jobs do.
"""

from textmine.functions.stopwords import ENGLISH_STOP_WORDS
from textmine.plans.index_jobs import SEARCH_WORD

_STOP = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)
_WS = r"[ \t\n\x0B\f\r]*"

# Usable rows, their terms (title then content), tf(id, term) and the
# catalogue of raw titles.
INDEX_CTES = rf"""
usable AS (
  SELECT CASE WHEN regexp_full_match(id, '{_WS}[+-]?[0-9]+{_WS}')
              THEN try_cast(regexp_extract(id, '^{_WS}([+-]?[0-9]+){_WS}$', 1) AS BIGINT)
         END AS id, title, content, publication, landed_at, published, source_file
  FROM news_articles
  WHERE title IS NOT NULL AND content IS NOT NULL
),
usable_rows AS (SELECT * FROM usable WHERE id IS NOT NULL),
occurrences AS (
  SELECT id, lower(unnest(regexp_extract_all(concat_ws(' ', title, content), '[A-Za-z]{{2,}}'))) AS term
  FROM usable_rows
),
terms AS (SELECT id, term FROM occurrences WHERE term NOT IN ({_STOP})),
tf AS (SELECT id, term, count(*)::BIGINT AS tf FROM terms GROUP BY id, term),
catalog AS (SELECT id, max(title) AS title FROM usable_rows GROUP BY id)
"""


def with_index(body: str) -> str:
    return "WITH " + INDEX_CTES + body


BUILD_TERM_INDEX_SQL = with_index("SELECT id, term, tf FROM tf")

TITLE_CATALOG_SQL = with_index("SELECT id, title FROM catalog")

ARTICLE_COUNT_SQL = with_index("SELECT count(*)::BIGINT AS n_articles FROM catalog")

CORPUS_WORD_COUNT_SQL = with_index(
    "SELECT term, sum(tf)::BIGINT AS total FROM tf GROUP BY term")

DOCUMENT_FREQUENCY_SQL = with_index(
    "SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term")

TOP_TERMS_SQL = with_index("""
SELECT id, rank, term, tf FROM (
  SELECT id, term, tf,
         row_number() OVER (PARTITION BY id ORDER BY tf DESC, term)::INTEGER AS rank
  FROM tf WHERE tf >= 2) WHERE rank <= 10""")

TERM_TFIDF_SQL = with_index("""
SELECT id, term, tf,
       tf * ln(((SELECT count(*) FROM catalog) + 1) / (df + 1.0)) AS tfidf
FROM tf JOIN (SELECT term, count(*) AS df FROM tf GROUP BY term) USING (term)""")

TERM_POSTINGS_SQL = with_index(f"""
SELECT row_number() OVER (ORDER BY tf DESC, id)::INTEGER AS rank, id, tf
FROM tf WHERE term = '{SEARCH_WORD}'""")

KEYWORD_SEARCH_SQL = with_index(f"""
SELECT rank, tf, id, title FROM (
  SELECT row_number() OVER (ORDER BY tf DESC, id)::INTEGER AS rank, id, tf
  FROM tf WHERE term = '{SEARCH_WORD}') JOIN catalog USING (id)
WHERE rank <= 5""")

TITLE_KEYWORD_SEARCH_SQL = with_index(f"""
, title_tf AS (
  SELECT id, count(*)::BIGINT AS tf FROM (
    SELECT id, lower(unnest(regexp_extract_all(title, '[A-Za-z]{{2,}}'))) AS term FROM usable_rows)
  WHERE term = '{SEARCH_WORD}' GROUP BY id)
SELECT rank, tf, id, title FROM (
  SELECT row_number() OVER (ORDER BY tf DESC, id)::INTEGER AS rank, id, tf FROM title_tf)
JOIN catalog USING (id) WHERE rank <= 5""")

TOP_ARTICLES_PER_TERM_SQL = with_index("""
SELECT term, rank, id, tf, title FROM (
  SELECT term, id, tf,
         row_number() OVER (PARTITION BY term ORDER BY tf DESC, id)::INTEGER AS rank
  FROM tf) JOIN catalog USING (id) WHERE rank <= 5""")

BATCH_KEYWORD_SEARCH_SQL = with_index("""
, answers AS (
  SELECT term, rank, id, tf FROM (
    SELECT term, id, tf,
           row_number() OVER (PARTITION BY term ORDER BY tf DESC, id)::INTEGER AS rank
    FROM tf) WHERE rank <= 5)
SELECT r.request_id, a.rank, a.tf, a.id, c.title
FROM search_requests r JOIN answers a ON r.word = a.term JOIN catalog c USING (id)""")

UNANSWERED_SEARCHES_SQL = with_index("""
SELECT request_id, word, requested_at FROM search_requests r
WHERE NOT EXISTS (SELECT 1 FROM tf WHERE tf.term = r.word)""")

SEARCH_WORD_COUNTS_SQL = with_index("""
SELECT word, count(*)::BIGINT AS n_requests,
       coalesce(max(df), 0)::BIGINT AS n_articles
FROM search_requests LEFT JOIN (SELECT term, count(*) AS df FROM tf GROUP BY term) d
  ON d.term = word
GROUP BY word""")

CORPUS_STATISTICS_SQL = with_index("""
SELECT (SELECT count(*) FROM news_articles)::BIGINT AS n_rows,
       (SELECT count(*) FROM usable_rows)::BIGINT AS n_usable,
       (SELECT count(*) FROM catalog)::BIGINT AS n_articles,
       (SELECT count(*) FROM catalog WHERE id NOT IN (SELECT id FROM tf))::BIGINT AS n_wordless,
       (SELECT coalesce(sum(tf), 0) FROM tf)::BIGINT AS n_tokens,
       (SELECT count(*) FROM tf)::BIGINT AS n_pairs,
       (SELECT count(DISTINCT term) FROM tf)::BIGINT AS n_terms,
       (SELECT coalesce(max(df), 0) FROM (SELECT count(*) AS df FROM tf GROUP BY term))::BIGINT
         AS longest_posting""")

RELEVANCE_SEARCH_SQL = with_index(f"""
, asked AS (
  SELECT DISTINCT request_id, term FROM (
    SELECT request_id, lower(unnest(regexp_extract_all(word, '[A-Za-z]{{2,}}'))) AS term FROM search_requests)
  WHERE term NOT IN ({_STOP})),
size AS (SELECT id, coalesce(sum(tf), 0) AS n FROM catalog LEFT JOIN tf USING (id) GROUP BY id),
total AS (SELECT count(*) AS articles, avg(n) AS mean FROM size),
freq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
scores AS (
  SELECT request_id, id, round(sum(ln(1 + (articles - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE)) * 2.2::DOUBLE * tf
         / (tf + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * n / mean))), 9) AS score
  FROM asked JOIN tf USING (term) JOIN freq USING (term) JOIN size USING (id), total GROUP BY request_id, id)
SELECT request_id, rank, id, title, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id)::INTEGER AS rank FROM scores)
JOIN catalog USING (id) WHERE rank <= 5""")

RELATED_ARTICLES_BY_TFIDF_SQL = with_index("""
, freq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
weights AS (
  SELECT id, term, tf * ln(((SELECT count(*) FROM catalog) + 1) / (df + 1.0::DOUBLE)) AS w FROM tf JOIN freq USING (term)),
norms AS (SELECT id, sqrt(sum(w * w)) AS norm FROM weights GROUP BY id),
asked AS (SELECT DISTINCT article_id AS q FROM related_requests),
pairs AS (
  SELECT q, d.id, sum(s.w * d.w) AS dot
  FROM asked JOIN weights s ON s.id = q JOIN weights d ON d.term = s.term AND d.id <> q GROUP BY q, d.id),
scores AS (
  SELECT q, p.id, round(dot / (a.norm * b.norm), 9) AS similarity
  FROM pairs p JOIN norms a ON a.id = q JOIN norms b ON b.id = p.id WHERE a.norm > 0 AND b.norm > 0)
SELECT request_id, rank, id, similarity FROM related_requests JOIN (
  SELECT *, row_number() OVER (PARTITION BY q ORDER BY similarity DESC, id)::INTEGER AS rank
  FROM scores WHERE similarity > 0) ON q = article_id WHERE rank <= 5""")

SEARCH_SPELLING_SUGGESTIONS_SQL = with_index(f"""
, freq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
missed AS (
  SELECT * FROM (
    SELECT word, count(*) AS n_requests,
           lower(regexp_replace(word, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS typed
    FROM search_requests WHERE word NOT IN (SELECT term FROM freq) GROUP BY word) WHERE typed <> ''),
spelled AS (SELECT word, typed FROM missed WHERE typed NOT IN ({_STOP})),
-- levenshtein() compares bytes here, so other letters are first replaced by one that no term has.
near AS (
  SELECT word, term, df, levenshtein(regexp_replace(typed, '[^\\x00-\\x7F]', '#', 'g'), term) AS distance
  FROM spelled, freq WHERE abs(length(typed) - length(term)) <= 2),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY distance, df DESC, term) AS r FROM near WHERE distance <= 2)
  WHERE r = 1)
SELECT word, n_requests, term AS suggestion, distance::INTEGER AS distance FROM missed LEFT JOIN best USING (word)""")

PHRASE_SEARCH_SQL = with_index("""
, asked AS (
  SELECT request_id, list_transform(regexp_extract_all(word, '[A-Za-z]{2,}'), lambda w: lower(w)) AS phrase
  FROM search_requests WHERE word IS NOT NULL),
texts AS (
  SELECT id, list_transform(regexp_extract_all(concat_ws(' ', title, content), '[A-Za-z]{2,}'), lambda w: lower(w)) AS words
  FROM usable_rows),
places AS (SELECT id, words, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM texts),
uses AS (
  SELECT phrase, id, count(*) AS n
  FROM (SELECT DISTINCT phrase FROM asked WHERE len(phrase) > 0) JOIN places ON word = phrase[1]
  WHERE list_slice(words, place, place + len(phrase) - 1) = phrase GROUP BY phrase, id)
SELECT request_id, rank, id, title, n::BIGINT AS n_uses FROM asked JOIN (
  SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY n DESC, id)::INTEGER AS rank
  FROM uses) USING (phrase) JOIN catalog USING (id) WHERE rank <= 5""")

TERM_COOCCURRENCE_SQL = with_index("""
, freq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
pairs AS (
  SELECT a.term, b.term AS other_term, count(*) AS n_articles
  FROM tf a JOIN tf b ON a.id = b.id AND a.term <> b.term GROUP BY a.term, b.term),
shares AS (
  SELECT p.*, n_articles / (a.df + b.df - n_articles) AS share
  FROM pairs p JOIN freq a ON a.term = p.term JOIN freq b ON b.term = other_term)
SELECT term, rank, other_term, n_articles, share FROM (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY share DESC, n_articles DESC, other_term)::INTEGER AS rank
  FROM shares) WHERE rank <= 5""")

KEY_PHRASES_SQL = with_index(f"""
, texts AS (
  SELECT id, row_number() OVER () AS text,
         list_transform(regexp_extract_all(concat_ws(' ', title, content), '[A-Za-z]{{2,}}'), lambda w: lower(w)) AS words
  FROM usable_rows),
places AS (SELECT id, text, unnest(range(len(words))) AS place, unnest(words) AS a FROM texts),
following AS (
  SELECT id, a, lead(a) OVER w AS b, lead(a, 2) OVER w AS c, lead(a, 3) OVER w AS d
  FROM places WINDOW w AS (PARTITION BY text ORDER BY place)),
sequences AS (
  SELECT id, a, b AS z, 2 AS words, concat_ws(' ', a, b) AS phrase FROM following WHERE b IS NOT NULL
  UNION ALL SELECT id, a, c, 3, concat_ws(' ', a, b, c) FROM following WHERE c IS NOT NULL
  UNION ALL SELECT id, a, d, 4, concat_ws(' ', a, b, c, d) FROM following WHERE d IS NOT NULL),
uses AS (
  SELECT id, phrase, words, count(*) AS n_uses FROM sequences
  WHERE a NOT IN ({_STOP}) AND z NOT IN ({_STOP}) GROUP BY id, phrase, words),
spread AS (SELECT phrase, count(*) AS n_articles FROM uses GROUP BY phrase HAVING count(*) >= 3),
scores AS (
  SELECT id, phrase, n_uses, n_articles,
         round(n_uses * words * ln(((SELECT count(*) FROM catalog) + 1) / (n_articles + 1.0::DOUBLE)), 9) AS score
  FROM uses JOIN spread USING (phrase))
SELECT id, rank, phrase, n_uses, n_articles, score FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, phrase)::INTEGER AS rank FROM scores)
WHERE rank <= 5""")
