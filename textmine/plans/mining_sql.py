"""Reference SQL (DuckDB dialect) for the exact duplicate jobs."""

from textmine.plans.index_sql import with_index

# Pairs of articles whose word sets have Jaccard at least 0.9, by brute
# force, then connected components by recursive reachability.
DUPLICATE_CLUSTERS_SQL = with_index("""
, sizes AS (SELECT id, count(*) AS n FROM tf GROUP BY id),
inter AS (
  SELECT a.id AS a, b.id AS b, count(*) AS k
  FROM tf a JOIN tf b ON a.term = b.term AND a.id < b.id GROUP BY a.id, b.id),
links AS (
  SELECT i.a, i.b FROM inter i JOIN sizes sa ON sa.id = i.a JOIN sizes sb ON sb.id = i.b
  WHERE i.k / (sa.n + sb.n - i.k) >= 0.9),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
  WITH RECURSIVE r(node, label) AS (
    SELECT a, a FROM edges
    UNION
    SELECT e.b, r.label FROM r JOIN edges e ON e.a = r.node)
  SELECT node, min(label) AS cluster_id FROM r GROUP BY node)
SELECT node AS id, cluster_id, count(*) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_size
FROM reach""")

DUPLICATE_PAIRS_SQL = with_index("""
, sizes AS (SELECT id, count(*) AS n FROM tf GROUP BY id),
inter AS (
  SELECT a.id AS a, b.id AS b, count(*) AS k
  FROM tf a JOIN tf b ON a.term = b.term AND a.id < b.id GROUP BY a.id, b.id)
SELECT i.a AS id_a, i.b AS id_b, i.k / (sa.n + sb.n - i.k) AS jaccard
FROM inter i JOIN sizes sa ON sa.id = i.a JOIN sizes sb ON sb.id = i.b""")
