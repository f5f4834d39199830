-- For each site page the ten pages most similar to it by shared sessions (DuckDB dialect).
WITH seen AS (
  SELECT DISTINCT user_pseudo_id, sid, split_part(split_part(site_path, '#', 1), '?', 1) AS page
  FROM session_rows
  WHERE site_path IS NOT NULL
), pages AS (
  SELECT page, count(*) AS n FROM seen GROUP BY page
), shared AS (
  SELECT a.page AS page_path, b.page AS other_path, count(*) AS shared_sessions
  FROM seen a JOIN seen b USING (user_pseudo_id, sid)
  WHERE a.page <> b.page
  GROUP BY a.page, b.page
), scored AS (
  SELECT s.*, shared_sessions / (p.n + o.n - shared_sessions) AS similarity
  FROM shared s JOIN pages p ON p.page = page_path JOIN pages o ON o.page = other_path
)
SELECT page_path, other_path, shared_sessions, similarity,
  row_number() OVER (PARTITION BY page_path ORDER BY similarity DESC, shared_sessions DESC, other_path) AS rank
FROM scored
QUALIFY rank <= 10
