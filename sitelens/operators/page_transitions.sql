-- Moves between consecutive on-site page views within recorded sessions
-- (DuckDB dialect; reads `session_rows`).
WITH t AS (
  SELECT user_pseudo_id, sid, site_path AS from_path,
    lead(site_path) OVER (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp, site_path) AS to_path
  FROM session_rows WHERE event_name = 'page_view' AND site_path IS NOT NULL
)
SELECT from_path, to_path, CAST(count(*) AS BIGINT) AS transitions,
  CAST(count(DISTINCT struct_pack(u := user_pseudo_id, s := sid)) AS BIGINT) AS sessions
FROM t WHERE to_path IS NOT NULL GROUP BY 1, 2
