-- Monthly exits per site page (DuckDB dialect; reads `session_rows`).
WITH s AS (
  SELECT user_pseudo_id, sid,
    CAST(date_trunc('month', CAST(strptime(first(event_date ORDER BY event_timestamp, event_date), '%Y%m%d') AS DATE)) AS DATE) AS month_start,
    first(site_path ORDER BY event_timestamp DESC, site_path DESC) FILTER (WHERE site_path IS NOT NULL) AS exit_path
  FROM session_rows GROUP BY 1, 2
),
seen AS (SELECT DISTINCT user_pseudo_id, sid, site_path AS page_path FROM session_rows WHERE site_path IS NOT NULL)
SELECT month_start, page_path,
  CAST(count(*) AS BIGINT) AS sessions_with_page,
  CAST(count(*) FILTER (WHERE page_path = exit_path) AS BIGINT) AS exits,
  count(*) FILTER (WHERE page_path = exit_path) / count(*) AS exit_rate
FROM seen JOIN s USING (user_pseudo_id, sid)
GROUP BY 1, 2
