-- Search clicks beside organic-search landings per day and site page (DuckDB
-- dialect; reads `search_by_page`, `session_table` and `session_rows`).
WITH m AS (SELECT user_pseudo_id, sid, min(event_timestamp) AS t0 FROM session_rows GROUP BY 1, 2),
org AS (
  SELECT DISTINCT r.user_pseudo_id, r.sid FROM session_rows r JOIN m
    ON r.user_pseudo_id = m.user_pseudo_id AND r.sid = m.sid AND r.event_timestamp = m.t0
  WHERE r.traffic_source.medium = 'organic'
),
land AS (
  SELECT CAST(make_timestamp(start_us + 32400000000) AS DATE) AS day,
    split_part(split_part(landing_path, '#', 1), '?', 1) AS page_path, count(*) AS n
  FROM session_table t JOIN org ON org.user_pseudo_id = t.user_pseudo_id AND org.sid = t.ga_session_id
  WHERE landing_path IS NOT NULL GROUP BY 1, 2
),
sc AS (SELECT data_date AS day, page_path, clicks FROM search_by_page)
SELECT coalesce(sc.day, land.day) AS day, coalesce(sc.page_path, land.page_path) AS page_path,
  CAST(coalesce(clicks, 0) AS BIGINT) AS search_clicks, CAST(coalesce(n, 0) AS BIGINT) AS organic_landings,
  CASE WHEN coalesce(clicks, 0) = 0 THEN NULL ELSE coalesce(n, 0) / clicks END AS landing_ratio
FROM sc FULL OUTER JOIN land ON sc.day = land.day AND sc.page_path = land.page_path
