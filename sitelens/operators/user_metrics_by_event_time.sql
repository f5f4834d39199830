-- The visitor table on local (UTC+9) event dates over distinct events
-- (DuckDB dialect).
WITH flat AS (
  SELECT CAST(make_timestamp(event_timestamp + 32400000000) AS DATE) AS date_ymd, user_pseudo_id, event_name,
    nullif(regexp_extract(loc, '^https?://([^/]+)', 1), '') AS host_name,
    regexp_replace(loc, '^https?://[^/]+', '') AS page_path,
    CASE WHEN event_name = 'user_engagement' THEN ms ELSE 0 END AS ms,
    CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END AS purchase
  FROM (
    SELECT *,
      list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS loc,
      list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
    FROM (SELECT DISTINCT * FROM web_events)
  )
)
SELECT date_ymd, user_pseudo_id,
  CAST(max(CASE WHEN event_name = 'first_visit' THEN 1 ELSE 0 END) AS BIGINT) AS new_user_flag,
  CAST(1 AS BIGINT) AS active_user_flag,
  CAST(count(*) FILTER (WHERE event_name = 'session_start') AS BIGINT) AS session_count,
  sum(ms) / 1000 AS total_engagement_sec,
  CAST(sum(purchase) AS BIGINT) AS purchase_count,
  list_sort(array_agg(DISTINCT page_path)) AS visited_page_paths,
  first(page_path ORDER BY ms DESC NULLS LAST, page_path ASC) AS entry_page_path
FROM flat WHERE host_name = 'site.example'
GROUP BY date_ymd, user_pseudo_id
