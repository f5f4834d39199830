-- First site page by time beside the most engaged page, per day and visitor
-- (DuckDB dialect).
WITH flat AS (
  SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date_ymd, user_pseudo_id, event_timestamp AS ts,
    nullif(regexp_extract(loc, '^https?://([^/]+)', 1), '') AS host_name,
    regexp_replace(loc, '^https?://[^/]+', '') AS page_path,
    CASE WHEN event_name = 'user_engagement' THEN ms ELSE 0 END AS ms
  FROM (
    SELECT *,
      list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS loc,
      list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
    FROM web_events
  )
),
g AS (
  SELECT date_ymd, user_pseudo_id,
    first(page_path ORDER BY ts, page_path) AS first_path, min(ts) AS first_us,
    first(page_path ORDER BY ms DESC NULLS LAST, page_path ASC) AS engaged_path
  FROM flat WHERE host_name = 'site.example' GROUP BY 1, 2
)
SELECT date_ymd, user_pseudo_id, first_path, first_us, engaged_path,
  first_path IS NOT DISTINCT FROM engaged_path AS same_page
FROM g
