-- Daily page figures crediting each on-site event to its own page (DuckDB dialect).
WITH e AS (
  SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date_ymd, user_pseudo_id, event_name,
    list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url,
    CASE WHEN event_name = 'user_engagement'
         THEN list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value
         ELSE 0 END AS ms
  FROM web_events
)
SELECT date_ymd, regexp_replace(url, '^https?://[^/]+', '') AS page_path,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS page_views,
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors,
  coalesce(sum(ms), 0) / 1000 AS engagement_sec,
  CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases
FROM e WHERE nullif(regexp_extract(url, '^https?://([^/]+)', 1), '') = 'site.example'
GROUP BY 1, 2
