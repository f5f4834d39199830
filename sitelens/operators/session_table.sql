-- One row per recorded session (visitor, ga_session_id) (DuckDB dialect).
WITH r AS (
  SELECT *,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
    list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url,
    coalesce(len(list_filter(event_params,
      lambda p: p.key = 'session_engaged' AND p.value.string_value = '1')) > 0, false) AS eng
  FROM web_events
),
s AS (
  SELECT *, CASE WHEN nullif(regexp_extract(url, '^https?://([^/]+)', 1), '') = 'site.example'
                 THEN regexp_replace(url, '^https?://[^/]+', '') END AS site_path
  FROM r WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL
)
SELECT user_pseudo_id, sid AS ga_session_id,
  min(event_timestamp) AS start_us, max(event_timestamp) AS end_us,
  first(event_date ORDER BY event_timestamp, event_date) AS first_date,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS page_views,
  bool_or(eng) AS engaged,
  first(site_path ORDER BY event_timestamp, site_path) FILTER (WHERE site_path IS NOT NULL) AS landing_path,
  CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases
FROM s GROUP BY 1, 2
