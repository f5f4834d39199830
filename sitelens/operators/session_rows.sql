-- Event rows of recorded sessions with the session id and the on-site path
-- (NULL off site) (DuckDB dialect).
WITH r AS (
  SELECT *,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
    list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url
  FROM web_events
)
SELECT *, CASE WHEN nullif(regexp_extract(url, '^https?://([^/]+)', 1), '') = 'site.example'
               THEN regexp_replace(url, '^https?://[^/]+', '') END AS site_path
FROM r WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL
