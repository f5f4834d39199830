-- Daily figures by device category and country (DuckDB dialect).
WITH r AS (
  SELECT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM web_events
)
SELECT event_date, device.category AS device_category, geo.country AS country,
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors,
  CAST(count(DISTINCT struct_pack(u := user_pseudo_id, s := sid))
       FILTER (WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL) AS BIGINT) AS sessions,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases
FROM r GROUP BY 1, 2, 3
