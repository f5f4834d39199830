-- First touch and activity per visitor (DuckDB dialect).
WITH r AS (
  SELECT user_pseudo_id, event_timestamp, event_date, event_name,
    list_min(list_transform(list_filter(user_properties, lambda p: p.key = 'first_touch_timestamp'),
                            lambda p: p.value.int_value)) AS touch
  FROM web_events WHERE user_pseudo_id IS NOT NULL
)
SELECT user_pseudo_id,
  min(touch) AS first_touch_us,
  CAST(make_timestamp(min(touch) + 32400000000) AS DATE) AS first_touch_day,
  min(event_timestamp) AS first_event_us,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT event_date) AS BIGINT) AS active_days,
  CAST(count(*) FILTER (WHERE event_name = 'first_visit') AS BIGINT) AS first_visit_events
FROM r GROUP BY 1
