-- Visitor days with booking clicks but no purchase from the first click to the
-- end of the next day; the latest day is undecided (DuckDB dialect).
WITH e AS (
  SELECT user_pseudo_id AS visitor, CAST(strptime(event_date, '%Y%m%d') AS DATE) AS day, event_timestamp AS ts, event_name,
    list_min(list_transform(list_filter(event_params, lambda p: p.key = 'link_url'), lambda p: p.value.string_value)) AS link
  FROM web_events
),
clicked AS (
  SELECT visitor, day, min(ts) AS first_us, max(ts) AS last_us, count(DISTINCT ts) AS clicks
  FROM e WHERE event_name = 'open_booking_site' AND visitor IS NOT NULL AND ts IS NOT NULL
  GROUP BY visitor, day
)
SELECT visitor AS user_pseudo_id, day AS click_day, first_us AS first_click_us, clicks,
  (SELECT min(link) FROM e
   WHERE e.visitor = c.visitor AND e.day = c.day AND e.ts = c.last_us AND event_name = 'open_booking_site') AS last_link
FROM clicked c
WHERE day < (SELECT max(day) FROM e)
  AND NOT EXISTS (
    SELECT 1 FROM e
    WHERE e.visitor = c.visitor AND event_name = 'purchase' AND e.ts >= c.first_us AND e.day BETWEEN c.day AND c.day + 1)
