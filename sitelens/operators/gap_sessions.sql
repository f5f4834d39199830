-- Sessions from a 30-minute inactivity rule per visitor (DuckDB dialect).
WITH r AS (SELECT user_pseudo_id AS u, event_timestamp AS ts, event_name FROM web_events WHERE user_pseudo_id IS NOT NULL),
l AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000000 THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY u ORDER BY ts)
),
n AS (SELECT *, sum(st) OVER (PARTITION BY u ORDER BY ts, st DESC ROWS UNBOUNDED PRECEDING) AS sn FROM l)
SELECT u AS user_pseudo_id, CAST(sn AS BIGINT) AS session_number, min(ts) AS start_us, max(ts) AS end_us,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS page_views,
  CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases
FROM n GROUP BY 1, 2
