-- Weekly session figures per campaign and medium of each session's earliest
-- row (DuckDB dialect; reads `session_table` and `session_rows`).
WITH src AS (
  SELECT user_pseudo_id, sid,
    first(traffic_source.name ORDER BY event_timestamp, traffic_source.name NULLS FIRST, traffic_source.medium NULLS FIRST) AS campaign,
    first(traffic_source.medium ORDER BY event_timestamp, traffic_source.name NULLS FIRST, traffic_source.medium NULLS FIRST) AS medium,
    bool_or(event_name = 'open_booking_site') AS booked
  FROM session_rows GROUP BY 1, 2
)
SELECT CAST(date_trunc('week', CAST(strptime(first_date, '%Y%m%d') AS DATE)) AS DATE) AS week_start, campaign, medium,
  CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE engaged) AS BIGINT) AS engaged_sessions,
  CAST(count(*) FILTER (WHERE booked) AS BIGINT) AS booking_sessions,
  CAST(count(*) FILTER (WHERE purchases > 0) AS BIGINT) AS purchase_sessions,
  count(*) FILTER (WHERE purchases > 0) / count(*) AS conversion_rate
FROM session_table t JOIN src ON src.user_pseudo_id = t.user_pseudo_id AND src.sid = t.ga_session_id
GROUP BY 1, 2, 3
