-- Daily ordered funnel: stay viewed, booking clicked at or after it,
-- purchase at or after the click (DuckDB dialect; reads `session_rows`).
WITH s AS (
  SELECT user_pseudo_id, sid, first(event_date ORDER BY event_timestamp, event_date) AS fd,
    min(event_timestamp) FILTER (WHERE event_name IN ('view_item', 'hotel_page_view')) AS s1
  FROM session_rows GROUP BY 1, 2
),
b AS (
  SELECT s.user_pseudo_id, s.sid, min(r.event_timestamp) AS s2
  FROM s JOIN session_rows r ON r.user_pseudo_id = s.user_pseudo_id AND r.sid = s.sid
  WHERE r.event_name = 'open_booking_site' AND r.event_timestamp >= s.s1
  GROUP BY 1, 2
),
p AS (
  SELECT DISTINCT b.user_pseudo_id, b.sid
  FROM b JOIN session_rows r ON r.user_pseudo_id = b.user_pseudo_id AND r.sid = b.sid
  WHERE r.event_name = 'purchase' AND r.event_timestamp >= b.s2
)
SELECT fd AS first_date, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(s.s1) AS BIGINT) AS viewed, CAST(count(b.s2) AS BIGINT) AS booking_clicked,
  CAST(count(p.sid) AS BIGINT) AS purchased
FROM s LEFT JOIN b ON b.user_pseudo_id = s.user_pseudo_id AND b.sid = s.sid
LEFT JOIN p ON p.user_pseudo_id = s.user_pseudo_id AND p.sid = s.sid
GROUP BY 1
