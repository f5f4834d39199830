-- Days on which the level of an event on a device type changed most (DuckDB dialect).
WITH days AS (
  SELECT unnest(generate_series(strptime(min(event_date), '%Y%m%d'), strptime(max(event_date), '%Y%m%d'), INTERVAL 1 DAY))::DATE AS day
  FROM web_events
), counts AS (
  SELECT event_name, device.category AS device_category, strptime(event_date, '%Y%m%d')::DATE AS day, count(*) AS n
  FROM web_events GROUP BY ALL
), series AS (
  SELECT DISTINCT event_name, device_category FROM counts
), weeks AS (
  SELECT s.event_name, s.device_category, d.day,
    (SELECT coalesce(sum(n), 0) FROM counts c WHERE c.event_name IS NOT DISTINCT FROM s.event_name
      AND c.device_category IS NOT DISTINCT FROM s.device_category AND c.day BETWEEN d.day - 7 AND d.day - 1) AS before,
    (SELECT coalesce(sum(n), 0) FROM counts c WHERE c.event_name IS NOT DISTINCT FROM s.event_name
      AND c.device_category IS NOT DISTINCT FROM s.device_category AND c.day BETWEEN d.day AND d.day + 6) AS after
  FROM series s, days d
  WHERE d.day - 7 >= (SELECT min(day) FROM days) AND d.day + 6 <= (SELECT max(day) FROM days)
), scored AS (
  SELECT *, CASE WHEN before + after = 0 THEN 0 ELSE (after - before) * (after - before) / (after + before) END AS score FROM weeks
)
SELECT event_name, device_category, day, before::BIGINT AS before, after::BIGINT AS after, score::DOUBLE AS score,
  score >= 25 AND greatest(before, after) >= 2 * least(before, after) AS is_break
FROM scored s
WHERE score > 0 AND NOT EXISTS (
  SELECT 1 FROM scored o
  WHERE o.event_name IS NOT DISTINCT FROM s.event_name AND o.device_category IS NOT DISTINCT FROM s.device_category
    AND abs(o.day - s.day) BETWEEN 1 AND 6 AND (o.score > s.score OR (o.score = s.score AND o.day < s.day))
)
