-- Weekly retention by first-touch week (DuckDB dialect; reads `user_first_touch`).
WITH c AS (
  SELECT user_pseudo_id, CAST(date_trunc('week', first_touch_day) AS DATE) AS cw
  FROM user_first_touch WHERE first_touch_day IS NOT NULL
),
a AS (
  SELECT DISTINCT user_pseudo_id,
    CAST(date_trunc('week', CAST(strptime(event_date, '%Y%m%d') AS DATE)) AS DATE) AS aw
  FROM web_events WHERE user_pseudo_id IS NOT NULL
),
sz AS (SELECT cw, count(*) AS n FROM c GROUP BY 1),
o AS (SELECT cw, (aw - cw) // 7 AS off, count(*) AS act FROM c JOIN a USING (user_pseudo_id) WHERE aw >= cw GROUP BY 1, 2)
SELECT o.cw AS cohort_week, CAST(off AS BIGINT) AS week_offset, CAST(n AS BIGINT) AS cohort_size,
  CAST(act AS BIGINT) AS active, act / n AS retention
FROM o JOIN sz ON sz.cw = o.cw
