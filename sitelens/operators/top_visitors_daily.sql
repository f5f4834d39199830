-- Top 5 visitors per day by events, with their share of the day (DuckDB dialect).
WITH per AS (
  SELECT event_date, user_pseudo_id, count(*) AS events,
    count(*) FILTER (WHERE len(list_filter(event_params, lambda p: p.key = 'engagement_time_msec')) > 0) AS engaged
  FROM web_events GROUP BY 1, 2
),
d AS (SELECT event_date, sum(events) AS n FROM per GROUP BY 1)
SELECT per.event_date, user_pseudo_id, CAST(events AS BIGINT) AS events, events / n AS share,
  CAST(engaged AS BIGINT) AS engaged_events,
  CAST(row_number() OVER (PARTITION BY per.event_date ORDER BY events DESC, user_pseudo_id ASC) AS BIGINT) AS rank
FROM per JOIN d ON d.event_date = per.event_date
WHERE user_pseudo_id IS NOT NULL
QUALIFY rank <= 5
