-- Rows per shard by days between the shard and the local event date (DuckDB dialect).
SELECT event_date,
  CAST(CAST(strptime(event_date, '%Y%m%d') AS DATE) - CAST(make_timestamp(event_timestamp + 32400000000) AS DATE) AS BIGINT) AS lag_days,
  CAST(count(*) AS BIGINT) AS "rows",
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors
FROM web_events GROUP BY 1, 2
