-- Per day, arrival of the event shard and both search exports (DuckDB dialect).
WITH ev AS (SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS day, count(*) AS n FROM web_events GROUP BY 1),
lg AS (
  SELECT data_date AS day,
    count(*) FILTER (WHERE namespace = 'SEARCHDATA_SITE_IMPRESSION') AS se,
    count(*) FILTER (WHERE namespace = 'SEARCHDATA_URL_IMPRESSION') AS ue,
    max(publish_time) AS lp
  FROM export_log GROUP BY 1
)
SELECT coalesce(ev.day, lg.day) AS day, CAST(coalesce(n, 0) AS BIGINT) AS event_rows,
  CAST(coalesce(se, 0) AS BIGINT) AS site_epochs, CAST(coalesce(ue, 0) AS BIGINT) AS url_epochs,
  lp AS last_publish_time, coalesce(n, 0) > 0 AND coalesce(ue, 0) > 0 AS ready
FROM ev FULL OUTER JOIN lg ON ev.day = lg.day
