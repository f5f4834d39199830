-- Events, visitors and page views per local (UTC+9) hour (DuckDB dialect).
SELECT CAST(make_timestamp(event_timestamp + 32400000000) AS DATE) AS local_date,
  CAST(hour(make_timestamp(event_timestamp + 32400000000)) AS BIGINT) AS hour,
  CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors,
  CAST(count(*) FILTER (WHERE event_name = 'page_view') AS BIGINT) AS page_views
FROM web_events GROUP BY 1, 2
