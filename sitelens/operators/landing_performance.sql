-- Monthly sessions and rates per landing page (DuckDB dialect; reads `session_table`).
SELECT CAST(date_trunc('month', CAST(strptime(first_date, '%Y%m%d') AS DATE)) AS DATE) AS month_start, landing_path,
  CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE engaged) AS BIGINT) AS engaged_sessions,
  CAST(count(*) FILTER (WHERE purchases > 0) AS BIGINT) AS purchase_sessions,
  count(*) FILTER (WHERE engaged) / count(*) AS engagement_rate,
  count(*) FILTER (WHERE purchases > 0) / count(*) AS conversion_rate
FROM session_table WHERE landing_path IS NOT NULL
GROUP BY 1, 2
