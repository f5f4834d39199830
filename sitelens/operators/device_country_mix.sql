-- Monthly property-level figures by device and country with monthly share
-- (DuckDB dialect).
WITH g AS (
  SELECT CAST(date_trunc('month', data_date) AS DATE) AS month_start, device, country,
    sum(impressions) AS imp, sum(clicks) AS clk
  FROM search_site GROUP BY 1, 2, 3
),
m AS (SELECT month_start, sum(imp) AS total FROM g GROUP BY 1)
SELECT g.month_start, device, country, CAST(imp AS BIGINT) AS impressions, CAST(clk AS BIGINT) AS clicks,
  CASE WHEN total = 0 THEN NULL ELSE imp / total END AS impression_share
FROM g JOIN m ON g.month_start = m.month_start
