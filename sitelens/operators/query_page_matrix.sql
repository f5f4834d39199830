-- Top 5 normalised queries by clicks per site page and month (DuckDB dialect).
WITH r AS (
  SELECT CAST(date_trunc('month', data_date) AS DATE) AS month_start,
    split_part(regexp_replace(url, '^https?://[^/]+', ''), '#', 1) AS page_path,
    lower(regexp_replace(regexp_replace(query, '^[ \t\n\v\f\r　]+|[ \t\n\v\f\r　]+$', '', 'g'), '[ \t\n\v\f\r　]+', ' ', 'g')) AS query,
    impressions, clicks
  FROM search_urls
  WHERE nullif(regexp_extract(url, '^https?://([^/]+)', 1), '') = 'site.example'
),
q AS (SELECT month_start, page_path, query, sum(impressions) AS imp, sum(clicks) AS clk FROM r GROUP BY 1, 2, 3),
pc AS (SELECT month_start, page_path, sum(clk) AS page_clicks FROM q GROUP BY 1, 2),
ranked AS (
  SELECT q.*, row_number() OVER (PARTITION BY month_start, page_path ORDER BY clk DESC, imp DESC, query ASC) AS rank
  FROM q WHERE query IS NOT NULL
)
SELECT ranked.month_start, ranked.page_path, query, CAST(imp AS BIGINT) AS impressions, CAST(clk AS BIGINT) AS clicks,
  CASE WHEN page_clicks = 0 THEN NULL ELSE clk / page_clicks END AS click_share, CAST(rank AS BIGINT) AS rank
FROM ranked JOIN pc ON pc.month_start = ranked.month_start AND pc.page_path = ranked.page_path
WHERE rank <= 5
