-- Search statistics per day and site page (DuckDB dialect).
WITH s AS (
  SELECT data_date,
    split_part(regexp_replace(url, '^https?://[^/]+', ''), '#', 1) AS page_path,
    CAST(sum(impressions) AS BIGINT) AS imp,
    CAST(sum(clicks) AS BIGINT) AS clk,
    CAST(sum(sum_position) AS BIGINT) AS pos,
    CAST(count(DISTINCT query) AS BIGINT) AS queries
  FROM search_urls
  WHERE nullif(regexp_extract(url, '^https?://([^/]+)', 1), '') = 'site.example'
  GROUP BY 1, 2
)
SELECT data_date, page_path, imp AS impressions, clk AS clicks, pos AS sum_position, queries,
  CASE WHEN imp > 0 THEN ((2 * clk * 10000 + imp) // (2 * imp)) / 10000 ELSE 0.0 END AS ctr_percent,
  CASE WHEN imp > 0 THEN ((2 * pos * 100 + imp) // (2 * imp)) / 100 END AS avg_position
FROM s
