-- Site pages at average position 8 to 20 with at least 100 impressions in
-- the 28 days ending at the latest search day (DuckDB dialect).
WITH e AS (SELECT max(data_date) AS e FROM search_urls),
r AS (
  SELECT split_part(regexp_replace(url, '^https?://[^/]+', ''), '#', 1) AS page_path, query,
    impressions, clicks, sum_position
  FROM search_urls, e
  WHERE data_date BETWEEN e.e - 27 AND e.e
    AND nullif(regexp_extract(url, '^https?://([^/]+)', 1), '') = 'site.example'
),
p AS (
  SELECT page_path, sum(impressions) AS imp, sum(clicks) AS clk, sum(sum_position) / sum(impressions) + 1 AS pos
  FROM r GROUP BY 1
),
tq AS (
  SELECT page_path, first(query ORDER BY qi DESC, query ASC) AS top_query
  FROM (SELECT page_path, query, sum(impressions) AS qi FROM r WHERE query IS NOT NULL GROUP BY 1, 2) GROUP BY 1
)
SELECT p.page_path, CAST(imp AS BIGINT) AS impressions, CAST(clk AS BIGINT) AS clicks, pos AS avg_position,
  top_query, CAST(row_number() OVER (ORDER BY imp DESC, p.page_path ASC) AS BIGINT) AS rank
FROM p LEFT JOIN tq ON tq.page_path = p.page_path
WHERE imp >= 100 AND pos BETWEEN 8 AND 20
