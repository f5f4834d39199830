-- The 20 queries with the most impressions, exact totals (DuckDB dialect).
SELECT query, CAST(sum(impressions) AS DOUBLE) AS impressions_est,
  CAST(row_number() OVER (ORDER BY sum(impressions) DESC, query ASC) AS BIGINT) AS rank
FROM search_urls WHERE query IS NOT NULL GROUP BY query
QUALIFY rank <= 20
