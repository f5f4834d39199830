-- Top 10 (url, query) groups per day by impressions (DuckDB dialect).
SELECT * FROM (
  SELECT data_date, url, query,
    CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(row_number() OVER (PARTITION BY data_date ORDER BY sum(impressions) DESC,
      url ASC NULLS FIRST, query ASC NULLS FIRST) AS BIGINT) AS rank
  FROM search_urls GROUP BY 1, 2, 3
) WHERE rank <= 10
