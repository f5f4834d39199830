-- Top 10 markets per day by property-level impressions (DuckDB dialect).
SELECT * FROM (
  SELECT data_date, site_url, country, search_type,
    CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
    CAST(row_number() OVER (PARTITION BY data_date ORDER BY sum(impressions) DESC,
      site_url ASC NULLS FIRST, country ASC NULLS FIRST, search_type ASC NULLS FIRST) AS BIGINT) AS rank
  FROM search_site GROUP BY 1, 2, 3, 4
) WHERE rank <= 10
