-- Click-through rate by whole position, search type and device (DuckDB dialect).
SELECT search_type, device, CAST(sum_position // impressions + 1 AS BIGINT) AS position,
  CAST(count(*) AS BIGINT) AS "rows", CAST(sum(impressions) AS BIGINT) AS impressions,
  CAST(sum(clicks) AS BIGINT) AS clicks, sum(clicks) / sum(impressions) AS ctr
FROM search_urls WHERE impressions > 0
GROUP BY 1, 2, 3
