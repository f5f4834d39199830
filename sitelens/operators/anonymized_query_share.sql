-- Per day, URL-level traffic with withheld queries beside property totals
-- (DuckDB dialect).
WITH u AS (
  SELECT data_date AS day, sum(impressions) AS imp, sum(clicks) AS clk,
    coalesce(sum(impressions) FILTER (WHERE is_anonymized_query), 0) AS aimp,
    coalesce(sum(clicks) FILTER (WHERE is_anonymized_query), 0) AS aclk
  FROM search_urls GROUP BY 1
),
s AS (SELECT data_date AS day, sum(impressions) AS simp, sum(clicks) AS sclk FROM search_site GROUP BY 1)
SELECT coalesce(u.day, s.day) AS day,
  CAST(coalesce(imp, 0) AS BIGINT) AS impressions, CAST(coalesce(clk, 0) AS BIGINT) AS clicks,
  CAST(coalesce(aimp, 0) AS BIGINT) AS anon_impressions, CAST(coalesce(aclk, 0) AS BIGINT) AS anon_clicks,
  CASE WHEN coalesce(imp, 0) = 0 THEN NULL ELSE coalesce(aimp, 0) / imp END AS anon_share,
  CAST(coalesce(simp, 0) AS BIGINT) AS site_impressions, CAST(coalesce(sclk, 0) AS BIGINT) AS site_clicks
FROM u FULL OUTER JOIN s ON u.day = s.day
