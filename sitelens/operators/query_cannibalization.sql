-- Search phrases several site pages compete for in one month (DuckDB
-- dialect). Queries are trimmed of ASCII and ideographic white space, inner
-- runs collapsed to one space, and lower-cased.
WITH r AS (
  SELECT CAST(date_trunc('month', data_date) AS DATE) AS month_start,
    lower(regexp_replace(regexp_replace(query, '^[ \t\n\v\f\r　]+|[ \t\n\v\f\r　]+$', '', 'g'), '[ \t\n\v\f\r　]+', ' ', 'g')) AS query,
    split_part(regexp_replace(url, '^https?://[^/]+', ''), '#', 1) AS page_path,
    impressions
  FROM search_urls
  WHERE query IS NOT NULL AND impressions > 0
    AND nullif(regexp_extract(url, '^https?://([^/]+)', 1), '') = 'site.example'
),
p AS (SELECT month_start, query, page_path, sum(impressions) AS imp FROM r GROUP BY 1, 2, 3)
SELECT month_start, query, CAST(count(*) AS BIGINT) AS pages, CAST(sum(imp) AS BIGINT) AS impressions,
  first(page_path ORDER BY imp DESC, page_path ASC) AS top_page,
  first(imp ORDER BY imp DESC, page_path ASC) / sum(imp) AS top_share
FROM p GROUP BY 1, 2 HAVING count(*) >= 2
