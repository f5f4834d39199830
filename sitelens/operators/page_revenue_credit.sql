-- Bookings and revenue per month and page, shared equally among the pages the
-- buyer viewed in the 30 days before (DuckDB dialect).
WITH p AS (
  SELECT ecommerce.transaction_id AS tid, event_date, event_timestamp AS ts, user_pseudo_id AS u, coalesce(ecommerce.purchase_revenue, 0.0) AS rev
  FROM web_events WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
),
t AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY tid ORDER BY ts, rev DESC, event_date, u NULLS LAST) = 1),
v AS (
  SELECT user_pseudo_id AS u, event_timestamp AS ts, list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url
  FROM web_events WHERE event_name = 'page_view'
),
seen AS (
  SELECT DISTINCT tid, split_part(split_part(regexp_replace(url, '^https?://[^/]+', ''), '#', 1), '?', 1) AS page_path
  FROM t JOIN v ON v.u = t.u AND v.ts BETWEEN t.ts - 2592000000000 AND t.ts
  WHERE regexp_extract(url, '^https?://([^/]+)', 1) = 'site.example'
),
n AS (SELECT tid, count(*) AS pages FROM seen GROUP BY 1)
SELECT CAST(date_trunc('month', strptime(event_date, '%Y%m%d')) AS DATE) AS month_start, page_path,
  CAST(count(*) AS BIGINT) AS assists, sum(1 / coalesce(pages, 1)) AS transactions, sum(rev / coalesce(pages, 1)) AS revenue
FROM t LEFT JOIN seen ON seen.tid = t.tid LEFT JOIN n ON n.tid = t.tid GROUP BY 1, 2
