-- What organic visits of a landing page brought, shared among the search
-- phrases clicked for it (DuckDB dialect; reads `session_table` and `session_rows`).
WITH org AS (
  SELECT DISTINCT user_pseudo_id AS u, sid FROM (
    SELECT *, rank() OVER (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp) AS k FROM session_rows
  ) WHERE k = 1 AND traffic_source.medium = 'organic'
),
t AS (
  SELECT user_pseudo_id AS u, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
    coalesce(ecommerce.purchase_revenue, 0.0) AS rev
  FROM web_events WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ecommerce.transaction_id ORDER BY event_timestamp, rev DESC, event_date, u NULLS LAST, sid NULLS LAST) = 1
),
b AS (SELECT u, sid, count(*) AS n, sum(rev) AS rev FROM t GROUP BY 1, 2),
land AS (
  SELECT CAST(date_trunc('month', make_timestamp(start_us + 32400000000)) AS DATE) AS m, split_part(split_part(landing_path, '#', 1), '?', 1) AS page,
    count(*) AS visits, coalesce(sum(b.n), 0) AS transactions, coalesce(sum(b.rev), 0) AS revenue
  FROM session_table s JOIN org ON org.u = s.user_pseudo_id AND org.sid = s.ga_session_id
  LEFT JOIN b ON b.u = s.user_pseudo_id AND b.sid = s.ga_session_id
  WHERE landing_path IS NOT NULL GROUP BY 1, 2
),
c AS (
  SELECT CAST(date_trunc('month', data_date) AS DATE) AS m, split_part(split_part(regexp_replace(url, '^https?://[^/]+', ''), '#', 1), '?', 1) AS page,
    lower(regexp_replace(regexp_replace(query, '^[ \t\n\v\f\r　]+|[ \t\n\v\f\r　]+$', '', 'g'), '[ \t\n\v\f\r　]+', ' ', 'g')) AS query,
    sum(clicks) AS clicks
  FROM search_urls WHERE clicks > 0 AND regexp_extract(url, '^https?://([^/]+)', 1) = 'site.example' GROUP BY 1, 2, 3
),
pc AS (SELECT m, page, sum(clicks) AS page_clicks FROM c GROUP BY 1, 2)
SELECT coalesce(c.m, land.m) AS month_start, c.query AS query, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
  coalesce(sum(visits * coalesce(clicks / page_clicks, 1)), 0.0) AS visits,
  coalesce(sum(transactions * coalesce(clicks / page_clicks, 1)), 0.0) AS transactions,
  coalesce(sum(revenue * coalesce(clicks / page_clicks, 1)), 0.0) AS revenue
FROM c JOIN pc ON pc.m = c.m AND pc.page = c.page FULL OUTER JOIN land ON land.m = c.m AND land.page = c.page
GROUP BY 1, 2
