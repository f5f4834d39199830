-- Daily purchases and revenue, each transaction once on the day of its
-- earliest event, ties to the larger revenue (DuckDB dialect).
WITH p AS (
  SELECT event_date, event_timestamp AS ts, ecommerce.transaction_id AS tid,
    coalesce(ecommerce.purchase_revenue, 0.0) AS rev
  FROM web_events WHERE event_name = 'purchase'
),
t AS (
  SELECT first(event_date ORDER BY ts, rev DESC, event_date) AS event_date,
    first(rev ORDER BY ts, rev DESC, event_date) AS rev
  FROM p WHERE tid IS NOT NULL GROUP BY tid
),
td AS (SELECT event_date, count(*) AS n, sum(rev) AS revenue FROM t GROUP BY 1),
pd AS (SELECT event_date, count(*) AS n, count(*) FILTER (WHERE tid IS NULL) AS missing FROM p GROUP BY 1)
SELECT coalesce(pd.event_date, td.event_date) AS event_date,
  CAST(coalesce(pd.n, 0) AS BIGINT) AS purchase_events,
  CAST(coalesce(td.n, 0) AS BIGINT) AS transactions,
  coalesce(td.revenue, 0.0) AS revenue,
  CAST(coalesce(pd.missing, 0) AS BIGINT) AS missing_id
FROM pd FULL OUTER JOIN td ON pd.event_date = td.event_date
