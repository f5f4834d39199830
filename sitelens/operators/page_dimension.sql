-- One row per site page cut at '?' or '#' (DuckDB dialect).
WITH e AS (
  SELECT list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS url,
    list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS title,
    CAST(strptime(event_date, '%Y%m%d') AS DATE) AS day
  FROM web_events
),
ev AS (
  SELECT split_part(split_part(regexp_replace(url, '^https?://[^/]+', ''), '#', 1), '?', 1) AS page_path, title, day
  FROM e WHERE nullif(regexp_extract(url, '^https?://([^/]+)', 1), '') = 'site.example'
),
t AS (
  SELECT page_path, first(title ORDER BY n DESC, title ASC) AS title
  FROM (SELECT page_path, title, count(*) AS n FROM ev WHERE title IS NOT NULL GROUP BY 1, 2) GROUP BY 1
),
es AS (SELECT page_path, min(day) AS f, max(day) AS l, count(*) AS n FROM ev GROUP BY 1),
ss AS (
  SELECT split_part(split_part(regexp_replace(url, '^https?://[^/]+', ''), '#', 1), '?', 1) AS page_path,
    min(data_date) AS f, max(data_date) AS l, count(*) AS n
  FROM search_urls WHERE nullif(regexp_extract(url, '^https?://([^/]+)', 1), '') = 'site.example'
  GROUP BY 1
)
SELECT coalesce(es.page_path, ss.page_path) AS page_path, t.title,
  least(es.f, ss.f) AS first_seen, greatest(es.l, ss.l) AS last_seen,
  CAST(coalesce(es.n, 0) AS BIGINT) AS events, CAST(coalesce(ss.n, 0) AS BIGINT) AS search_rows
FROM es FULL OUTER JOIN ss ON es.page_path = ss.page_path
LEFT JOIN t ON t.page_path = coalesce(es.page_path, ss.page_path)
