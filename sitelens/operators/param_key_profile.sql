-- Occurrence profile of event parameter keys (DuckDB dialect).
WITH e AS (SELECT row_number() OVER () AS rid, event_params FROM web_events),
x AS (SELECT rid, unnest(event_params) AS p FROM e),
pe AS (
  SELECT rid, p.key AS k, count(*) AS n, count(p.value.string_value) AS s,
    count(p.value.int_value) AS i, count(p.value.double_value) AS d
  FROM x GROUP BY 1, 2
)
SELECT k AS param_key,
  CAST(count(*) AS BIGINT) AS events_with_key,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_events,
  CAST(sum(n) AS BIGINT) AS entries,
  CAST(sum(s) AS BIGINT) AS string_entries,
  CAST(sum(i) AS BIGINT) AS int_entries,
  CAST(sum(d) AS BIGINT) AS double_entries
FROM pe GROUP BY 1
