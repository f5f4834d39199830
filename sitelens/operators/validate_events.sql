-- Per shard, rows breaking each input rule (DuckDB dialect).
WITH e AS (
  SELECT *,
    list_filter(event_params, lambda p: p.key = 'page_location') AS pl,
    len(list_filter(event_params, lambda p: p.key = 'engagement_time_msec')) AS nm,
    coalesce(regexp_matches(event_date, '^[0-9]{8}$') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL, false) AS valid
  FROM web_events
),
m AS (
  SELECT event_date,
    NOT valid AS bad_date,
    user_pseudo_id IS NULL AS null_visitor,
    pl[1].value.string_value IS NULL AS no_location,
    coalesce(len(pl) > 1, false) OR coalesce(nm > 1, false) AS multi_key,
    pl[1].value.string_value IS NOT NULL
      AND coalesce(nullif(regexp_extract(pl[1].value.string_value, '^https?://([^/]+)', 1), '') <> 'site.example', true)
      AS off_site,
    coalesce(valid AND CAST(make_timestamp(event_timestamp + 32400000000) AS DATE)
      < CAST(try_strptime(event_date, '%Y%m%d') AS DATE), false) AS late
  FROM e
),
d AS (SELECT event_date, count(*) AS n FROM (SELECT DISTINCT * FROM web_events) GROUP BY 1)
SELECT m.event_date,
  CAST(count(*) AS BIGINT) AS "rows",
  CAST(count(*) FILTER (WHERE bad_date) AS BIGINT) AS bad_date,
  CAST(count(*) FILTER (WHERE null_visitor) AS BIGINT) AS null_visitor,
  CAST(count(*) FILTER (WHERE no_location) AS BIGINT) AS no_location,
  CAST(count(*) FILTER (WHERE multi_key) AS BIGINT) AS multi_key,
  CAST(count(*) FILTER (WHERE off_site) AS BIGINT) AS off_site,
  CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late
FROM m JOIN d ON d.event_date IS NOT DISTINCT FROM m.event_date
GROUP BY m.event_date
