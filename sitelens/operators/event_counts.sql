-- Top 10 event names per day and platform (DuckDB dialect).
SELECT * FROM (
  SELECT event_date, event_name, platform, CAST(count(*) AS BIGINT) AS event_count,
    CAST(row_number() OVER (PARTITION BY event_date
      ORDER BY count(*) DESC, event_name ASC NULLS FIRST, platform ASC NULLS FIRST) AS BIGINT) AS rank
  FROM web_events GROUP BY 1, 2, 3
) WHERE rank <= 10
