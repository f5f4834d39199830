-- Top 50 normalised queries by growth of impressions, last four weeks
-- against the four before, ending at the latest search day (DuckDB dialect).
WITH e AS (SELECT max(data_date) AS e FROM search_urls),
q AS (
  SELECT lower(regexp_replace(regexp_replace(query, '^[ \t\n\v\f\r　]+|[ \t\n\v\f\r　]+$', '', 'g'), '[ \t\n\v\f\r　]+', ' ', 'g')) AS query,
    sum(CASE WHEN e.e - data_date BETWEEN 0 AND 27 THEN impressions ELSE 0 END) AS now,
    sum(CASE WHEN e.e - data_date BETWEEN 28 AND 55 THEN impressions ELSE 0 END) AS before
  FROM search_urls, e WHERE query IS NOT NULL GROUP BY 1
)
SELECT query, CAST(now AS BIGINT) AS impressions_now, CAST(before AS BIGINT) AS impressions_before,
  CAST(now - before AS BIGINT) AS increase,
  CAST(row_number() OVER (ORDER BY now - before DESC, query ASC) AS BIGINT) AS rank
FROM q WHERE now - before > 0
QUALIFY rank <= 50
