-- Each distinct event row once (DuckDB dialect).
SELECT DISTINCT * FROM web_events
