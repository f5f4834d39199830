-- Each distinct URL-level search row once (DuckDB dialect).
SELECT DISTINCT * FROM search_urls
