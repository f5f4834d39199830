-- Every URL-level search row, as stored (DuckDB dialect).
SELECT * FROM search_urls
