-- Search totals per day and site page once every row has streamed in
-- (DuckDB dialect; reads `search_by_page`).
SELECT * FROM search_by_page
