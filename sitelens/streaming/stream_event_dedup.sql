-- Events passed by the dedup stream (DuckDB dialect; reads
-- `dedupe_events`).
SELECT * FROM dedupe_events
