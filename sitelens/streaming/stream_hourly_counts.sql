-- All hours once the event stream has ended (DuckDB dialect; reads
-- `hourly_traffic`).
SELECT * FROM hourly_traffic
