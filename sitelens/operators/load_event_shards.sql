-- Every event of every eight-digit shard, as stored (DuckDB dialect).
SELECT * FROM web_events WHERE regexp_matches(event_date, '^[0-9]{8}$')
