"""Jobs: the table builds (rebuild, refresh, backfill), their command-line
entry point, and the catalog of named queries over a source directory."""
