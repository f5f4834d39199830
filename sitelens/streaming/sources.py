"""Streaming reads of the exports with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.sources import schemas, store
from sitelens.sources.readers import SHARD_PREFIX, table_path


def read_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A file stream over one export.

    A folder export (for example one file or sub-folder per shard) is read as
    it is; an export kept as a single file is read from its folder with a
    file-name filter, since a file stream watches folders. Of folders named
    `events_` and a day, those of other families are left out. `files_per_batch`
    bounds how many new files one micro-batch takes.
    """
    schema = {
        "web_events": schemas.WEB_EVENTS,
        "search_urls": schemas.SEARCH_URLS,
        "search_site": schemas.SEARCH_SITE,
    }[name]
    path = table_path(spark, source_dir, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if store.is_file(spark, path):
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    if any(n.startswith(SHARD_PREFIX) for n in store.list_names(spark, path)):
        path = f"{path}/{SHARD_PREFIX}{'[0-9]' * 8}"
    return reader.option("recursiveFileLookup", "true").parquet(path)
