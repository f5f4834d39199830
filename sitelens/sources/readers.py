"""Readers for the raw exports.

A source directory holds one Parquet dataset per export: `web_events`,
`search_urls`, `search_site` and `export_log` (a file or a folder of files,
for example one sub-folder per shard). Every read declares its schema; day
filters are plain predicates on the date columns, so Parquet statistics (or
partition folders, when the data is laid out that way) prune what is read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.dates import shard_date
from sitelens.sources import schemas, store

#: Name of a folder or file that holds one day: `20260105`, `2026-01-05`,
#: `event_date=20260105`, `events_20260105` or any of them with `.parquet`.
DAY_NAME = re.compile(r"(?:\w+=|events_)?(\d{4}-?\d{2}-?\d{2})(?:\.parquet)?")
#: Daily event shards and those of other families, such as `events_intraday_20260105`.
SHARD_PREFIX = "events_"


def load_parquet(spark: SparkSession, path: str, schema, first_day=None, last_day=None) -> DataFrame:
    """Read one export with its declared schema.

    A folder laid out as `column=value` sub-folders (for example one per
    shard) is read with partition discovery, so filters on that column prune
    whole folders; a folder of plain sub-folders or files is read
    recursively. If all names in the folder are days, those outside the
    inclusive range are neither listed nor opened. Shards named `events_` and
    anything but a day belong to other families and are never read.
    """
    reader = spark.read.schema(schema)
    if path.endswith(".parquet"):
        return reader.parquet(path)
    listed = [n for n in store.list_names(spark, path) if not n.startswith(("_", "."))]
    names = [n for n in listed if not n.startswith(SHARD_PREFIX) or DAY_NAME.fullmatch(n)]
    if any("=" in n for n in names):
        reader = reader.option("basePath", path)
    else:
        reader = reader.option("recursiveFileLookup", "true")
    days = {n: found[1].replace("-", "") for n in names if (found := DAY_NAME.fullmatch(n))}
    if len(names) == len(listed) and ((first_day is None and last_day is None) or len(days) < len(names)):
        return reader.parquet(path)
    if len(days) < len(names):  # shards beside files of no given day
        return reader.parquet(*[f"{path}/{n}" for n in names])
    first, last = (str(day).replace("-", "") if day is not None else None for day in (first_day, last_day))
    wanted = [f"{path}/{n}" for n, day in days.items() if (first is None or day >= first) and (last is None or day <= last)]
    return reader.parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of one export under a source directory of any file system:
    the file or folder `name.parquet`, or else the folder `name`."""
    folder = f"{source_dir.rstrip('/')}/{name}"
    single = f"{folder}.parquet"
    return folder if store.path_exists(spark, folder) and not store.path_exists(spark, single) else single


def read_events(
    spark: SparkSession,
    source_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Raw event rows of the shards whose eight-digit `event_date` lies in the
    inclusive range (string order), with every column as stored.

    Only names of exactly eight digits count as shards, so other shard
    families are never picked up; a shard name that is not a real calendar
    day fails the read instead of being skipped.
    """
    df = load_parquet(spark, table_path(spark, source_dir, "web_events"), schemas.WEB_EVENTS, first_day, last_day)
    return select_shards(df, first_day, last_day)


def select_shards(df: DataFrame, first_day: str | None, last_day: str | None) -> DataFrame:
    """Keep event rows of eight-digit shards within an inclusive day range."""
    ed = F.col("event_date")
    cond = ed.rlike("^[0-9]{8}$")
    if first_day is not None:
        cond = cond & (ed >= F.lit(first_day))
    if last_day is not None:
        cond = cond & (ed <= F.lit(last_day))
    # Parsing every kept shard name makes an impossible date fail the job.
    return df.where(cond & shard_date(ed).isNotNull())


def read_search(
    spark: SparkSession,
    source_dir: str,
    first_day=None,
    last_day=None,
) -> DataFrame:
    """URL-level search rows with data_date in an inclusive range; either end
    may be open. Rows are returned exactly as stored."""
    df = load_parquet(spark, table_path(spark, source_dir, "search_urls"), schemas.SEARCH_URLS, first_day, last_day)
    return _date_range(df, "data_date", first_day, last_day)


def read_site_search(spark: SparkSession, source_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Property-level search rows with data_date in an inclusive range."""
    df = load_parquet(spark, table_path(spark, source_dir, "search_site"), schemas.SEARCH_SITE, first_day, last_day)
    return _date_range(df, "data_date", first_day, last_day)


def read_export_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed search exports: one row per namespace, day and epoch."""
    return load_parquet(spark, table_path(spark, source_dir, "export_log"), schemas.EXPORT_LOG)


def _date_range(df: DataFrame, column: str, first_day, last_day) -> DataFrame:
    if first_day is not None:
        df = df.where(F.col(column) >= F.lit(first_day).cast("date"))
    if last_day is not None:
        df = df.where(F.col(column) <= F.lit(last_day).cast("date"))
    return df
