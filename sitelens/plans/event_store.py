"""The stored event table: raw events, one folder per `event_date`.

* `import_deliveries` takes over the daily folders of a delivery location that are
  new or were delivered again since the last import.
* `expire_visitors` deletes visitors who have not been seen for some time from the
  stored events and the visitor table.

Both can be stopped at any point and run again.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.plans.tables import TableLocations, as_date, shard_name
from sitelens.sources import readers, store
from sitelens.sources.schemas import USER_TABLE, WEB_EVENTS

DAY = "event_date"
DELIVERED_DAY = re.compile(readers.SHARD_PREFIX + r"(\d{8})")
IMPORTS = "run int, event_date string, version long, rows long"
EXPIRY_REPORT = "event_date string, events_kept long, events_deleted long, visitor_rows_kept long, visitor_rows_deleted long"


def store_events(events: DataFrame, tables: TableLocations) -> None:
    """Replace the whole stored event table."""
    store.write_wide_days(events, tables.events, DAY, "overwrite")


# --------------------------------------------------------------------------
# Imports
# --------------------------------------------------------------------------

def imports_path(tables: TableLocations) -> str:
    return f"{tables.root.rstrip('/')}/_imports"


def read_imports(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """The ledger: for each import (`run` 1, 2, ...) the days it stored, the
    `version` of their folders and the rows stored."""
    path = imports_path(tables)
    return spark.read.schema(IMPORTS).parquet(path) if store.path_exists(spark, path) else spark.createDataFrame([], IMPORTS)


def folder_versions(spark: SparkSession, path: str, day_name: re.Pattern) -> dict[str, int]:
    """A number for each delivered day (yyyyMMdd) that changes when its folder is
    delivered again or gets more files: a hash of the names, sizes and times of its
    files, which are listed, not read. `day_name` finds the day in a folder's name;
    other folders are ignored, and an impossible day fails."""
    folders = {name: shard_name(found[1].replace("-", "")) for name in store.list_names(spark, path) if (found := day_name.fullmatch(name))}
    if not folders:
        return {}
    files = spark.read.format("binaryFile").load([f"{path}/{name}" for name in folders])
    folder = F.element_at(F.split("path", "/"), -2)
    versions = files.groupBy(folder.alias("folder")).agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length")))
    return {folders[r[0]]: r[1] for r in versions.collect()}  # one row per delivered day


def _rows_of_folders(spark: SparkSession, deliveries: str, days: list[str]) -> DataFrame:
    """Events of delivered days. A row of another day than its folder's fails the
    import, as it would replace that day."""
    rows = spark.read.schema(WEB_EVENTS).parquet(*[f"{deliveries}/{readers.SHARD_PREFIX}{d}" for d in days])
    folder = F.regexp_extract("_metadata.file_path", rf"/{readers.SHARD_PREFIX}(\d{{8}})/", 1)
    wrong = F.raise_error(F.concat(F.lit("delivered folder of "), folder, F.lit(" holds a row of "), F.coalesce(DAY, F.lit("no day"))))
    return rows.withColumn(DAY, F.when(F.col(DAY) == folder, F.col(DAY)).otherwise(wrong))


def import_deliveries(spark: SparkSession, deliveries: str, tables: TableLocations) -> list[str]:
    """Store the days whose folders `events_yyyyMMdd` are new or changed since the
    last import, each replacing its day whole. Returns these days.

    Other days are neither read nor written. Days are recorded once they are stored,
    so an import that was stopped is repeated with the same result. Rows are
    written by the tasks that read them, without a shuffle or sort."""
    deliveries = deliveries.rstrip("/")
    ledger = read_imports(spark, tables)
    latest = {r[DAY]: r["version"] for r in ledger.groupBy(DAY).agg(F.max_by("version", "run").alias("version")).collect()}
    versions = folder_versions(spark, deliveries, DELIVERED_DAY)
    days = sorted(day for day, version in versions.items() if latest.get(day) != version)
    if not days:
        return []
    rows = _rows_of_folders(spark, deliveries, days)
    store.write_wide_days(rows, tables.events, DAY, "overwrite", "dynamic")
    counts = {r[0]: r[1] for r in _rows_of_folders(spark, deliveries, days).groupBy(DAY).count().collect()}
    store.empty_days(spark, tables.events, WEB_EVENTS, [d for d in days if d not in counts], DAY)
    run = (ledger.agg(F.max("run")).first()[0] or 0) + 1
    recorded = spark.createDataFrame([(run, d, versions[d], counts.get(d, 0)) for d in days], IMPORTS)
    recorded.coalesce(1).write.mode("append").parquet(imports_path(tables))  # one file: recorded whole or not at all
    return days


def import_summary(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Per stored day the number of imports, the rows of the first import and those now."""
    first = F.sum(F.when(F.col("run") == 1, F.col("rows")))
    return read_imports(spark, tables).groupBy(DAY).agg(
        F.count("*").alias("imports"), F.coalesce(first, F.lit(0)).alias("first_rows"), F.max_by("rows", "run").alias("rows")
    )


# --------------------------------------------------------------------------
# Expiry
# --------------------------------------------------------------------------

def _expiries(tables: TableLocations) -> str:
    return f"{tables.root.rstrip('/')}/_expiries"


def _without(rows: DataFrame, expired: DataFrame) -> DataFrame:
    return rows.join(expired, "user_pseudo_id", "left_anti").select(*rows.columns)


def _delete(spark: SparkSession, path: str, schema, day_column: str, expired: DataFrame) -> None:
    """Delete the rows of expired visitors, rewriting only days that have some."""
    store.finish_merges(spark, path, schema, day_column)
    table = store.read_table(spark, path, schema)
    days = [r[0] for r in table.join(expired, "user_pseudo_id", "left_semi").select(day_column).distinct().collect()]
    if not days:
        return
    label = f"expiry_{uuid.uuid4().hex[:12]}"
    merged = f"{path}/_staging/{label}/merged"
    kept = store.stage(_without(table.where(F.col(day_column).isin(days)), expired), merged)
    left = {r[0] for r in kept.select(day_column).distinct().collect()}
    store.apply_merged(spark, merged, path, schema, day_column)
    store.empty_days(spark, path, schema, [d for d in days if d not in left], day_column)
    store.remove_own_folder(spark, f"{path}/_staging/{label}")


def _day_counts(table: DataFrame, expired: DataFrame, kept: str, deleted: str) -> DataFrame:
    """Rows per day that stay and go."""
    gone = table.join(expired, "user_pseudo_id", "left_semi").groupBy("day").agg(F.count("*").alias(deleted))
    all_rows = table.groupBy("day").agg(F.count("*").alias("n"))
    none = F.coalesce(deleted, F.lit(0))
    return all_rows.join(gone, "day", "left").select("day", (F.col("n") - none).alias(kept), none.alias(deleted))


def expire_visitors(spark: SparkSession, tables: TableLocations, end_day=None, days: int = 60) -> DataFrame:
    """Delete all events and visitor rows of visitors last seen more than `days` days
    before `end_day` (default: the latest stored day). The page table stays.

    Rows without a visitor stay. Returns per stored day the rows kept and deleted in both
    tables. The expired visitors and this report are stored first, so a run that was
    stopped is completed by the next one, which returns its report if it has the
    same `end_day` and `days`."""
    for name in store.list_names(spark, _expiries(tables)):
        folder = f"{_expiries(tables)}/{name}"
        if store.is_complete(spark, f"{folder}/report") and not store.path_exists(spark, f"{folder}/finished"):
            _finish(spark, tables, folder)
            if end_day is not None and name.startswith(f"{shard_name(end_day)}-{days}-"):
                return spark.read.schema(EXPIRY_REPORT).parquet(f"{folder}/report")
    events = tables.read_events(spark)
    end = end_day if end_day is not None else events.agg(F.max(DAY)).first()[0]
    if end is None:
        return spark.createDataFrame([], EXPIRY_REPORT)
    folder = f"{_expiries(tables)}/{shard_name(end)}-{days}-{uuid.uuid4().hex[:12]}"
    oldest_kept = shard_name(as_date(end) - dt.timedelta(days=days))
    seen = events.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(F.max(DAY).alias("last"))
    expired = store.stage(seen.where(F.col("last") < oldest_kept).select("user_pseudo_id"), f"{folder}/expired")
    of_events = _day_counts(events.select(F.col(DAY).alias("day"), "user_pseudo_id"), expired, "events_kept", "events_deleted")
    users = tables.read_users(spark).select(F.date_format("date_ymd", "yyyyMMdd").alias("day"), "user_pseudo_id")
    of_users = _day_counts(users, expired, "visitor_rows_kept", "visitor_rows_deleted")
    names = [column.split()[0] for column in EXPIRY_REPORT.split(", ")[1:]]
    report = of_events.join(of_users, "day", "full").select(F.col("day").alias(DAY), *[F.coalesce(n, F.lit(0)).alias(n) for n in names])
    report = store.stage(report.coalesce(1), f"{folder}/report")
    _finish(spark, tables, folder)
    return report


def _finish(spark: SparkSession, tables: TableLocations, folder: str) -> None:
    expired = spark.read.schema("user_pseudo_id string").parquet(f"{folder}/expired")
    _delete(spark, tables.events, WEB_EVENTS, DAY, expired)
    _delete(spark, tables.users, USER_TABLE, store.PARTITION_COLUMN, expired)
    store.touch(spark, f"{folder}/finished")
