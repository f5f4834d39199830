"""The stored daily tables: Parquet, one folder per `date_ymd`.

Three write patterns are supported:

* `replace_table` rewrites a whole table (static overwrite), as a rebuild
  does, so days that vanish from the input vanish from the table.
* `upsert_days` merges rows for some days into a table: a row whose key
  matches is replaced, a new key is inserted, nothing is deleted, and only the
  days present in the delta are rewritten (dynamic partition overwrite), so
  other days' files are never touched.
* staged results: an intermediate result is written under the table's own
  `_staging` folder (which readers ignore and a rebuild replaces) and read
  back, so each later step starts from stored data instead of recomputing.
  Whole days are staged before they replace stored ones; every job that
  changes a table first completes such a write that was stopped midway.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMN = "date_ymd"
OPEN_DAYS = 128
_DONE = "_SUCCESS"
_APPLIED = "_APPLIED"


# --------------------------------------------------------------------------
# Shared storage
# --------------------------------------------------------------------------

def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, named by `spark.checkpoint.dir`.

    When the setting is absent and Spark runs in local mode (one machine, so
    a local folder is shared by every task), a fresh folder is created and set
    as the checkpoint directory. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="sitelens-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def materialize(df: DataFrame) -> DataFrame:
    """Store `df` with a reliable checkpoint in the shared work folder and
    return it read from there, so several later scans reuse one computation
    and the lineage is cut (a lost executor recomputes nothing before it)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


# --------------------------------------------------------------------------
# File-system helpers (Hadoop FileSystem, so any cluster store works)
# --------------------------------------------------------------------------

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one that exists)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this job created."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished (its success marker exists)."""
    return path_exists(spark, f"{path}/{_DONE}")


# --------------------------------------------------------------------------
# Tables
# --------------------------------------------------------------------------

def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema, columns in schema order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def balanced_by(df: DataFrame, partition_column: str) -> DataFrame:
    """Ask adaptive execution to rebalance rows by the output folder column
    before writing: each day's rows go to few tasks (large days split over
    several), so each folder holds a few well-sized files instead of one
    small file per task and day."""
    return df.hint("rebalance", partition_column)


def replace_table(df: DataFrame, path: str, partition_column: str = PARTITION_COLUMN) -> None:
    """Replace a whole table (every day) with `df`, one folder per date."""
    (
        balanced_by(df, partition_column).write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_column)
        .parquet(path)
    )


def write_wide_days(df: DataFrame, path: str, partition_column: str, mode: str = "append", overwrite: str = "static") -> None:
    """Write wide rows, such as raw events, as one folder per day without moving or
    sorting them: each task writes the rows it has read, with a file open for each of
    its days. A task sorts only what goes to days beyond `OPEN_DAYS`."""
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting, None)
    conf.set(setting, OPEN_DAYS)
    try:
        df.write.mode(mode).option("partitionOverwriteMode", overwrite).partitionBy(partition_column).parquet(path)
    finally:
        if before is None:
            conf.unset(setting)
        else:
            conf.set(setting, before)


def create_empty_table(
    spark: SparkSession, path: str, schema: T.StructType, partition_column: str = PARTITION_COLUMN
) -> None:
    """Create a table without rows, unless one exists already."""
    if not is_complete(spark, path):
        replace_table(spark.createDataFrame([], schema), path, partition_column)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a staging folder and return it read back from storage."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged_or_compute(spark: SparkSession, path: str, schema: T.StructType, compute) -> DataFrame:
    """Reuse a finished staging folder, or compute the result and stage it."""
    if is_complete(spark, path):
        return spark.read.schema(schema).parquet(path)
    return stage(compute(), path)


def staging_path(table_path: str, name: str, day) -> str:
    """Staging folder of one day inside a table (ignored by readers)."""
    return f"{table_path}/_staging/{PARTITION_COLUMN}={day}/{name}"


def assert_unique_keys(df: DataFrame, key: tuple[str, ...], what: str) -> None:
    """Fail when any key occurs more than once (NULL equals NULL)."""
    dup = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        row = dup[0].asDict()
        raise ValueError(f"{what} holds key {[row[k] for k in key]} more than once")


def _null_safe_key_match(left: DataFrame, right: DataFrame, key: tuple[str, ...]):
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_rows(target_days: DataFrame, delta: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Target rows whose key the delta lacks, plus every delta row."""
    delta_keys = delta.select(*key).alias("d")
    t = target_days.alias("t")
    kept = t.join(delta_keys, _null_safe_key_match(t, delta_keys, key), "left_anti")
    return kept.unionByName(delta.select(*target_days.columns))


def _replace_days(merged: DataFrame, table_path: str, schema: T.StructType, partition_column: str) -> None:
    """Write whole days into a table, leaving its other days alone."""
    (
        balanced_by(merged.select(*[f.name for f in schema.fields]), partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(table_path)
    )


def empty_days(spark: SparkSession, table_path: str, schema: T.StructType, days: list, partition_column: str = PARTITION_COLUMN) -> None:
    """Leave the given days of a table without rows. Replacing days by their new
    rows alone would keep the old ones of a day that has no new rows."""
    columns = T.StructType([f for f in schema.fields if f.name != partition_column])
    for day in days:
        spark.createDataFrame([], columns).coalesce(1).write.mode("overwrite").parquet(f"{table_path}/{partition_column}={day}")


def apply_merged(spark: SparkSession, merged: str, table_path: str, schema: T.StructType, partition_column: str = PARTITION_COLUMN) -> None:
    """Write staged whole days into a table and mark the stage, so that it never
    overwrites what later jobs change."""
    _replace_days(spark.read.schema(schema).parquet(merged), table_path, schema, partition_column)
    touch(spark, f"{merged}/{_APPLIED}")


def finish_merges(spark: SparkSession, table_path: str, schema: T.StructType, partition_column: str = PARTITION_COLUMN) -> None:
    """Apply merged days that a stopped run staged completely, so that no day
    stays partly replaced. Each is applied once and marked."""
    for name in list_names(spark, f"{table_path}/_staging"):
        merged = f"{table_path}/_staging/{name}/merged"
        if is_complete(spark, merged) and not path_exists(spark, f"{merged}/{_APPLIED}"):
            apply_merged(spark, merged, table_path, schema, partition_column)


def upsert_days(
    spark: SparkSession,
    table_path: str,
    schema: T.StructType,
    delta: DataFrame,
    key: tuple[str, ...],
    merged_stage: str,
    days: list | None = None,
    partition_column: str = PARTITION_COLUMN,
) -> list:
    """Merge `delta` into a stored table, rewriting only the delta's days.

    The merged days are first staged under `merged_stage`; when a stopped run
    already staged them completely, that copy is applied as it is, so the
    target is never re-read after its days may have been partly replaced.
    `days` lists the days the delta may hold (found from the delta when
    omitted). Returns the days rewritten.
    """
    if is_complete(spark, merged_stage):
        merged = spark.read.schema(schema).parquet(merged_stage)
    else:
        if not delta.limit(1).collect():
            return []
        assert_unique_keys(delta, key, "the staged delta")
        if days is None:
            days = [r[0] for r in delta.select(partition_column).distinct().collect()]
        if not days:
            return []
        target = read_table(spark, table_path, schema).where(F.col(partition_column).isin(days))
        merged = stage(merge_rows(target, delta, key), merged_stage)
    apply_merged(spark, merged_stage, table_path, schema, partition_column)
    return sorted(set(days)) if days is not None else [
        r[0] for r in merged.select(partition_column).distinct().collect()
    ]
