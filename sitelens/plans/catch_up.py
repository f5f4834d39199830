"""Keeping all stored tables current while raw data keep arriving for past days.

`catch_up` finds the days whose raw folders changed, builds their visitor and page rows
anew and replaces these days. Category totals are stored as sums and corrected by
the difference between old and new page rows, so pages that stay as they were are not
summed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions.rates import to_millis
from sitelens.operators.pages import daily_page_metrics
from sitelens.operators.report import category_measures, category_rates
from sitelens.plans.event_store import folder_versions
from sitelens.plans.tables import TableLocations, as_date, ensure_tables, users_of_days
from sitelens.sources import readers, store
from sitelens.sources.schemas import PAGE_KEY, PAGE_TABLE, USER_TABLE, column_names

MEASURES = ("impressions", "clicks", "sessions", "active_users", "new_users", "purchase_count", "pos_x100", "engagement_ms")
CATEGORY_TOTALS = ", ".join(["date_ymd date", "category string", "pages long", *[f"{name} long" for name in MEASURES]])
REPORTED = ("impressions", "clicks", "sessions", "active_users", "new_users", "purchase_count")
APPLIED = "run int, source string, day string, version long"
SOURCES = ("web_events", "search_urls")


def _folder(tables: TableLocations, name: str) -> str:
    return f"{tables.root.rstrip('/')}/{name}"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if store.path_exists(spark, path) else spark.createDataFrame([], schema)


def read_category_summary(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Daily figures per category from the stored totals."""
    return category_rates(_read(spark, _folder(tables, "category_totals"), CATEGORY_TOTALS))


def page_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per day and category what replacing `old` page rows by `new` ones changes: pages
    added and changed, and for `pages` and each measure the new sum minus the old one."""
    columns = [c for c in column_names(PAGE_TABLE) if c not in PAGE_KEY]

    def row(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*PAGE_KEY, F.struct(*columns).alias(name))

    def compared(name: str) -> Column:
        return F.col(name).withField("total_engagement_sec", to_millis(F.col(f"{name}.total_engagement_sec")))

    both = row(old, "old").join(row(new, "new"), list(PAGE_KEY), "full").where(~compared("old").eqNullSafe(compared("new")))
    sides = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("page")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("page"))))
    signed = both.select("date_ymd", F.col("old").isNull().alias("added"), sides.alias("side")).where("side.page IS NOT NULL")
    signed = signed.select("date_ymd", "added", "side.sign", "side.page.*")
    sign = F.col("sign")
    return signed.groupBy("date_ymd", "category").agg(
        F.count_if((sign == 1) & F.col("added")).alias("pages_added"),
        F.count_if((sign == 1) & ~F.col("added")).alias("pages_changed"),
        F.sum(sign).cast("long").alias("pages"),
        *[F.sum(sign * measure).cast("long").alias(name) for name, measure in category_measures().items()],
    )


def _replace(spark: SparkSession, staged: str, table: str, schema, days: list[dt.date]) -> None:
    """Replace whole days of a table by staged rows; days without rows become empty."""
    rows = spark.read.schema(schema).parquet(staged)
    left = {r[0] for r in rows.select("date_ymd").distinct().collect()}
    store.write_wide_days(rows, table, "date_ymd", "overwrite", "dynamic")
    store.empty_days(spark, table, rows.schema, [d for d in days if d not in left])


def _apply(spark: SparkSession, tables: TableLocations, run: str) -> None:
    """Put the staged days of a run in place, then record what they were built from."""
    versions = spark.read.schema(APPLIED).parquet(f"{run}/versions")
    days = sorted({as_date(r[0]) for r in versions.select("day").distinct().collect()})
    _replace(spark, f"{run}/users", tables.users, USER_TABLE, days)
    _replace(spark, f"{run}/pages", tables.pages, PAGE_TABLE, days)
    _replace(spark, f"{run}/totals", _folder(tables, "category_totals"), CATEGORY_TOTALS, days)
    versions.coalesce(1).write.mode("append").parquet(_folder(tables, "_applied"))
    store.touch(spark, f"{run}/finished")


def catch_up(spark: SparkSession, source_dir: str, tables: TableLocations, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Bring the visitor and page tables and the category totals up to date with the
    exports under `source_dir`, kept as a folder per day. Into empty tables it builds all days.

    Returns per day and category with a page added or changed the numbers of such pages and
    the changes of the totals. Everything is staged before the first table changes. A run
    stopped before that leaves no trace, one stopped later is completed by the next."""
    runs = _folder(tables, "_catch_ups")
    names = store.list_names(spark, runs)
    for name in names:
        if store.path_exists(spark, f"{runs}/{name}/ready") and not store.path_exists(spark, f"{runs}/{name}/finished"):
            _apply(spark, tables, f"{runs}/{name}")
    ensure_tables(spark, tables)
    ledger = _read(spark, _folder(tables, "_applied"), APPLIED)
    applied = {(r[0], r[1]): r[2] for r in ledger.groupBy("source", "day").agg(F.max_by("version", "run")).collect()}
    number = len(names) + 1
    changed = [
        (number, source, day, version)
        for source in SOURCES
        for day, version in folder_versions(spark, readers.table_path(spark, source_dir, source), readers.DAY_NAME).items()
        if applied.get((source, day)) != version
    ]
    days = sorted({as_date(row[2]) for row in changed})
    run = f"{runs}/{number:06d}"
    report = ["date_ymd", "category", "pages_added", "pages_changed", *[F.col(name).alias(f"{name}_change") for name in REPORTED]]
    if not days:
        return page_changes(*[spark.createDataFrame([], PAGE_TABLE)] * 2).select(*report)
    users = store.stage(users_of_days(spark, source_dir, days, rules), f"{run}/users")
    search = readers.read_search(spark, source_dir, days[0], days[-1]).where(F.col("data_date").isin(days))
    pages = store.stage(daily_page_metrics(users, search, rules), f"{run}/pages")
    old = tables.read_pages(spark).where(F.col("date_ymd").isin(days))
    # Pages of days without stored ones are all new and need no comparison.
    stored = F.col("date_ymd").isin([r[0] for r in old.select("date_ymd").distinct().collect()])
    changed_pages = page_changes(old, pages.where(stored)).unionByName(page_changes(old.limit(0), pages.where(~stored)))
    changes = store.stage(changed_pages, f"{run}/changes")
    totals = _read(spark, _folder(tables, "category_totals"), CATEGORY_TOTALS).where(F.col("date_ymd").isin(days))
    corrected = totals.unionByName(changes.drop("pages_added", "pages_changed")).groupBy("date_ymd", "category").agg(
        *[F.sum(name).alias(name) for name in ("pages", *MEASURES)]
    )
    store.stage(corrected.where("pages > 0"), f"{run}/totals")
    store.stage(spark.createDataFrame(changed, APPLIED).coalesce(1), f"{run}/versions")
    store.touch(spark, f"{run}/ready")
    _apply(spark, tables, run)
    return changes.select(*report)
