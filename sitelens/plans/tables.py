"""Building and maintaining the stored visitor and page tables.

* `full_rebuild` replaces both tables from raw data and publishes the report.
* `refresh_day` recomputes one day under refresh rules and upserts it into
  both tables, touching no other day. Every step stages its result inside the
  table's `_staging` folder before the next step reads it. The next job first
  completes a table write that was stopped midway, then works from current
  data, so a rerun or restart ends in the same tables.
* `backfill_days` runs `refresh_day` for each day of a range and records
  finished days, so a restart continues at the first unfinished one.
* `refresh_completed_exports` refreshes the days whose search export was
  published in a time window.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.operators.pages import daily_page_metrics, page_metrics_refresh_rules
from sitelens.operators.report import report_view
from sitelens.operators.traffic import URL_NAMESPACE
from sitelens.operators.users import daily_user_metrics
from sitelens.operators.visitor_summaries import SUMMARIES, page_visitors
from sitelens.sources import readers, store
from sitelens.sources.schemas import PAGE_KEY, PAGE_TABLE, USER_KEY, USER_TABLE, WEB_EVENTS

USER_TABLE_NAME = "daily_user_metrics"
PAGE_TABLE_NAME = "daily_page_metrics"
EVENT_TABLE_NAME = "stored_events"


@dataclass(frozen=True)
class TableLocations:
    """Where the stored tables live: one folder per table under `root`."""

    root: str

    @property
    def users(self) -> str:
        return f"{self.root.rstrip('/')}/{USER_TABLE_NAME}"

    @property
    def pages(self) -> str:
        return f"{self.root.rstrip('/')}/{PAGE_TABLE_NAME}"

    @property
    def events(self) -> str:
        return f"{self.root.rstrip('/')}/{EVENT_TABLE_NAME}"

    @property
    def progress(self) -> str:
        return f"{self.root.rstrip('/')}/_progress"

    @property
    def page_visitors(self) -> str:
        return f"{self.root.rstrip('/')}/page_visitors"

    def read_page_visitors(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SUMMARIES).parquet(self.page_visitors)

    def read_events(self, spark: SparkSession) -> DataFrame:
        return store.read_table(spark, self.events, WEB_EVENTS)

    def read_users(self, spark: SparkSession) -> DataFrame:
        return store.read_table(spark, self.users, USER_TABLE)

    def read_pages(self, spark: SparkSession) -> DataFrame:
        return store.read_table(spark, self.pages, PAGE_TABLE)


def as_date(day) -> dt.date:
    """A day given as a date, 'yyyy-MM-dd' or 'yyyyMMdd'."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    text = str(day).strip()
    if len(text) == 8 and text.isdigit():
        return dt.datetime.strptime(text, "%Y%m%d").date()
    return dt.date.fromisoformat(text)


def shard_name(day) -> str:
    return as_date(day).strftime("%Y%m%d")


def yesterday_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)


# --------------------------------------------------------------------------
# Full rebuild
# --------------------------------------------------------------------------

def full_rebuild(
    spark: SparkSession,
    source_dir: str,
    tables: TableLocations,
    first_day=None,
    last_day=None,
    rules: SiteRules = DEFAULT_RULES,
    view_name: str | None = "report_view",
    search_before=None,
) -> DataFrame:
    """Replace the visitor table (shards in the inclusive day range, default
    all) and the page table (built from the stored visitor table and all
    search rows, or those before `search_before`), then publish the report
    view over the stored page table. Returns the stored page table."""
    first = shard_name(first_day) if first_day is not None else None
    last = shard_name(last_day) if last_day is not None else None
    events = readers.read_events(spark, source_dir, first, last)
    store.replace_table(daily_user_metrics(events, rules), tables.users)
    search = readers.read_search(spark, source_dir)
    if search_before is not None:
        search = search.where(F.col("data_date") < F.lit(as_date(search_before)))
    pages = daily_page_metrics(tables.read_users(spark), search, rules)
    store.replace_table(pages, tables.pages)
    for run in store.list_names(spark, tables.progress):
        store.touch(spark, f"{tables.progress}/{run}/{BACKFILL_OVER}")
    stored = tables.read_pages(spark)
    if view_name:
        report_view(stored, rules.top_k, view_name)
    return stored


def store_page_visitors(events: DataFrame, tables: TableLocations, rules: SiteRules = DEFAULT_RULES) -> None:
    """Store a summary of visitors per page for each day that `events` hold, whole
    days at a time. Other days stay."""
    (
        store.balanced_by(page_visitors(events, rules), store.PARTITION_COLUMN).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(store.PARTITION_COLUMN).parquet(tables.page_visitors)
    )


# --------------------------------------------------------------------------
# One-day refresh
# --------------------------------------------------------------------------

def users_of_days(spark: SparkSession, source_dir: str, days: list[dt.date], rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Visitor rows of the given days (ascending), from their shards alone."""
    shards = [shard_name(d) for d in days]
    first, last = (shards[0], shards[-1]) if shards else (None, None)
    events = readers.read_events(spark, source_dir, first, last).where(F.col("event_date").isin(shards))
    return daily_user_metrics(events, rules)


def pages_of_days(
    spark: SparkSession, source_dir: str, days: list[dt.date], users: DataFrame | None = None, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Page rows of the given days (ascending) under refresh rules, from the
    days' visitor rows and search rows. Without days there are no rows."""
    users = users if users is not None else users_of_days(spark, source_dir, days, rules)
    first, last = (days[0], days[-1]) if days else (None, None)
    search = readers.read_search(spark, source_dir, first, last).where(F.col("data_date").isin(days))
    return page_metrics_refresh_rules(users, search, rules)


def refresh_days(
    spark: SparkSession,
    source_dir: str,
    tables: TableLocations,
    days,
    rules: SiteRules = DEFAULT_RULES,
) -> dict[str, int]:
    """Recompute the given days under refresh rules and upsert them into
    both tables, touching no other day.

    A day's refresh reads only its own shard and search rows and rewrites
    only its own rows, so refreshing several days in one pass gives the same
    tables as refreshing them one after another; the pass just saves the
    fixed cost of a job per day.

    Table writes that an earlier run left unfinished are completed first.
    Steps, each staged before the next reads it: the days' visitor rows from
    their shards; the days' page rows from those staged visitor rows and the
    days' search rows; the visitor upsert; the page upsert; finally the
    staging folders are dropped. Every run stages under a name of its own, so
    what a stopped run had staged from older data is never taken for current.
    Returns the number of days rewritten per table.
    """
    picked = sorted({as_date(d) for d in days})
    if not picked:
        return {USER_TABLE_NAME: 0, PAGE_TABLE_NAME: 0}
    store.finish_merges(spark, tables.users, USER_TABLE)
    store.finish_merges(spark, tables.pages, PAGE_TABLE)
    label = f"{picked[0]}_{uuid.uuid4().hex[:12]}"
    user_delta = store.staged_or_compute(
        spark, store.staging_path(tables.users, "delta", label), USER_TABLE,
        lambda: users_of_days(spark, source_dir, picked, rules),
    )
    page_delta = store.staged_or_compute(
        spark, store.staging_path(tables.pages, "delta", label), PAGE_TABLE,
        lambda: pages_of_days(spark, source_dir, picked, user_delta, rules),
    )
    written_users = store.upsert_days(
        spark, tables.users, USER_TABLE, user_delta, USER_KEY,
        store.staging_path(tables.users, "merged", label), days=picked,
    )
    written_pages = store.upsert_days(
        spark, tables.pages, PAGE_TABLE, page_delta, PAGE_KEY,
        store.staging_path(tables.pages, "merged", label), days=picked,
    )
    for table in (tables.users, tables.pages):
        store.remove_own_folder(spark, f"{table}/_staging/{store.PARTITION_COLUMN}={label}")
    return {USER_TABLE_NAME: len(written_users), PAGE_TABLE_NAME: len(written_pages)}


def refresh_day(
    spark: SparkSession,
    source_dir: str,
    tables: TableLocations,
    day,
    rules: SiteRules = DEFAULT_RULES,
) -> dict[str, int]:
    """Recompute day D under refresh rules and upsert it into both tables:
    D's visitor rows from shard D, D's page rows from those staged visitor
    rows and D's search rows, then both upserts; no other day is touched."""
    return refresh_days(spark, source_dir, tables, [day], rules)


def nightly_refresh(
    spark: SparkSession,
    source_dir: str,
    tables: TableLocations,
    day=None,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh day D (default: yesterday in UTC) and return the stored page
    table, all days."""
    refresh_day(spark, source_dir, tables, day if day is not None else yesterday_utc(), rules)
    return tables.read_pages(spark)


#: Marks a backfill whose finished days no longer count for the next one.
BACKFILL_OVER = "over"


def ensure_tables(spark: SparkSession, tables: TableLocations) -> None:
    """Create empty tables where none exist yet."""
    store.create_empty_table(spark, tables.users, USER_TABLE)
    store.create_empty_table(spark, tables.pages, PAGE_TABLE)


def backfill_days(
    spark: SparkSession,
    source_dir: str,
    tables: TableLocations,
    first_day,
    last_day,
    rules: SiteRules = DEFAULT_RULES,
    days_per_pass: int = 31,
) -> DataFrame:
    """Refresh every day of an inclusive range in ascending order.

    Days are refreshed in ascending passes of up to `days_per_pass` days (see
    `refresh_days`; one day per pass gives the plain day-by-day run). A
    marker per finished day is written under the tables' progress folder, and
    a backfill that was stopped continues at the first unfinished day. Once it
    is complete, or the tables were rebuilt since, the same range is computed
    anew. Returns the stored page table.
    """
    ensure_tables(spark, tables)
    first, last = as_date(first_day), as_date(last_day)
    name = f"backfill-{first:%Y%m%d}-{last:%Y%m%d}"
    earlier = [n for n in store.list_names(spark, tables.progress) if n.startswith(f"{name}-")]
    run = f"{tables.progress}/{name}-{max(len(earlier), 1):06d}"
    finished = set(store.list_names(spark, run))
    if BACKFILL_OVER in finished:
        run, finished = f"{tables.progress}/{name}-{len(earlier) + 1:06d}", set()
    pending = []
    d = first
    while d <= last:
        if f"{d:%Y%m%d}.done" not in finished:
            pending.append(d)
        d += dt.timedelta(days=1)
    for start in range(0, len(pending), max(days_per_pass, 1)):
        batch = pending[start:start + max(days_per_pass, 1)]
        refresh_days(spark, source_dir, tables, batch, rules)
        for day in batch:
            store.touch(spark, f"{run}/{day:%Y%m%d}.done")
    store.touch(spark, f"{run}/{BACKFILL_OVER}")
    return tables.read_pages(spark)


def completed_export_days(export_log: DataFrame, after=None, until=None) -> list[dt.date]:
    """Days whose URL-level search export was published in (after, until].

    Defaults: `until` is the latest publish time in the log and `after` seven
    days earlier. Returns a short, sorted list of days (one per exported day
    in the window).
    """
    urls = export_log.where(F.col("namespace") == URL_NAMESPACE)
    if until is None:
        until = urls.agg(F.max("publish_time")).first()[0]
        if until is None:
            return []
    if after is None:
        after = until - dt.timedelta(days=7)
    picked = urls.where(
        (F.col("publish_time") > F.lit(after)) & (F.col("publish_time") <= F.lit(until))
    ).select("data_date").distinct().orderBy("data_date")
    return [r[0] for r in picked.collect()]


def refresh_completed_exports(
    spark: SparkSession,
    source_dir: str,
    tables: TableLocations,
    after=None,
    until=None,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh each day whose URL-level search export completed in the
    window, ascending. Returns per refreshed day the page rows stored for it
    and their impressions."""
    days = completed_export_days(readers.read_export_log(spark, source_dir), after, until)
    refresh_days(spark, source_dir, tables, days, rules)
    pages = tables.read_pages(spark).where(F.col("date_ymd").isin(days)) if days else None
    picked = spark.createDataFrame([(d,) for d in days], "date_ymd date")
    if pages is None:
        return picked.select("date_ymd", F.lit(0).cast("long").alias("page_rows"), F.lit(0).cast("long").alias("impressions"))
    sums = pages.groupBy("date_ymd").agg(
        F.count(F.lit(1)).alias("page_rows"), F.sum("impressions").cast("long").alias("impressions")
    )
    return picked.join(sums, "date_ymd", "left").select(
        "date_ymd",
        F.coalesce("page_rows", F.lit(0)).cast("long").alias("page_rows"),
        F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions"),
    )


def latest_shard_days(spark: SparkSession, source_dir: str, n: int) -> list[dt.date]:
    """The n latest event shard days, ascending."""
    events = readers.read_events(spark, source_dir)
    rows = events.select("event_date").distinct().orderBy(F.desc("event_date")).limit(n).collect()
    return sorted(as_date(r[0]) for r in rows)


def mixed_page_table(spark: SparkSession, source_dir: str, tables: TableLocations, n_days: int = 7,
                     rules: SiteRules = DEFAULT_RULES) -> list[dt.date]:
    """Build the tables, then refresh the n latest shard days, so those days
    hold refresh-rule rows beside full-build rows. Returns the refreshed
    days."""
    full_rebuild(spark, source_dir, tables, rules=rules, view_name=None)
    days = latest_shard_days(spark, source_dir, n_days)
    refresh_days(spark, source_dir, tables, days, rules)
    return days


def normalize_stored_rates(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Rewrite the page table's rates as fractions, touching only the days
    holding a row whose rates change. Returns the stored page table."""
    from sitelens.operators.report import fraction_rates, normalize_rate_units

    store.finish_merges(spark, tables.pages, PAGE_TABLE)
    pages = tables.read_pages(spark)
    changes = F.lit(False)
    for name, rate in fraction_rates().items():
        changes = changes | ~F.col(name).eqNullSafe(rate)
    days = [r[0] for r in pages.where(changes).select("date_ymd").distinct().collect()]
    if days:
        label = f"rates_{uuid.uuid4().hex[:12]}"
        merged = store.staging_path(tables.pages, "merged", label)
        store.stage(normalize_rate_units(pages.where(F.col("date_ymd").isin(days))), merged)
        store.apply_merged(spark, merged, tables.pages, PAGE_TABLE)
        store.remove_own_folder(spark, f"{tables.pages}/_staging/{store.PARTITION_COLUMN}={label}")
    return tables.read_pages(spark)
