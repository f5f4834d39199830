"""The daily visitor table and the visitor-level jobs around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions import bags
from sitelens.functions.dates import local_date, week_start
from sitelens.operators.events import dedupe_events, flatten_events, on_site
from sitelens.sources.schemas import USER_TABLE, column_names


def _entry_page_struct() -> Column:
    # The smallest struct is the event with the largest engagement time,
    # NULL engagement last, ties to the smallest path.
    ms = F.col("engagement_time_msec")
    return F.min(F.struct(ms.isNull().alias("no_ms"), (-ms).alias("neg_ms"), F.col("page_path").alias("path")))


def user_aggregates() -> list[Column]:
    """Aggregates of the visitor table over flat on-site events."""
    name = F.col("event_name")
    return [
        F.max(F.when(name == "first_visit", 1).otherwise(0)).cast("long").alias("new_user_flag"),
        F.lit(1).cast("long").alias("active_user_flag"),
        F.count_if(name == "session_start").cast("long").alias("session_count"),
        (F.sum("engagement_time_msec") / F.lit(1000)).alias("total_engagement_sec"),
        F.sum("purchase_count").cast("long").alias("purchase_count"),
        F.sort_array(F.collect_set("page_path")).alias("visited_page_paths"),
        _entry_page_struct()["path"].alias("entry_page_path"),
    ]


def user_metrics_from_flat(flat_on_site: DataFrame) -> DataFrame:
    """Group flat on-site events by day and visitor (NULL visitors form one
    group per day).

    Events are first summed per page, which takes plain numbers only and so needs
    no sorting; page lists and the most engaged page come from those fewer rows.
    Both steps combine partially before their shuffle, so a visitor holding a
    large share of the rows does not overload one task."""
    name, ms = F.col("event_name"), F.col("engagement_time_msec")
    pages = flat_on_site.groupBy("date_ymd", "user_pseudo_id", "page_path").agg(
        F.count_if(name == "first_visit").alias("first_visits"),
        F.count_if(name == "session_start").alias("session_starts"),
        F.sum(ms).alias("engaged_ms"),
        F.max(ms).alias("engagement_time_msec"),
        F.sum("purchase_count").alias("purchases"),
    )
    return pages.groupBy("date_ymd", "user_pseudo_id").agg(
        F.max(F.when(F.col("first_visits") > 0, 1).otherwise(0)).cast("long").alias("new_user_flag"),
        F.lit(1).cast("long").alias("active_user_flag"),
        F.sum("session_starts").cast("long").alias("session_count"),
        (F.sum("engaged_ms") / F.lit(1000)).alias("total_engagement_sec"),
        F.sum("purchases").cast("long").alias("purchase_count"),
        F.sort_array(F.collect_list("page_path")).alias("visited_page_paths"),
        _entry_page_struct()["path"].alias("entry_page_path"),
    ).select(*column_names(USER_TABLE))


def daily_user_metrics(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Per day and visitor: new-visitor flag, sessions, engaged seconds,
    purchases, visited paths and the most engaged page, over on-site events."""
    return user_metrics_from_flat(on_site(flatten_events(events), rules))


def user_metrics_by_event_time(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """The visitor table on each event's own local date, without exact
    repeats, so late arrivals count on the day they happened."""
    flat = flatten_events(dedupe_events(events), keep=("event_timestamp",)).withColumn(
        "date_ymd", local_date(F.col("event_timestamp"), rules.local_offset_us)
    )
    return user_metrics_from_flat(on_site(flat, rules))


def entry_page_by_time(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Per day and visitor, the first site page by time beside the most
    engaged page (the visitor table's entry page)."""
    flat = on_site(flatten_events(events, keep=("event_timestamp",)), rules)
    # Plain numbers per page first, so that raw events are not sorted.
    pages = flat.groupBy("date_ymd", "user_pseudo_id", "page_path").agg(
        F.count_if(F.col("event_timestamp").isNull()).alias("untimed"),
        F.min("event_timestamp").alias("ts"),
        F.max("engagement_time_msec").alias("engagement_time_msec"),
    )
    # An event without a time sorts before all others.
    ts = F.when(F.col("untimed") == 0, F.col("ts"))
    out = pages.groupBy("date_ymd", "user_pseudo_id").agg(
        F.min(F.struct(ts.alias("ts"), F.col("page_path").alias("path"))).alias("first"),
        _entry_page_struct()["path"].alias("engaged_path"),
    )
    return out.select(
        "date_ymd", "user_pseudo_id",
        F.col("first.path").alias("first_path"),
        F.col("first.ts").alias("first_us"),
        "engaged_path",
        F.col("first.path").eqNullSafe(F.col("engaged_path")).alias("same_page"),
    )


def user_first_touch(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Per visitor, first-touch time from the visitor properties beside the
    first event seen and activity counts."""
    touches = F.filter(F.col("user_properties"), lambda e: e["key"] == F.lit("first_touch_timestamp"))
    smallest_touch = F.array_min(F.transform(touches, lambda e: e["value"]["int_value"]))
    rows = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", "event_timestamp", "event_date", "event_name",
        smallest_touch.alias("touch"),
    )
    out = rows.groupBy("user_pseudo_id").agg(
        F.min("touch").alias("first_touch_us"),
        F.min("event_timestamp").alias("first_event_us"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_if(F.col("event_name") == "first_visit").alias("first_visit_events"),
    )
    return out.select(
        "user_pseudo_id",
        "first_touch_us",
        local_date(F.col("first_touch_us"), rules.local_offset_us).alias("first_touch_day"),
        "first_event_us",
        "events",
        "active_days",
        "first_visit_events",
    )


def new_vs_returning(users: DataFrame) -> DataFrame:
    """Daily split of visitors into new and returning, from the visitor table."""
    typed = users.where(F.col("user_pseudo_id").isNotNull()).withColumn(
        "visitor_type", F.when(F.col("new_user_flag") == 1, "new").otherwise("returning")
    )
    out = typed.groupBy("date_ymd", "visitor_type").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("session_count").cast("long").alias("sessions"),
        F.sum("purchase_count").cast("long").alias("purchases"),
        (F.coalesce(F.sum(F.round(F.col("total_engagement_sec") * 1000).cast("long")), F.lit(0)) / F.lit(1000))
        .alias("engaged_sec"),
    )
    return out.withColumn("purchases_per_visitor", F.col("purchases") / F.col("visitors"))


def site_daily_totals(users: DataFrame, site_search: DataFrame) -> DataFrame:
    """Whole-site daily totals from the visitor table and property-level
    search statistics, free of the per-page double counting."""
    u = users.groupBy(F.col("date_ymd").alias("day")).agg(
        F.count("user_pseudo_id").alias("visitors"),
        F.coalesce(F.sum(F.when(F.col("user_pseudo_id").isNotNull(), F.col("new_user_flag"))), F.lit(0))
        .cast("long").alias("new_visitors"),
        F.sum("session_count").cast("long").alias("sessions"),
        F.sum("purchase_count").cast("long").alias("purchases"),
        (F.coalesce(F.sum(F.round(F.col("total_engagement_sec") * 1000).cast("long")), F.lit(0)) / F.lit(1000))
        .alias("engaged_sec"),
    )
    s = site_search.groupBy(F.col("data_date").alias("day")).agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
    )
    j = u.join(s, "day", "full")
    return j.select(
        "day",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("visitors", "new_visitors", "sessions", "purchases")],
        F.coalesce("engaged_sec", F.lit(0.0)).alias("engaged_sec"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("impressions", "clicks")],
    )


def retention_cohorts(events: DataFrame, first_touch: DataFrame) -> DataFrame:
    """Weekly retention of visitors by the week of their first touch."""
    cohort = first_touch.where(F.col("first_touch_day").isNotNull()).select(
        "user_pseudo_id", week_start(F.col("first_touch_day")).alias("cohort_week")
    )
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_weeks = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", week_start(F.to_date("event_date", "yyyyMMdd")).alias("active_week"))
        .distinct()
    )
    offsets = cohort.join(active_weeks, "user_pseudo_id").select(
        "cohort_week",
        (F.datediff("active_week", "cohort_week") / 7).cast("long").alias("week_offset"),
        "user_pseudo_id",
    ).where(F.col("week_offset") >= 0)
    active = offsets.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def top_visitors_daily(events: DataFrame, n: int = 5) -> DataFrame:
    """Per day, the visitors with the most events and their share of the day.

    Day totals come from a grouped sum (one row per day) joined back to the
    top n, rather than a window over a whole day's visitors.
    """
    per = events.groupBy("event_date", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(bags.has_key(F.col("event_params"), "engagement_time_msec")).alias("engaged_events"),
    )
    day_rows = per.groupBy("event_date").agg(F.sum("events").alias("day_rows"))
    w = Window.partitionBy("event_date").orderBy(F.desc("events"), F.asc("user_pseudo_id"))
    top = (
        per.where(F.col("user_pseudo_id").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= n)
    )
    return top.join(day_rows, "event_date").select(
        "event_date", "user_pseudo_id", "events",
        (F.col("events") / F.col("day_rows")).alias("share"),
        "engaged_events", "rank",
    )
