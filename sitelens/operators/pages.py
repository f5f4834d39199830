"""The daily page table: search statistics per page blended with visitor
activity credited to every page a visitor saw that day.

Two rule sets exist. The full-build rules store rates as fractions (4 places)
and drop '#fragment' from search URLs. The refresh rules store rates as
percentages (2 places) and keep search fragments. Both share one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions import bags
from sitelens.functions.rates import rate_or, to_millis
from sitelens.functions.urls import (
    category,
    strip_fragment,
    strip_query_and_fragment,
    with_url_parts,
)
from sitelens.operators.events import flatten_events, on_site
from sitelens.sources.schemas import PAGE_TABLE, column_names


def site_search_rows(search: DataFrame, rules: SiteRules = DEFAULT_RULES, strip: bool = True) -> DataFrame:
    """Search rows of the site's own host, with the page path of each URL."""
    parts = with_url_parts(search, "url", host="__host", path="__path")
    path = F.col("__path")
    return (
        parts.where(F.col("__host") == F.lit(rules.host))
        .withColumn("page_path", strip_fragment(path) if strip else path)
        .drop("__host", "__path")
    )


def search_by_page(search: DataFrame, rules: SiteRules = DEFAULT_RULES, strip: bool = True) -> DataFrame:
    """Search statistics per day and site page (the search half of the page
    table), with distinct queries and rates."""
    rows = site_search_rows(search, rules, strip)
    out = rows.groupBy("data_date", "page_path").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("sum_position").cast("long").alias("sum_position"),
        F.count_distinct("query").alias("queries"),
    )
    return out.select(
        "data_date", "page_path", "impressions", "clicks", "sum_position", "queries",
        rate_or(F.col("clicks"), F.col("impressions"), 4, 0.0).alias("ctr_percent"),
        rate_or(F.col("sum_position"), F.col("impressions"), 2, None).alias("avg_position"),
    )


def _search_side(search: DataFrame, rules: SiteRules, strip: bool) -> DataFrame:
    rows = site_search_rows(search, rules, strip)
    return rows.groupBy(F.col("data_date").alias("date_ymd"), "page_path").agg(
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("sum_position").cast("long").alias("sum_position"),
    )


def _visit_side(users: DataFrame) -> DataFrame:
    """Credit each visitor's daily totals in full to every page they saw.

    Keys of the visitor table are unique and its paths distinct, so counting
    non-NULL visitors per page equals counting distinct ones, without a
    second shuffle. Engagement is summed as whole milliseconds.
    """
    visits = users.select(
        "date_ymd",
        "user_pseudo_id",
        "new_user_flag",
        "session_count",
        to_millis(F.col("total_engagement_sec")).alias("engagement_ms"),
        "purchase_count",
        F.explode("visited_page_paths").alias("page_path"),
    )
    return visits.groupBy("date_ymd", "page_path").agg(
        F.sum("session_count").cast("long").alias("sessions"),
        F.count("user_pseudo_id").cast("long").alias("active_users"),
        F.sum("new_user_flag").cast("long").alias("new_users"),
        F.sum("engagement_ms").cast("long").alias("engagement_ms"),
        F.sum("purchase_count").cast("long").alias("purchase_count"),
    )


def blend_pages(
    users: DataFrame,
    search: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
    percent: bool = False,
    strip_search_fragment: bool = True,
) -> DataFrame:
    """The page table from visitor rows and raw search rows.

    Both sides are aggregated on (date_ymd, page_path) before a full outer
    join on the same keys, so the join reuses their hash partitioning.
    """
    g = _search_side(search, rules, strip_search_fragment)
    a = _visit_side(users)
    j = g.join(a, ["date_ymd", "page_path"], "full").where(F.col("page_path").isNotNull())

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    imp, clk = zero("impressions"), zero("clicks")
    ses, pur = zero("sessions"), zero("purchase_count")
    ms = zero("engagement_ms")
    if percent:
        ctr = rate_or(clk * 100, imp, 2, 0.0)
        cvr = rate_or(pur * 100, ses, 2, 0.0)
    else:
        ctr = rate_or(clk, imp, 4, 0.0)
        cvr = rate_or(pur, ses, 4, 0.0)
    out = j.select(
        "date_ymd",
        F.lit(rules.host).alias("host_name"),
        "page_path",
        imp.alias("impressions"),
        clk.alias("clicks"),
        ctr.alias("ctr_percent"),
        rate_or(F.col("sum_position"), imp, 2, None).alias("avg_position"),
        ses.alias("sessions"),
        zero("active_users").alias("active_users"),
        zero("new_users").alias("new_users"),
        (ms / F.lit(1000)).alias("total_engagement_sec"),
        pur.alias("purchase_count"),
        rate_or(ms, ses * 1000, 2, 0.0).alias("avg_engagement_sec"),
        cvr.alias("cvr_percent"),
        category(F.col("page_path"), rules).alias("category"),
    )
    return out.select(*column_names(PAGE_TABLE))


def daily_page_metrics(users: DataFrame, search: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """The page table under full-build rules: fractions, search fragments
    removed."""
    return blend_pages(users, search, rules, percent=False, strip_search_fragment=True)


def page_metrics_refresh_rules(users_day: DataFrame, search_day: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """One day's page rows under refresh rules: percentages, search
    fragments kept. Inputs are already restricted to the day."""
    return blend_pages(users_day, search_day, rules, percent=True, strip_search_fragment=False)


def page_source_coverage(users: DataFrame, search: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Per day, page-table rows found by both sources, search only or visits
    only, with the impressions that never meet a visit."""
    g = _search_side(search, rules, True).select("date_ymd", "page_path", "impressions")
    a = _visit_side(users).select("date_ymd", "page_path", "sessions")
    j = g.join(a.withColumn("seen", F.lit(True)), ["date_ymd", "page_path"], "full")
    in_search = F.col("impressions").isNotNull()
    in_visits = F.col("seen").isNotNull()
    return j.groupBy("date_ymd").agg(
        F.count_if(in_search & in_visits).alias("both"),
        F.count_if(in_search & ~in_visits).alias("search_only"),
        F.count_if(~in_search & in_visits).alias("visit_only"),
        F.coalesce(F.sum(F.when(in_search & ~in_visits, F.col("impressions"))), F.lit(0))
        .cast("long").alias("unmatched_impressions"),
        F.coalesce(F.sum(F.when(~in_search & in_visits, F.col("sessions"))), F.lit(0))
        .cast("long").alias("unmatched_sessions"),
    )


def page_event_metrics(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Daily page figures crediting each event only to its own page."""
    flat = on_site(flatten_events(events), rules)
    out = flat.groupBy("date_ymd", "page_path").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.coalesce(F.sum("engagement_time_msec"), F.lit(0)).alias("ms"),
        F.sum("purchase_count").cast("long").alias("purchases"),
    )
    return out.select(
        "date_ymd", "page_path", "events", "page_views", "visitors",
        (F.col("ms") / F.lit(1000)).alias("engagement_sec"), "purchases",
    )


def page_dimension(events: DataFrame, search: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """One row per site page (path cut at '?' or '#'): its most frequent
    title and when it was first and last seen in events or search rows."""
    located = with_url_parts(
        events.select(
            bags.lookup(F.col("event_params"), "page_location", "string_value").alias("__url"),
            bags.lookup(F.col("event_params"), "page_title", "string_value").alias("title"),
            F.to_date("event_date", "yyyyMMdd").alias("day"),
        ),
        "__url", host="__host", path="__path",
    )
    ev = located.where(F.col("__host") == F.lit(rules.host)).select(
        strip_query_and_fragment(F.col("__path")).alias("page_path"), "title", "day",
    )
    titles = (
        ev.where(F.col("title").isNotNull())
        .groupBy("page_path", "title").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("page_path").agg(
            F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("title").alias("title")))["title"].alias("title")
        )
    )
    ev_span = ev.groupBy("page_path").agg(
        F.min("day").alias("ev_first"), F.max("day").alias("ev_last"), F.count(F.lit(1)).alias("events")
    )
    sr = with_url_parts(search.select("url", "data_date"), "url", host="__host", path="__path").where(
        F.col("__host") == F.lit(rules.host)
    ).select(strip_query_and_fragment(F.col("__path")).alias("page_path"), F.col("data_date").alias("day"))
    sr_span = sr.groupBy("page_path").agg(
        F.min("day").alias("sr_first"), F.max("day").alias("sr_last"), F.count(F.lit(1)).alias("search_rows")
    )
    j = ev_span.join(sr_span, "page_path", "full").join(titles, "page_path", "left")
    return j.select(
        "page_path",
        "title",
        F.least("ev_first", "sr_first").alias("first_seen"),
        F.greatest("ev_last", "sr_last").alias("last_seen"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("search_rows", F.lit(0)).cast("long").alias("search_rows"),
    )
