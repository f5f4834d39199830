"""Session-level jobs.

Recorded sessions are keyed by visitor and the 'ga_session_id' parameter and
built with plain aggregations. Jobs that need rows in time order (sessions
re-derived from inactivity gaps, page-to-page moves) never sort one visitor's
or one session's whole history in a single task: rows are ordered within
short time buckets, and the buckets are stitched together at the level of
bucket summaries, whose number per visitor is bounded by the time span, not
by the visitor's share of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.config import DEFAULT_RULES, SiteRules
from sitelens.functions import bags
from sitelens.functions.dates import local_date, month_start, week_start
from sitelens.functions.urls import strip_query_and_fragment, with_url_parts

SESSION_KEY = ["user_pseudo_id", "ga_session_id"]
BUCKET_US = 15 * 60 * 1_000_000


def session_rows(events: DataFrame, rules: SiteRules = DEFAULT_RULES, extra: dict | None = None) -> DataFrame:
    """Event rows that belong to a recorded session, with the session key,
    the on-site page path (NULL off site) and any extra columns."""
    params = F.col("event_params")
    keyed = events.withColumns({
        "ga_session_id": bags.lookup(params, "ga_session_id", "int_value"),
        "__url": bags.lookup(params, "page_location", "string_value"),
        **(extra or {}),
    }).where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    parts = with_url_parts(keyed, "__url", host="__host", path="__path")
    return parts.withColumn(
        "site_path", F.when(F.col("__host") == F.lit(rules.host), F.col("__path"))
    ).drop("__url", "__host", "__path")


SESSION_COLUMNS = [*SESSION_KEY, "start_us", "end_us", "first_date", "events", "page_views", "engaged", "landing_path", "purchases"]


def session_figures(events: DataFrame, rules: SiteRules = DEFAULT_RULES, by_source: bool = False) -> DataFrame:
    """One row per recorded session: the columns of `session_table`, `booked`
    (it has a booking click-through) and, if `by_source`, where its earliest row
    came from: `origin` (campaign and medium) and `organic` (true if any row of
    the earliest time is organic).

    Events are first summed per session, day, page and source, which takes
    plain numbers only and so needs no sorting; earliest pages and sources are
    then picked from those fewer rows."""
    engaged = F.exists(
        F.col("event_params"),
        lambda e: (e["key"] == F.lit("session_engaged")) & (e["value"]["string_value"] == F.lit("1")),
    )
    rows = session_rows(events, rules, {"engaged_row": F.coalesce(engaged, F.lit(False))})
    time, name = F.col("event_timestamp"), F.col("event_name")
    source = [F.col("traffic_source.name").alias("campaign"), F.col("traffic_source.medium").alias("medium")] if by_source else []
    parts = rows.groupBy(*SESSION_KEY, "event_date", "site_path", *source).agg(
        F.min(time).alias("ts"),
        F.max(time).alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(name == "page_view").alias("page_views"),
        F.max("engaged_row").alias("engaged"),
        F.count_if(name == "purchase").alias("purchases"),
        F.max(name == "open_booking_site").alias("booked"),
    )
    # False sorts first, so the minimum says whether any earliest row is organic.
    other = F.coalesce(F.col("medium") != "organic", F.lit(True)).alias("other")
    origin = [
        F.min(F.struct("ts", "campaign", "medium")).alias("origin"),
        (~F.min(F.struct("ts", other))["other"]).alias("organic"),
    ] if by_source else []
    return parts.groupBy(*SESSION_KEY).agg(
        F.min("ts").alias("start_us"),
        F.max("last_ts").alias("end_us"),
        F.min(F.struct("ts", "event_date"))["event_date"].alias("first_date"),
        F.sum("events").alias("events"),
        F.sum("page_views").alias("page_views"),
        F.max("engaged").alias("engaged"),
        F.min(F.when(F.col("site_path").isNotNull(), F.struct("ts", "site_path")))["site_path"].alias("landing_path"),
        F.sum("purchases").alias("purchases"),
        F.max("booked").alias("booked"),
        *origin,
    )


def session_table(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """One row per recorded session: time span, size, landing page,
    engagement and purchases."""
    return session_figures(events, rules).select(*SESSION_COLUMNS)


def landing_performance(sessions: DataFrame) -> DataFrame:
    """Monthly sessions, engagement and conversion per landing page."""
    s = sessions.where(F.col("landing_path").isNotNull())
    out = s.groupBy(
        month_start(F.to_date("first_date", "yyyyMMdd")).alias("month_start"), "landing_path"
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("engaged").alias("engaged_sessions"),
        F.count_if(F.col("purchases") > 0).alias("purchase_sessions"),
    )
    return out.withColumns({
        "engagement_rate": F.col("engaged_sessions") / F.col("sessions"),
        "conversion_rate": F.col("purchase_sessions") / F.col("sessions"),
    })


def exit_pages(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Monthly sessions that ended on each site page, and the share of the
    sessions seeing the page that left from it.

    Events are first summed per session, day and page; the window then sees one
    row for each of these, however many events a session has."""
    ts = F.col("event_timestamp")
    parts = session_rows(events, rules).groupBy(*SESSION_KEY, "event_date", "site_path").agg(
        F.min(ts).alias("ts"), F.max(ts).alias("last_ts")
    )
    session = Window.partitionBy(*SESSION_KEY)
    pages = parts.select(
        *SESSION_KEY,
        F.col("site_path").alias("page_path"),
        F.min(F.struct("ts", "event_date")).over(session)["event_date"].alias("first_date"),
        F.max(F.when(F.col("site_path").isNotNull(), F.struct("last_ts", "site_path"))).over(session)["site_path"]
        .alias("exit_path"),
    ).where(F.col("page_path").isNotNull()).distinct()
    out = pages.groupBy(month_start(F.to_date("first_date", "yyyyMMdd")).alias("month_start"), "page_path").agg(
        F.count(F.lit(1)).alias("sessions_with_page"),
        F.count_if(F.col("page_path") == F.col("exit_path")).alias("exits"),
    )
    return out.withColumn("exit_rate", F.col("exits") / F.col("sessions_with_page"))


def campaign_performance(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Weekly sessions, engagement, booking click-throughs and purchases per
    acquisition campaign and medium (of each session's earliest row)."""
    out = session_figures(events, rules, by_source=True).groupBy(
        week_start(F.to_date("first_date", "yyyyMMdd")).alias("week_start"),
        F.col("origin.campaign").alias("campaign"),
        F.col("origin.medium").alias("medium"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("engaged").alias("engaged_sessions"),
        F.count_if("booked").alias("booking_sessions"),
        F.count_if(F.col("purchases") > 0).alias("purchase_sessions"),
    )
    return out.withColumn("conversion_rate", F.col("purchase_sessions") / F.col("sessions"))


def booking_funnel(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Daily ordered funnel of sessions: viewed a stay, then clicked through
    to booking at or after that, then purchased at or after the click."""
    rows = session_rows(events, rules)
    ts, name = F.col("event_timestamp"), F.col("event_name")
    # Sums per day take plain numbers only, so raw events are not sorted.
    per = rows.groupBy(*SESSION_KEY, "event_date").agg(
        F.min(ts).alias("ts"),
        F.min(F.when(name.isin("view_item", "hotel_page_view"), ts)).alias("viewed_at"),
        F.max(F.when(name == "purchase", ts)).alias("last_purchase_at"),
    ).groupBy(*SESSION_KEY).agg(
        F.min(F.struct("ts", "event_date"))["event_date"].alias("first_date"),
        F.min("viewed_at").alias("viewed_at"),
        F.max("last_purchase_at").alias("last_purchase_at"),
    )
    # Only booking rows are joined back to find the earliest click at or
    # after the first view.
    clicks = (
        rows.where(name == "open_booking_site").select(*SESSION_KEY, ts.alias("click_at"))
        .join(per.where(F.col("viewed_at").isNotNull()).select(*SESSION_KEY, "viewed_at"), SESSION_KEY)
        .where(F.col("click_at") >= F.col("viewed_at"))
        .groupBy(*SESSION_KEY).agg(F.min("click_at").alias("clicked_at"))
    )
    j = per.join(clicks, SESSION_KEY, "left")
    return j.groupBy("first_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("viewed_at").isNotNull()).alias("viewed"),
        F.count_if(F.col("clicked_at").isNotNull()).alias("booking_clicked"),
        F.count_if(F.col("last_purchase_at") >= F.col("clicked_at")).alias("purchased"),
    )


def search_to_visit(
    events: DataFrame, search_pages: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Search clicks per day and site page beside the organic-search
    sessions that landed there."""
    landed = (
        session_figures(events, rules, by_source=True)
        .where(F.col("organic") & F.col("landing_path").isNotNull())
        .groupBy(
            local_date(F.col("start_us"), rules.local_offset_us).alias("day"),
            strip_query_and_fragment(F.col("landing_path")).alias("page_path"),
        )
        .agg(F.count(F.lit(1)).alias("organic_landings"))
    )
    clicks = search_pages.select(F.col("data_date").alias("day"), "page_path", F.col("clicks").alias("search_clicks"))
    j = clicks.join(landed, ["day", "page_path"], "full")
    sc = F.coalesce("search_clicks", F.lit(0)).cast("long")
    return j.select(
        "day", "page_path",
        sc.alias("search_clicks"),
        F.coalesce("organic_landings", F.lit(0)).cast("long").alias("organic_landings"),
        (F.coalesce("organic_landings", F.lit(0)) / F.nullif(sc, F.lit(0))).alias("landing_ratio"),
    )


# --------------------------------------------------------------------------
# Ordered work without one task per visitor
# --------------------------------------------------------------------------

def _bucket(ts: Column, bucket_us: int) -> Column:
    return ((ts - F.pmod(ts, F.lit(bucket_us))) / F.lit(bucket_us)).cast("long")


def gap_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions re-derived from event times: a new session starts at a
    visitor's first row and at every row more than the gap (at least a minute)
    after the previous one.

    Rows are summed per visitor and time bucket. A bucket is as long as the
    gap, so no gap lies within one, and a bucket opens a new session when its
    first row is more than the gap after the last row of the bucket before. The
    per-visitor window sees only buckets, whose number is bounded by the time
    span.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    ts, name = F.col("event_timestamp"), F.col("event_name")
    buckets = events.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id", _bucket(ts, gap_us).alias("bucket")).agg(
        F.min(ts).alias("start_us"), F.max(ts).alias("end_us"), F.count(F.lit(1)).alias("events"),
        F.count_if(name == "page_view").alias("page_views"), F.count_if(name == "purchase").alias("purchases"),
    )
    per_visitor = Window.partitionBy("user_pseudo_id").orderBy("bucket")
    prev_end = F.lag("end_us").over(per_visitor)
    new_session = (prev_end.isNull() | ((F.col("start_us") - prev_end) > gap_us)).cast("long")
    numbered = buckets.withColumn("new_session", new_session).withColumn(
        "session_number",
        F.sum("new_session").over(per_visitor.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return numbered.groupBy("user_pseudo_id", "session_number").agg(
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.sum("events").cast("long").alias("events"),
        F.sum("page_views").cast("long").alias("page_views"),
        F.sum("purchases").cast("long").alias("purchases"),
    ).select(
        "user_pseudo_id", F.col("session_number").cast("long").alias("session_number"),
        "start_us", "end_us", "events", "page_views", "purchases",
    )


def page_transitions(events: DataFrame, rules: SiteRules = DEFAULT_RULES, bucket_us: int = BUCKET_US) -> DataFrame:
    """Moves from one site page to the next within recorded sessions, over
    on-site page views ordered by time, ties by path.

    Pairs inside a time bucket come from a window over (session, bucket);
    the pair crossing from one non-empty bucket to the next joins the last
    row of the first with the first row of the second, found from per-bucket
    summaries.
    """
    rows = session_rows(events, rules).where(
        (F.col("event_name") == "page_view") & F.col("site_path").isNotNull()
    ).select(
        *SESSION_KEY, F.col("event_timestamp").alias("ts"), F.col("site_path").alias("path"),
        _bucket(F.col("event_timestamp"), bucket_us).alias("bucket"),
    )
    key = [*SESSION_KEY, "bucket"]
    in_bucket = Window.partitionBy(*key).orderBy("ts", "path")
    inner = rows.select(
        *SESSION_KEY, F.col("path").alias("from_path"), F.lead("path").over(in_bucket).alias("to_path")
    ).where(F.col("to_path").isNotNull())
    ends = rows.groupBy(*key).agg(
        F.min(F.struct("ts", "path"))["path"].alias("first_path"),
        F.max(F.struct("ts", "path"))["path"].alias("last_path"),
    )
    across_w = Window.partitionBy(*SESSION_KEY).orderBy("bucket")
    across = ends.select(
        *SESSION_KEY, F.col("last_path").alias("from_path"),
        F.lead("first_path").over(across_w).alias("to_path"),
    ).where(F.col("to_path").isNotNull())
    pairs = inner.unionByName(across)
    return pairs.groupBy("from_path", "to_path").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(*SESSION_KEY).alias("sessions"),
    )


def revenue_by_landing(events: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Monthly bookings and revenue per landing page, campaign and medium of
    the session that carried each transaction.

    Each transaction id counts once, through its earliest purchase event
    (ties to the larger revenue), as in the daily revenue job; its session is
    that event's (visitor, ga_session_id). Transactions whose event carries
    no session, or whose session never reached a site page, fall in the
    group with a NULL landing page. Every join is on the session key with
    one row per key on the session side.
    """
    from sitelens.functions.dates import month_start as month_of

    params = F.col("event_params")
    purchases = events.where(
        (F.col("event_name") == "purchase") & F.col("ecommerce.transaction_id").isNotNull()
    ).select(
        F.col("ecommerce.transaction_id").alias("tid"),
        F.struct(
            F.col("event_timestamp").alias("ts"),
            (-F.coalesce(F.col("ecommerce.purchase_revenue"), F.lit(0.0))).alias("neg_rev"),
            F.col("event_date").alias("d"),
            F.col("user_pseudo_id").alias("user"),
            bags.lookup(params, "ga_session_id", "int_value").alias("sid"),
        ).alias("e"),
    )
    tx = purchases.groupBy("tid").agg(F.min("e").alias("e")).select(
        F.col("e.user").alias("user_pseudo_id"),
        F.col("e.sid").alias("ga_session_id"),
        F.to_date(F.col("e.d"), "yyyyMMdd").alias("day"),
        (-F.col("e.neg_rev")).alias("revenue"),
    )
    sessions = session_figures(events, rules, by_source=True).select(*SESSION_KEY, "landing_path", "origin")
    j = tx.join(sessions, SESSION_KEY, "left")
    return j.groupBy(
        month_of(F.col("day")).alias("month_start"),
        "landing_path",
        F.col("origin.campaign").alias("campaign"),
        F.col("origin.medium").alias("medium"),
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("revenue").alias("revenue"),
    )
