"""Named queries over a source directory.

Each function takes a SparkSession and the directory holding the exports
(`web_events`, `search_urls`, `search_site`, `export_log`) and returns a
DataFrame, using the default site rules and parameters. Jobs that store
tables write them under a fresh folder in the cluster's shared work folder
(`spark.checkpoint.dir`) and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.config import DEFAULT_RULES
from sitelens.functions.dates import local_date
from sitelens.operators import attribution as at
from sitelens.operators import estimates as es
from sitelens.operators import events as ev
from sitelens.operators import identity as ident
from sitelens.operators import models as md
from sitelens.operators import pages as pg
from sitelens.operators import dated_categories, forecast, phrase_value, related, tracking
from sitelens.operators import report as rp
from sitelens.operators import search as sr
from sitelens.operators import sessions as ss
from sitelens.operators import traffic as tr
from sitelens.operators import users as us
from sitelens.operators import visitor_summaries as vs
from sitelens.plans import cli, event_store, quality
from sitelens.plans import tables as tb
from sitelens.plans.published import publish_report
from sitelens.sources import readers, store
from sitelens.sources.schemas import PAGE_KEY, PAGE_TABLE, USER_KEY, USER_TABLE
from sitelens.sources.store import materialize, new_work_dir


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return readers.read_events(spark, source_dir)


def _search(spark: SparkSession, source_dir: str) -> DataFrame:
    return readers.read_search(spark, source_dir)


def _users(spark: SparkSession, source_dir: str) -> DataFrame:
    return us.daily_user_metrics(_events(spark, source_dir), DEFAULT_RULES)


def page_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return pg.daily_page_metrics(_users(spark, source_dir), _search(spark, source_dir), DEFAULT_RULES)


# -- events ---------------------------------------------------------------

def flatten_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One flat row per raw event."""
    return ev.flatten_events(_events(spark, source_dir))


def load_event_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw event of all shards, as stored."""
    return readers.read_events(spark, source_dir)


def load_search_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every URL-level search row of all history, as stored."""
    return readers.read_search(spark, source_dir)


def dedupe_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw event once."""
    return ev.dedupe_events(_events(spark, source_dir))


def dedupe_search_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct URL-level search row once."""
    return _search(spark, source_dir).dropDuplicates()


def event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 event names per day and platform."""
    return ev.event_counts(_events(spark, source_dir), 10)


def url_host_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct URL split into host and path."""
    return ev.url_host_path(_events(spark, source_dir), _search(spark, source_dir))


def param_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of event parameter keys."""
    return ev.param_key_profile(_events(spark, source_dir))


def late_event_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per shard by arrival lag in days."""
    return ev.late_event_audit(_events(spark, source_dir))


# -- visitors -------------------------------------------------------------

def daily_user_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily visitor table over all shards, stored (one folder per day,
    replaced whole) and returned as stored."""
    tables = _fresh_tables(spark, "users")
    store.replace_table(_users(spark, source_dir), tables.users)
    return tables.read_users(spark)


def user_metrics_by_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visitor table on local event dates, repeats removed."""
    return us.user_metrics_by_event_time(_events(spark, source_dir))


def entry_page_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """First page by time beside the most engaged page."""
    return us.entry_page_by_time(_events(spark, source_dir))


def user_first_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    """First touch and activity per visitor."""
    return us.user_first_touch(_events(spark, source_dir))


def new_vs_returning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily new versus returning visitors."""
    return us.new_vs_returning(_users(spark, source_dir))


def site_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-site daily totals."""
    return us.site_daily_totals(_users(spark, source_dir), readers.read_site_search(spark, source_dir))


def retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention by first-touch week."""
    events = _events(spark, source_dir)
    return us.retention_cohorts(events, us.user_first_touch(events))


def top_visitors_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 5 visitors per day by events."""
    return us.top_visitors_daily(_events(spark, source_dir), 5)


# -- pages and report -----------------------------------------------------

def search_by_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search statistics per day and site page."""
    return pg.search_by_page(_search(spark, source_dir))


def daily_page_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily page table under full-build rules, stored (one folder per
    day, replaced whole) and returned as stored."""
    tables = _fresh_tables(spark, "pages")
    store.replace_table(page_table(spark, source_dir), tables.pages)
    return tables.read_pages(spark)


def page_source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, pages by source."""
    users = us.daily_user_metrics(_events(spark, source_dir))
    return pg.page_source_coverage(users, _search(spark, source_dir))


def page_event_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily page figures crediting each event to its own page."""
    return pg.page_event_metrics(_events(spark, source_dir))


def page_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One descriptive row per site page."""
    return pg.page_dimension(_events(spark, source_dir), _search(spark, source_dir))


def category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily category figures over the page table."""
    return rp.category_summary(page_table(spark, source_dir))


def report_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published report, in report order, over the page table computed
    once and stored in the shared work folder (the report scans it several
    times)."""
    return rp.report_view(materialize(page_table(spark, source_dir)), DEFAULT_RULES.top_k)


def period_ctr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly click-through rate per page."""
    return rp.period_ctr(page_table(spark, source_dir))


def period_cvr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly conversion rate per category."""
    return rp.period_cvr(page_table(spark, source_dir))


def monthly_category_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly category figures."""
    return rp.monthly_category_report(page_table(spark, source_dir))


def category_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly category totals with the previous week."""
    return rp.category_trend(page_table(spark, source_dir))


# -- sessions and traffic -------------------------------------------------

def session_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per recorded session."""
    return ss.session_table(_events(spark, source_dir))


def gap_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions re-derived by a 30-minute inactivity rule."""
    return ss.gap_sessions(_events(spark, source_dir), 30)


def landing_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly performance per landing page."""
    return ss.landing_performance(ss.session_table(_events(spark, source_dir)))


def exit_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly exits per site page."""
    return ss.exit_pages(_events(spark, source_dir))


def page_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page-to-page moves within recorded sessions."""
    return ss.page_transitions(_events(spark, source_dir))


def booking_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily view-to-booking-to-purchase funnel."""
    return ss.booking_funnel(_events(spark, source_dir))


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly figures per campaign and medium."""
    return ss.campaign_performance(_events(spark, source_dir))


def search_to_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search clicks beside organic landings per day and page."""
    return ss.search_to_visit(_events(spark, source_dir), pg.search_by_page(_search(spark, source_dir)))


def device_geo_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily figures by device category and country."""
    return tr.device_geo_mix(_events(spark, source_dir))


def traffic_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily figures by acquisition source and medium."""
    return tr.traffic_source_mix(_events(spark, source_dir))


def hourly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events, visitors and page views per local hour."""
    return tr.hourly_traffic(_events(spark, source_dir))


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily bookings and revenue, transactions counted once."""
    return tr.daily_revenue(_events(spark, source_dir))


def site_search_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily internal site-search terms."""
    return tr.site_search_terms(_events(spark, source_dir))


def export_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, whether shards and search exports arrived."""
    return tr.export_readiness(_events(spark, source_dir), readers.read_export_log(spark, source_dir))


def validate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shard, rows breaking each input rule; unusable rows are written to
    a quarantine folder and the counts stored as the quality table."""
    return quality.validate_and_quarantine(spark, source_dir, new_work_dir(spark, "quality"))


def user_stitching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person keys joining visitor keys through shared logins."""
    return ident.user_stitching(_events(spark, source_dir))


# -- search ---------------------------------------------------------------

def top_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 queries per day and URL."""
    return sr.top_queries(_search(spark, source_dir), 10)


def search_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 10 markets per day."""
    return sr.search_by_market(readers.read_site_search(spark, source_dir), 10)


def query_page_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 5 queries per site page and month."""
    return sr.query_page_matrix(_search(spark, source_dir))


def query_cannibalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queries for which several pages compete in a month."""
    return sr.query_cannibalization(_search(spark, source_dir))


def rising_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top 50 queries by four-week growth."""
    return sr.rising_queries(_search(spark, source_dir))


def ctr_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click-through rate by position, search type and device."""
    return sr.ctr_by_position(_search(spark, source_dir))


def ctr_position_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-increasing expected click-through rate by position."""
    return md.ctr_position_model(sr.ctr_by_position(_search(spark, source_dir)))


def device_country_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly property-level figures by device and country."""
    return sr.device_country_mix(readers.read_site_search(spark, source_dir))


def anonymized_query_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, traffic with withheld queries."""
    return sr.anonymized_query_share(_search(spark, source_dir), readers.read_site_search(spark, source_dir))


def striking_distance_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages ranking just below the first results page."""
    return sr.striking_distance_pages(_search(spark, source_dir))


# -- estimates and models -------------------------------------------------

def approx_category_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated monthly distinct visitors per category."""
    return es.approx_category_visitors(_events(spark, source_dir))


def approx_engagement_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate engagement quantiles per category and month."""
    return es.approx_engagement_quantiles(_events(spark, source_dir))


def approx_top_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 queries with the most impressions."""
    return es.approx_top_queries(_search(spark, source_dir), 20)


def purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase propensity per recorded session."""
    return md.purchase_propensity(_events(spark, source_dir))


# -- stored tables --------------------------------------------------------

def _fresh_tables(spark: SparkSession, label: str) -> tb.TableLocations:
    return tb.TableLocations(new_work_dir(spark, label))


def _shard_range(spark: SparkSession, source_dir: str):
    row = _events(spark, source_dir).agg(F.min("event_date"), F.max("event_date")).first()
    return row[0], row[1]


def _latest_common_day(spark: SparkSession, source_dir: str) -> list[dt.date]:
    """Latest day holding both an event shard and search rows, if any."""
    shards = _events(spark, source_dir).select(F.to_date("event_date", "yyyyMMdd").alias("data_date")).distinct()
    searched = _search(spark, source_dir).select("data_date").distinct()
    day = shards.join(searched, "data_date").agg(F.max("data_date")).first()[0]
    return [] if day is None else [day]


def page_metrics_refresh_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh-rule page rows of the latest day with both sources."""
    return tb.pages_of_days(spark, source_dir, _latest_common_day(spark, source_dir))


def full_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild both tables over all shards; returns the stored page table."""
    return tb.full_rebuild(spark, source_dir, _fresh_tables(spark, "rebuild"))


def nightly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the latest day with both sources on tables built from the days
    before it."""
    tables = _fresh_tables(spark, "nightly")
    days = _latest_common_day(spark, source_dir)
    if not days:
        return tb.full_rebuild(spark, source_dir, tables, view_name=None)
    tb.full_rebuild(spark, source_dir, tables, last_day=days[0] - dt.timedelta(days=1),
                    view_name=None, search_before=days[0])
    return tb.nightly_refresh(spark, source_dir, tables, days[0])


def backfill_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh every shard day in order into empty tables."""
    first, last = _shard_range(spark, source_dir)
    tables = _fresh_tables(spark, "backfill")
    if first is None:
        tb.ensure_tables(spark, tables)
        return tables.read_pages(spark)
    return tb.backfill_days(spark, source_dir, tables, first, last)


def refresh_completed_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the days exported in the last seven days of the export log."""
    tables = _fresh_tables(spark, "exports")
    tb.full_rebuild(spark, source_dir, tables, view_name=None)
    return tb.refresh_completed_exports(spark, source_dir, tables)


def audit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate audit over the page table as it is after a refresh of its latest
    seven days."""
    refreshed = tb.pages_of_days(spark, source_dir, tb.latest_shard_days(spark, source_dir, 7))
    return rp.audit_rates(store.merge_rows(page_table(spark, source_dir), materialize(refreshed), PAGE_KEY))


def normalize_rate_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair a page table to fractions whose latest seven days were refreshed."""
    tables = _fresh_tables(spark, "normalize")
    tb.mixed_page_table(spark, source_dir, tables)
    return tb.normalize_stored_rates(spark, tables)


def stale_page_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page rows of the latest seven days that a refresh of these days leaves
    behind, as it does not produce their keys."""
    days = tb.latest_shard_days(spark, source_dir, 7)
    kept = page_table(spark, source_dir).where(F.col("date_ymd").isin(days))
    return kept.join(tb.pages_of_days(spark, source_dir, days).select(*PAGE_KEY), list(PAGE_KEY), "left_anti").select(
        "date_ymd", "page_path", "impressions", "clicks", "ctr_percent", "sessions"
    )


def upsert_user_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the latest shard day, on-time rows only, into the user table."""
    tables = _fresh_tables(spark, "upsert-users")
    store.replace_table(_users(spark, source_dir), tables.users)
    shard = _shard_range(spark, source_dir)[1]
    if shard is not None:
        day = tb.as_date(shard)
        on_time = readers.read_events(spark, source_dir, shard, shard).where(
            local_date(F.col("event_timestamp"), DEFAULT_RULES.local_offset_us) == F.lit(day)
        )
        delta = store.stage(us.daily_user_metrics(on_time), store.staging_path(tables.users, "delta", day))
        store.upsert_days(spark, tables.users, USER_TABLE, delta, USER_KEY,
                          store.staging_path(tables.users, "merged", day), days=[day])
        store.remove_own_folder(spark, f"{tables.users}/_staging/date_ymd={day}")
    return tables.read_users(spark)


def upsert_page_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge refresh-rule rows of the latest day with both sources into the
    full-build page table."""
    tables = _fresh_tables(spark, "upsert-pages")
    store.replace_table(page_table(spark, source_dir), tables.pages)
    for day in _latest_common_day(spark, source_dir):
        delta = store.stage(tb.pages_of_days(spark, source_dir, [day]), store.staging_path(tables.pages, "delta", day))
        store.upsert_days(spark, tables.pages, PAGE_TABLE, delta, PAGE_KEY,
                          store.staging_path(tables.pages, "merged", day), days=[day])
        store.remove_own_folder(spark, f"{tables.pages}/_staging/date_ymd={day}")
    return tables.read_pages(spark)


def lasting_report_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the report over rebuilt tables, refresh the latest day with both
    sources, and return what another session then reads from the view."""
    tables = _fresh_tables(spark, "published")
    stored = tb.full_rebuild(spark, source_dir, tables, view_name=None)
    if stored.isEmpty():
        return rp.report_view(stored, DEFAULT_RULES.top_k, None)
    publish_report(spark, tables, "site_report")
    tb.refresh_days(spark, source_dir, tables, _latest_common_day(spark, source_dir))
    return spark.newSession().table("site_report")


def expire_inactive_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete visitors not seen for 60 days from stored events and visitor rows."""
    tables = _fresh_tables(spark, "expiry")
    events = _events(spark, source_dir)
    event_store.store_events(events, tables)
    store.replace_table(us.daily_user_metrics(events), tables.users)
    return event_store.expire_visitors(spark, tables)


def also_viewed_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each site page the ten pages most strongly seen in the same sessions."""
    return related.also_viewed_pages(_events(spark, source_dir))


def rolling_active_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, weekly and monthly active visitors per category, from stored summaries."""
    tables = _fresh_tables(spark, "visitors")
    tb.store_page_visitors(_events(spark, source_dir), tables)
    return vs.rolling_active_visitors(tables.read_page_visitors(spark))


def tracking_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which the level of a recorded event jumped or collapsed."""
    return tracking.tracking_breaks(_events(spark, source_dir))


def dated_category_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly category figures by the rules of each day beside today's."""
    return dated_categories.dated_category_report(materialize(page_table(spark, source_dir)))


def run_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Command entry point in rebuild mode over all shards."""
    return cli.run(spark, "rebuild", source_dir, new_work_dir(spark, "run"))


def page_ctr_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly clicks per site page beside those the position model expects."""
    search = _search(spark, source_dir)
    return md.page_ctr_gap(search, md.ctr_position_model(sr.ctr_by_position(search)))


def click_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly change in clicks per site page by demand, rank and snippet."""
    search = _search(spark, source_dir)
    return md.click_change_drivers(search, md.ctr_position_model(sr.ctr_by_position(search)))


def search_query_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly figures per search phrase beside the week before."""
    return sr.search_query_trend(_search(spark, source_dir))


def person_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity, bookings and revenue per person."""
    return ident.person_value(_events(spark, source_dir))


def revenue_by_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per landing page and campaign of the carrying session."""
    return ss.revenue_by_landing(_events(spark, source_dir))


def channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly bookings and revenue credited to acquisition channels."""
    return at.channel_attribution(_events(spark, source_dir))


def page_revenue_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly bookings and revenue shared among the pages seen before them."""
    return at.page_revenue_credit(_events(spark, source_dir))


def search_phrase_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly visits, bookings and revenue that search phrases probably brought."""
    return phrase_value.search_phrase_value(_events(spark, source_dir), _search(spark, source_dir))


def traffic_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions per landing category expected in the next two weeks, and a test
    on the last two known ones."""
    return forecast.traffic_forecast(_events(spark, source_dir))
