"""Reports, sessions and search jobs against rows worked out by hand. All rows
are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sitelens.functions.rates import ratio
from sitelens.operators.identity import person_value
from sitelens.operators.models import click_change_drivers
from sitelens.operators.search import search_by_market, search_query_trend, top_queries
from sitelens.operators.sessions import booking_funnel, campaign_performance, exit_pages, search_to_visit, session_table
from sitelens.plans import catalog
from sitelens.sources import readers, schemas
from sitelens.streaming.sources import read_stream
from tests.builders import event, events_df, param, search_df, search_row, write_sources

S = "https://site.example"
JAN, FEB = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def pages(spark):
    # The second row's rate is stored in percent.
    rows = [
        ("2026-01-03", "/a/", "east", 100, 7, 0.07, 1.5, 10, 1),
        ("2026-01-20", "/a/", "east", 60, 1, 1.67, 3.0, 0, 0),
        ("2026-02-02", "/a/", "east", 0, 0, 0.0, None, 4, 1),
        ("2026-01-12", "/b/", "west", 1, 1, 1.0, 2.0, 3, 3),
    ]
    schema = (
        "day string, page_path string, category string, impressions long, clicks long, ctr_percent double, avg_position double,"
        " sessions long, purchase_count long"
    )
    return spark.createDataFrame(rows, schema).withColumn("date_ymd", F.to_date("day"))


def test_ratio_of_large_counts_is_exact(spark):
    draw = random.Random(5)
    pairs = [(draw.randrange(10**12, 4 * 10**14), draw.randrange(10**3, 10**6)) for _ in range(300)]
    got = spark.createDataFrame(pairs, "n long, d long").select("n", "d", ratio(F.col("n"), F.col("d"), 4).alias("r")).collect()
    for r in got:
        assert r.r == (2 * r.n * 10**4 + r.d) // (2 * r.d) / 10**4


def test_keys_left_behind_by_a_refresh(spark, scratch_dir):
    source = write_sources(spark, f"{scratch_dir}/src", [event("20260105", location=f"{S}/b/")], [search_row("2026-01-05", f"{S}/a/#x", 10, 1, 0)])
    assert rows_of(catalog.stale_page_keys(spark, source)) == [(dt.date(2026, 1, 5), "/a/", 10, 1, 0.1, 0)]
    audited = {r.page_path: (r.max_daily, r.percent_days) for r in catalog.audit_rates(spark, source).collect()}
    assert audited == {"/a/": (0.1, 0), "/a/#x": (10.0, 1), "/b/": (0.0, 0)}


def test_empty_exports(spark, scratch_dir):
    source = write_sources(spark, f"{scratch_dir}/src")
    for name in ("page_metrics_refresh_rules", "upsert_user_table", "upsert_page_table", "audit_rates", "stale_page_keys", "click_change_drivers", "person_value"):
        assert getattr(catalog, name)(spark, source).count() == 0, name


def test_refreshed_day_has_both_sources(spark, scratch_dir):
    events = [event(day, location=f"{S}/a/") for day in ("20260105", "20260107")]
    search = [search_row(day, f"{S}/a/", 1, 0, 0) for day in ("2026-01-05", "2026-01-06")]
    source = write_sources(spark, f"{scratch_dir}/src", events, search)
    assert [str(r.date_ymd) for r in catalog.page_metrics_refresh_rules(spark, source).collect()] == ["2026-01-05"]


@pytest.mark.parametrize("layout", ["event_date={}", "{}", "{}.parquet", "events_{}"])
def test_one_day_of_a_folder_export(spark, scratch_dir, layout):
    for day in ("20260105", "20260106"):
        df = events_df(spark, [event(day, location=f"{S}/{day}/")])
        df = df.drop("event_date") if "=" in layout else df
        df.write.parquet(f"{scratch_dir}/src/web_events/{layout.format(day)}")
    source = f"file://{scratch_dir}/src"
    assert readers.read_events(spark, source).count() == 2
    one = readers.read_events(spark, source, "20260106", "20260106")
    assert [r.event_date for r in one.collect()] == ["20260106"]
    assert one.inputFiles() and all("20260106" in name for name in one.inputFiles())
    assert readers.read_events(spark, source, "20260107").count() == 0


def test_other_shard_families_are_never_read(spark, scratch_dir):
    for name in ("events_20260105", "events_intraday_20260105", "events_intraday_20260106"):
        events_df(spark, [event(name[-8:], location=f"{S}/a/")]).write.parquet(f"{scratch_dir}/web_events/{name}")
    assert readers.read_events(spark, scratch_dir).count() == 1
    assert readers.read_events(spark, scratch_dir, "20260105", "20260106").count() == 1
    stream = read_stream(spark, scratch_dir, "web_events").writeStream.format("memory").queryName("shards")
    stream.trigger(availableNow=True).start().awaitTermination()
    assert spark.table("shards").count() == 1


@pytest.fixture(scope="module")
def visits(spark):
    engaged = param("session_engaged", string="1")
    return events_df(spark, [
        # Two first rows at the same time: the smaller path is the landing page.
        event(user="a", session=1, ts=100, location=f"{S}/x/", campaign="spring", medium="organic"),
        event(user="a", session=1, ts=100, location=f"{S}/b/?q=1", campaign="spring", medium="organic", params=[engaged]),
        event(user="a", session=1, ts=150, name="view_item", location=f"{S}/x/", campaign="late", medium="cpc"),
        event(user="a", session=1, ts=200, name="open_booking_site", campaign="late", medium="cpc"),
        event("20260106", user="a", session=1, ts=300, name="purchase", transaction="t1", revenue=50.0, medium="cpc"),
        event("20260106", user="a2", session=4, ts=300, name="purchase", transaction="t1", revenue=80.0, user_id="m", medium="cpc"),
        event(user="b", session=2, ts=100, location="https://other.example/", medium="cpc"),
        event(user="b", session=2, ts=90, name="open_booking_site", medium="cpc", user_id="m"),
        event(user="c", ts=10, location=f"{S}/x/", medium="cpc"),
        event(user=None, session=3, ts=10, name="purchase", revenue=1.0),
    ])


def test_session_table(visits):
    assert rows_of(session_table(visits)) == sorted([
        ("a", 1, 100, 300, "20260105", 5, 2, True, "/b/?q=1", 1),
        ("a2", 4, 300, 300, "20260106", 1, 0, False, None, 1),
        ("b", 2, 90, 100, "20260105", 2, 1, False, None, 0),
    ], key=repr)


def test_session_reports(spark, visits):
    monday = dt.date(2026, 1, 5)
    got = {(r.week_start, r.campaign, r.medium): (r.sessions, r.engaged_sessions, r.booking_sessions, r.purchase_sessions) for r in campaign_performance(visits).collect()}
    assert got == {(monday, "spring", "organic"): (1, 1, 1, 1), (monday, None, "cpc"): (2, 0, 1, 1)}
    funnel = {r.first_date: (r.sessions, r.viewed, r.booking_clicked, r.purchased) for r in booking_funnel(visits).collect()}
    assert funnel == {"20260105": (2, 1, 1, 1), "20260106": (1, 0, 0, 0)}
    exits = {r.page_path: (r.sessions_with_page, r.exits) for r in exit_pages(visits).collect()}
    assert exits == {"/x/": (1, 1), "/b/?q=1": (1, 0)}
    clicks = spark.createDataFrame([(dt.date(1970, 1, 1), "/b/", 4)], "data_date date, page_path string, clicks long")
    assert rows_of(search_to_visit(visits, clicks)) == [(dt.date(1970, 1, 1), "/b/", 4, 1, 0.25)]


def test_search_query_trend(spark):
    rows = [
        search_row("2026-01-05", f"{S}/", 5, 1, 0, query=" Lake Cabin"), search_row("2026-01-11", "https://other.example/", 2, 1, 0, query="lake cabin"),
        search_row("2026-01-12", f"{S}/", 0, 0, 0, query="lake cabin"), search_row("2026-01-26", f"{S}/", 3, 0, 0, query="lake cabin"),
        search_row("2026-01-26", f"{S}/", 9, 9, 0, query=None),
    ]
    got = {r.week_start.day: (r.query, r.impressions, r.clicks, r.prev_impressions, r.prev_clicks) for r in search_query_trend(search_df(spark, rows)).collect()}
    assert got == {5: ("lake cabin", 7, 2, None, None), 12: ("lake cabin", 0, 0, 7, 2), 26: ("lake cabin", 3, 0, None, None)}


def test_click_change_drivers(spark):
    model = spark.createDataFrame([("WEB", 1, 0.5), ("WEB", 2, 0.25)], "search_type string, position long, fitted_ctr double")
    rows = [
        search_row("2026-01-05", f"{S}/a/", 10, 4, 0), search_row("2026-02-05", f"{S}/a/#x", 20, 6, 20),
        search_row("2026-01-05", f"{S}/gone/", 10, 2, 0), search_row("2026-02-05", f"{S}/new/", 4, 1, 0),
    ]
    assert rows_of(click_change_drivers(search_df(spark, rows), model)) == sorted([
        (FEB, "/a/", 4, 8.0, 4.0, 6), (FEB, "/gone/", 2, 0.0, 0.0, 0), (FEB, "/new/", 0, None, None, 1),
    ], key=repr)


def test_top_lists_break_ties(spark):
    rows = [search_row("2026-01-05", f"{S}/a/", 5, 1, 0, query=q) for q in ("b", "a", "c")] + [search_row("2026-01-05", f"{S}/a/", 1, 1, 0, query="c")]
    assert [(r.query, r.rank) for r in top_queries(search_df(spark, rows), 2).orderBy("rank").collect()] == [("c", 1), ("a", 2)]
    markets = [{**{k: v for k, v in row.items() if k not in ("url", "sum_position")}, "country": c, "sum_top_position": 0} for row, c in zip(rows, ("usa", "jpn", "jpn", None))]
    got = search_by_market(spark.createDataFrame(markets, schemas.SEARCH_SITE), 2).orderBy("rank").collect()
    assert [(r.country, r.impressions) for r in got] == [("jpn", 10), ("usa", 5)]
