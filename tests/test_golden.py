"""A small site worked through by hand: visitor rows, page rows under both
rule sets, category figures and report order. Inputs are made up for the
test; expected values were derived by reading the rules, including the
rounding ties (0.0713, 1.01) that a floating-point round gets wrong."""

import pytest
from pyspark.sql import functions as F

from sitelens.config import SiteRules
from sitelens.operators.pages import daily_page_metrics, page_metrics_refresh_rules
from sitelens.operators.users import daily_user_metrics
from tests.builders import event, events_df, search_df, search_row

RULES = SiteRules()
S = "https://site.example"


@pytest.fixture(scope="module")
def inputs(spark):
    ev = [
        event("20250108", "u1", "first_visit", f"{S}/"),
        event("20250108", "u1", "session_start", f"{S}/"),
        event("20250108", "u1", "user_engagement", f"{S}/category/east/a/", ms=4500),
        event("20250108", "u1", "purchase", f"{S}/category/east/a/"),
        event("20250108", "u1", "purchase"),  # no URL: dropped with its purchase
        event("20250108", "u2", "session_start", "http://site.example/category/east/a/"),
        event("20250108", "u2", "session_start", f"{S}/category/east/b/#top"),
        event("20250108", "u2", "scroll", f"{S}/category/east/a/", ms=9000),
        event("20250108", "u2", "user_engagement", f"{S}/category/east/b/#top", ms=2010),
        event("20250108", "u3", "user_engagement", "https://site.example"),
        event("20250108", "u4", "purchase", "https://www.site.example/"),
        event("20250109", "u1", "page_view", f"{S}/?ref=x"),
    ]
    sr = [
        search_row("2025-01-08", f"{S}/category/east/a/", 500, 70, 1000, "tent"),
        search_row("2025-01-08", f"{S}/category/east/a/#faq", 28, 2, 140, "テント"),
        search_row("2025-01-08", f"{S}/category/east/b/", 800, 57, 804, "tent"),
        search_row("2025-01-08", f"{S}/category/west/", 0, 0, 0, "cabin"),
        search_row("2025-01-08", "https://other.example/", 99, 9, 99, "tent"),
    ]
    return events_df(spark, ev), search_df(spark, sr)


def rows_by(df, *key):
    if len(key) == 1:
        return {r[key[0]]: r for r in df.collect()}
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_visitor_rows(inputs):
    users = rows_by(daily_user_metrics(inputs[0], RULES), "date_ymd", "user_pseudo_id")
    assert len(users) == 4
    u1 = [r for k, r in users.items() if k[1] == "u1" and str(k[0]) == "2025-01-08"][0]
    assert (u1.new_user_flag, u1.session_count, u1.total_engagement_sec, u1.purchase_count) == (1, 1, 4.5, 1)
    assert u1.visited_page_paths == ["/", "/category/east/a/"]
    assert u1.entry_page_path == "/category/east/a/"
    u2 = [r for k, r in users.items() if k[1] == "u2"][0]
    assert (u2.new_user_flag, u2.session_count, u2.total_engagement_sec) == (0, 2, 2.01)
    assert u2.visited_page_paths == ["/category/east/a/", "/category/east/b/#top"]
    assert u2.entry_page_path == "/category/east/b/#top"
    u3 = [r for k, r in users.items() if k[1] == "u3"][0]
    assert u3.total_engagement_sec is None and u3.visited_page_paths == [""] and u3.entry_page_path == ""
    late = [r for k, r in users.items() if str(k[0]) == "2025-01-09"][0]
    assert (late.total_engagement_sec, late.visited_page_paths) == (0.0, ["/?ref=x"])
    assert not any(k[1] == "u4" for k in users)


def test_page_rows_full_build(inputs):
    users = daily_user_metrics(inputs[0], RULES)
    pages = rows_by(daily_page_metrics(users, inputs[1], RULES), "page_path")
    assert len(pages) == 7
    a = pages["/category/east/a/"]
    assert (a.impressions, a.clicks, a.ctr_percent, a.avg_position) == (528, 72, 0.1364, 2.16)
    assert (a.sessions, a.active_users, a.new_users, a.total_engagement_sec) == (3, 2, 1, 6.51)
    assert (a.purchase_count, a.avg_engagement_sec, a.cvr_percent, a.category) == (1, 2.17, 0.3333, "east")
    b = pages["/category/east/b/"]
    assert (b.ctr_percent, b.avg_position, b.sessions) == (0.0713, 1.01, 0)
    top = pages["/category/east/b/#top"]
    assert (top.avg_engagement_sec, top.avg_position, top.impressions) == (1.01, None, 0)
    root = pages["/"]
    assert (root.sessions, root.cvr_percent, root.avg_engagement_sec, root.category) == (1, 1.0, 4.5, "other")
    assert pages[""].active_users == 1 and pages["/category/west/"].category == "west"
    assert all(r.host_name == "site.example" for r in pages.values())


def test_page_rows_refresh_rules(inputs):
    users = daily_user_metrics(inputs[0], RULES).where(F.col("date_ymd") == "2025-01-08")
    pages = rows_by(page_metrics_refresh_rules(users, inputs[1], RULES), "page_path")
    assert len(pages) == 7
    faq = pages["/category/east/a/#faq"]
    assert (faq.impressions, faq.ctr_percent, faq.avg_position) == (28, 7.14, 5.0)
    a = pages["/category/east/a/"]
    assert (a.impressions, a.ctr_percent, a.avg_position, a.cvr_percent) == (500, 14.0, 2.0, 33.33)
    assert pages["/category/east/b/"].ctr_percent == 7.13
    assert pages["/"].cvr_percent == 100.0
