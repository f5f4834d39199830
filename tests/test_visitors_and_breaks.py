"""Visitor summaries, dated categories and tracking breaks. All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sitelens.operators import dated_categories as dc
from sitelens.operators.tracking import tracking_breaks
from sitelens.operators.visitor_summaries import rolling_active_visitors, visitors_in
from sitelens.plans import tables as tb
from sitelens.sources.schemas import PAGE_TABLE
from tests.builders import event, events_df

S = "https://site.example"


def test_summaries_count_a_visitor_once_over_days_and_pages(spark, scratch_dir):
    draw = random.Random(1)
    seen = [(d, f"v{draw.randint(0, 4000)}", draw.choice(["/category/east/a/", "/category/east/b/", "/x/"])) for d in range(1, 10) for _ in range(1500)]
    seen = [(d, v, p) for d, v, p in seen if d != 5]
    rows = [event(f"2026010{d}", user=v, location=S + p) for d, v, p in seen]
    tables = tb.TableLocations(scratch_dir)
    tb.store_page_visitors(events_df(spark, rows[:100] + [event("20260101", user=None, location=f"{S}/")]), tables)
    tb.store_page_visitors(events_df(spark, rows), tables)  # the first day is computed anew
    summaries = tables.read_page_visitors(spark)
    found = {(r.date_ymd.day, r.category): tuple(r)[2:] for r in rolling_active_visitors(summaries).collect()}
    assert len(found) == 9 * 5 and found[5, "all"][0] == 0 == found[9, "west"][2]
    for day in range(1, 10):
        for label, part in (("east", "/category/east/"), ("all", "/")):
            for estimate, span in zip(found[day, label], (1, 7, 28)):
                exact = len({v for d, v, p in seen if day - span < d <= day and p.startswith(part)})
                assert abs(estimate - exact) <= 0.05 * exact
    exact = len({v for d, v, p in seen if d > 3 and p != "/x/"})
    chosen = visitors_in(summaries, (F.col("date_ymd") > "2026-01-03") & (F.col("page_path") != "/x/")).first()[0]
    assert abs(chosen - exact) <= 0.05 * exact
    assert rolling_active_visitors(summaries.limit(0)).count() == 0


def page(day, path, impressions):
    return (dt.date.fromisoformat(day), "h", path, impressions, 1, 0.0, None, 2, 0, 0, 0.0, 3, 0.0, 0.0, "ignored")


def test_categories_of_the_day_and_of_today(spark):
    pages = spark.createDataFrame([
        page("2026-02-14", "/category/west/a/", 1), page("2026-02-15", "/category/west/a/", 10), page("2026-02-14", "/category/eastern/", 100),
        page("2026-02-01", "/article/winter-stays/x/", 1000), page("2026-03-01", "/article/winter-stays/x/", 5), page("2026-03-01", "/Article/", 7),
    ], PAGE_TABLE)
    found = {(str(r.month_start)[:7], r.category): (r.impressions_then, r.impressions_now, r.sessions_then, r.purchases_now) for r in dc.dated_category_report(pages).collect()}
    assert found == {
        ("2026-02", "west"): (1, 0, 2, 0), ("2026-02", "southwest"): (10, 11, 2, 6), ("2026-02", "other"): (100, 0, 2, 0),
        ("2026-02", "east"): (0, 100, 0, 3), ("2026-02", "season"): (1000, 0, 2, 0), ("2026-02", "guide"): (0, 1000, 0, 3),
        ("2026-03", "guide"): (5, 5, 2, 3), ("2026-03", "other"): (7, 7, 2, 3),
    }
    assert dc.dated_category_report(pages.limit(0)).count() == 0


def test_rules_that_contradict_each_other_fail():
    day = dt.date(2026, 1, 5)
    with pytest.raises(ValueError, match="same day"):
        dc.check_rules((dc.CategoryRule("/a/", "x", last=day), dc.CategoryRule("/a/", "y", first=day)))
    with pytest.raises(ValueError, match="before it starts"):
        dc.check_rules((dc.CategoryRule("/a/", "x", day, day - dt.timedelta(days=1)),))
    dc.check_rules((dc.CategoryRule("/a/", "x", last=day), dc.CategoryRule("/a/", "y", first=day + dt.timedelta(days=1))))


def test_lost_events_are_a_break(spark):
    rows = [event(f"202601{d:02d}", name="click", user="u") for d in range(1, 31) for _ in range(10 if d < 16 else 1)]
    found = tracking_breaks(events_df(spark, rows)).where("is_break").collect()
    assert [(str(r.day), r.before, r.after) for r in found] == [("2026-01-16", 70, 7)]
    assert tracking_breaks(events_df(spark, [])).count() == 0
