"""Page credit against a plain loop over purchases, phrase values against rows
worked out by hand, and forecasts of series with a known course. All rows are
made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from sitelens.functions.dates import MICROS_PER_DAY
from sitelens.operators.attribution import page_revenue_credit
from sitelens.operators.forecast import traffic_forecast
from sitelens.operators.phrase_value import search_phrase_value
from tests.builders import event, events_df, search_df, search_row

S = "https://site.example"
JAN, FEB = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


def keyed(df):
    rows = df.collect()
    found = {tuple(r)[:2]: tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_page_credit_equals_a_loop_over_purchases(spark):
    rng = random.Random(3)
    rows, views, want = [], defaultdict(list), defaultdict(lambda: [0, 0.0, 0.0])
    hour = MICROS_PER_DAY // 24
    for user in ("u1", "u2", "u3", None):
        for _ in range(60):
            ts, page = rng.randrange(240) * hour, rng.choice(["/a", "/b", "/c", "/d", ""])
            views[user].append((ts, page))
            rows.append(event(user=user, ts=ts, location=S + page + (page and rng.choice(["", "?utm=1", "#top"]))))
        rows.append(event(user=user, ts=0, location="https://other.example/x"))
        for n in range(20):
            ts, day = rng.randrange(260) * hour, rng.choice(["20260105", "20260205"])
            rows.append(event(day, user=user, ts=ts, name="purchase", transaction=f"{user}-{n}", revenue=float(n)))
            pages = {page for at, page in views[user] if user and ts - MICROS_PER_DAY <= at <= ts} or {None}
            for page in pages:
                total = want[JAN if day < "202602" else FEB, page]
                for i, part in enumerate((1, 1 / len(pages), n / len(pages))):
                    total[i] += part
    got = keyed(page_revenue_credit(events_df(spark, rows), days=1))
    assert got == {key: pytest.approx(tuple(values)) for key, values in want.items()}
    assert keyed(page_revenue_credit(events_df(spark, []))) == {}


def test_visits_are_shared_among_the_phrases_of_their_page(spark):
    def visit(session, page, **more):
        return event(user="u1", session=session, location=S + page, **more)

    events = [
        visit(1, "/a?x=1"), visit(1, "/b", name="purchase", transaction="t1", revenue=80.0, ts=1_767_700_000_000_000),
        visit(2, "/a"), visit(3, "/unclicked"), visit(4, "/a", medium="cpc"),
    ]
    search = [
        search_row("2026-01-03", S + "/a", 9, 1, 1, query="Red  Inn"), search_row("2026-01-04", S + "/a#map", 9, 2, 1, query="red inn "),
        search_row("2026-01-04", S + "/a", 9, 1, 1, query=None), search_row("2026-01-04", S + "/c", 9, 5, 1, query="lake"),
        search_row("2026-01-04", S + "/a", 9, 0, 1, query="never clicked"), search_row("2026-01-04", "https://other.example/a", 9, 4, 1),
    ]
    got = keyed(search_phrase_value(events_df(spark, events), search_df(spark, search)))
    assert got == {(JAN, "red inn"): (3, 1.5, 0.75, 60.0), (JAN, None): (1, 1.5, 0.25, 20.0), (JAN, "lake"): (5, 0.0, 0.0, 0.0)}


def sessions_of(days, count, category="east"):
    start, number = dt.date(2026, 1, 1), 0
    for n in range(days):
        day = start + dt.timedelta(days=n)
        for _ in range(count(day)):
            number += 1
            yield event(day.strftime("%Y%m%d"), user="u", session=number, location=f"{S}/category/{category}/")


def test_forecast_of_a_steady_week(spark):
    def weekly(day):
        return 2 + 3 * (day.weekday() >= 5)

    rows = traffic_forecast(events_df(spark, list(sessions_of(70, weekly)))).collect()
    assert len(rows) == 4 * 28 and len({(r.category, r.day) for r in rows}) == 4 * 28
    end = dt.date(2026, 1, 1) + dt.timedelta(days=69)
    for r in rows:
        known = weekly(r.day) if r.category == "east" else 0
        assert r.forecast == pytest.approx(known, abs=0.1) and 0 <= r.low <= r.forecast <= r.high
        assert r.actual == (known if r.day <= end else None)


def test_past_forecasts_do_not_see_later_events(spark):
    before = list(sessions_of(40, lambda day: 2))
    later = list(sessions_of(40, lambda day: 9 if day > dt.date(2026, 1, 26) else 2))
    end = dt.date(2026, 2, 9)

    def tested(rows):
        return {(r.category, r.day): r[2:5] for r in traffic_forecast(events_df(spark, rows)).collect() if r.day <= end}

    assert tested(before) == tested(later)


def test_forecast_from_little_or_nothing(spark):
    assert traffic_forecast(events_df(spark, [])).collect() == []
    rows = traffic_forecast(events_df(spark, list(sessions_of(1, lambda day: 3)))).collect()
    assert len(rows) == 4 * 28
    assert {r.forecast for r in rows if r.category == "east" and r.day > dt.date(2026, 1, 1)} == {3.0}
