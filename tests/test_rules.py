"""Rounding, URL, bag and shard rules checked against plain Python."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sitelens.functions.rates import ratio
from sitelens.operators import events as ev
from sitelens.operators.events import flatten_events
from sitelens.operators.users import daily_user_metrics
from tests.builders import event, events_df, param


def half_up(n, d, places):
    q = Decimal(Fraction(n, d).numerator) / Decimal(Fraction(n, d).denominator)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_ratio_is_exact_half_up(spark):
    pairs = [(n, d) for n in range(0, 130, 3) for d in range(1, 130, 2)] + [(57, 800), (1128 * 100, 7675), (72, 528)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", ratio(F.col("n"), F.col("d"), 2).alias("r2"), ratio(F.col("n"), F.col("d"), 4).alias("r4")).collect()
    for r in got:
        assert r.r2 == half_up(r.n, r.d, 2), (r.n, r.d, r.r2)
        assert r.r4 == half_up(r.n, r.d, 4), (r.n, r.d, r.r4)


def test_published_rates(spark):
    df = spark.createDataFrame([(1128, 7675), (72, 528)], "c long, i long")
    got = df.select(ratio(F.col("c") * 100, F.col("i"), 2).alias("pct"), ratio(F.col("c"), F.col("i"), 4).alias("frac")).collect()
    assert (got[0].pct, got[1].pct, got[1].frac) == (14.7, 13.64, 0.1364)


def test_ratio_of_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(1, 0)], "n long, d long")
    assert df.select(ratio(F.col("n"), F.col("d"), 2).alias("r")).first().r is None


@pytest.mark.parametrize("url,host,path", [
    ("https://site.example/a/?x=1#f", "site.example", "/a/?x=1#f"),
    ("http://site.example", "site.example", ""),
    ("https://site.example:443/", "site.example:443", "/"),
    ("https://SITE.example/", "SITE.example", "/"),
    ("https://site.example?x=1", "site.example?x=1", ""),
    ("ftp://site.example/", None, "ftp://site.example/"),
    ("HTTPS://site.example/", None, "HTTPS://site.example/"),
    ("https:///nohost", None, "https:///nohost"),
    ("/relative/path", None, "/relative/path"),
])
def test_url_split(spark, url, host, path):
    flat = flatten_events(events_df(spark, [event(location=url)])).first()
    assert (flat.host_name, flat.page_path) == (host, path)


def test_only_exact_host_counts(spark):
    # Hosts with a port, upper case, www, a query right after the host, or
    # another scheme are not the site; neither is an event without a URL.
    urls = ["https://site.example:443/", "https://SITE.example/", "https://www.site.example/",
            "https://site.example?x=1", "ftp://site.example/", None, "https://site.example/ok/"]
    rows = [event(user=f"v{i}", location=u) for i, u in enumerate(urls)]
    users = daily_user_metrics(events_df(spark, rows)).collect()
    assert [r.user_pseudo_id for r in users] == ["v6"]


def test_missing_or_empty_bag_gives_null(spark):
    rows = [event(user="a"), event(user="b")]
    rows[0]["event_params"] = None
    got = flatten_events(events_df(spark, rows)).select("host_name", "page_path", "engagement_time_msec").collect()
    assert [tuple(r) for r in got] == [(None, None, 0), (None, None, 0)]


def test_repeated_location_fails(spark):
    row = event(location="https://site.example/a/", params=[param("page_location", string="https://site.example/b/")])
    with pytest.raises(Exception, match="page_location"):
        flatten_events(events_df(spark, [row])).collect()


def test_repeated_engagement_fails(spark):
    row = event(name="scroll", location="https://site.example/a/", ms=5, params=[param("engagement_time_msec", integer=7)])
    with pytest.raises(Exception, match="engagement_time_msec"):
        flatten_events(events_df(spark, [row])).collect()


def test_repeated_unrelated_key_is_fine(spark):
    row = event(location="https://site.example/a/", params=[param("debug_mode", integer=1), param("debug_mode", integer=1)])
    assert flatten_events(events_df(spark, [row])).count() == 1


def test_impossible_shard_date_fails(spark):
    with pytest.raises(Exception, match="20250230"):
        flatten_events(events_df(spark, [event(event_date="20250230", ts=0, location="https://site.example/")])).collect()


def test_engagement_only_on_engagement_events(spark):
    rows = [event(name="scroll", location="https://site.example/", ms=9000),
            event(name="user_engagement", location="https://site.example/", ms=None)]
    got = [r.engagement_time_msec for r in flatten_events(events_df(spark, rows)).collect()]
    assert got == [0, None]


def test_two_purchases_in_one_session_give_cvr_two(spark):
    from sitelens.operators.pages import daily_page_metrics
    from tests.builders import search_df

    rows = [event(name="session_start", location="https://site.example/x/"),
            event(name="purchase", location="https://site.example/x/"),
            event(name="purchase", location="https://site.example/x/")]
    pages = daily_page_metrics(daily_user_metrics(events_df(spark, rows)), search_df(spark, []))
    assert pages.first().cvr_percent == 2.0


def test_null_visitor_forms_one_group_per_day(spark):
    from sitelens.operators.pages import daily_page_metrics
    from tests.builders import search_df

    rows = [event(user=None, location="https://site.example/x/"), event(user=None, location="https://site.example/y/"),
            event(user="a", location="https://site.example/x/")]
    users = daily_user_metrics(events_df(spark, rows))
    assert users.where(F.col("user_pseudo_id").isNull()).count() == 1
    x = daily_page_metrics(users, search_df(spark, [])).where(F.col("page_path") == "/x/").first()
    assert x.active_users == 1


def test_only_rows_with_equal_hashes_are_compared(spark, monkeypatch):
    # Made-up events. Hashes skip NULLs, so the two places share one.
    rows = [event(user=u, location="https://site.example/") for u in ("a", "a", "b", "c", "c")]
    rows[3] |= {"user_id": "x", "geo": {"country": "JP", "region": None}}
    rows[4] |= {"user_id": "x", "geo": {"country": None, "region": "JP"}}
    events = events_df(spark, rows)
    single, rest = ev.split_repeats(events)
    assert [r.user_pseudo_id for r in single.collect()] == ["b"] and rest.count() == 4
    assert sorted(r.user_pseudo_id for r in ev.dedupe_events(events).collect()) == ["a", "b", "c", "c"]
    assert [r.repeated for r in ev.validate_events(events).collect()] == [1]
    monkeypatch.setattr(ev, "MOST_REPEATS", 0)
    assert sorted(r.user_pseudo_id for r in ev.dedupe_events(events).collect()) == ["a", "b", "c", "c"]
    assert [r.repeated for r in ev.validate_events(events).collect()] == [1]
