"""Queries without a reference statement: site-search decoding, identity
stitching, estimates within their stated bounds, the propensity model's
held-out accuracy, and the shape of the physical plans."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sitelens.operators import estimates as es
from sitelens.operators.events import flatten_events, on_site
from sitelens.operators.identity import user_stitching
from sitelens.operators.models import purchase_propensity
from sitelens.functions.urls import category
from sitelens.functions.dates import month_start
from sitelens.config import DEFAULT_RULES
from sitelens.plans import catalog
from sitelens.sources import readers
from tests.builders import event, events_df
from tests.conftest import data_root

S = "https://site.example"


def brute_components(links, visitors):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for v, m in links:
        parent[find(("v", v))] = find(("m", m))
    groups = defaultdict(set)
    for v in visitors:
        groups[find(("v", v))].add(v)
    members = defaultdict(set)
    for v, m in links:
        members[find(("v", v))].add(m)
    out = {}
    for root, vs in groups.items():
        for v in vs:
            out[v] = (min(vs), len(vs), len(members[root]))
    return out


@pytest.mark.parametrize("seed", [0, 1])
def test_user_stitching_matches_union_find(spark, seed):
    rnd = random.Random(seed)
    visitors = [f"v{i:02d}" for i in range(40)]
    rows, links = [], set()
    # A long chain v00-m0-v01-m1-... plus random extra links and loners.
    for i in range(12):
        for v in (visitors[i], visitors[i + 1]):
            rows.append(event(user=v, user_id=f"m{i}"))
            links.add((v, f"m{i}"))
    for _ in range(15):
        v, m = rnd.choice(visitors[13:]), f"x{rnd.randint(0, 8)}"
        rows.append(event(user=v, user_id=m))
        links.add((v, m))
    rows += [event(user=v) for v in visitors] + [event(user=None, user_id="m0")]
    got = {r.user_pseudo_id: (r.person_key, r.visitors, r.members) for r in user_stitching(events_df(spark, rows)).collect()}
    assert got == brute_components(links, visitors)
    assert got["v12"][0] == "v00"


@pytest.fixture(scope="module")
def mid_events(spark):
    return readers.read_events(spark, os.path.join(data_root(), "sf0.01"))


def test_distinct_visitor_estimates_within_five_percent(mid_events):
    est = {(r.month_start, r.category): r for r in es.approx_category_visitors(mid_events).collect()}
    flat = on_site(flatten_events(mid_events)).where(F.col("user_pseudo_id").isNotNull())
    exact = flat.groupBy(month_start(F.col("date_ymd")).alias("m"), category(F.col("page_path"), DEFAULT_RULES).alias("c")).agg(
        F.count_distinct("user_pseudo_id").alias("n"), F.count(F.lit(1)).alias("e")).collect()
    assert len(exact) == len(est)
    for r in exact:
        got = est[(r.m, r.c)]
        assert abs(got.visitors_est - r.n) <= 0.05 * r.n and got.events == r.e


def test_engagement_quantiles_within_rank_bound(mid_events):
    out = {(r.month_start, r.category): r for r in es.approx_engagement_quantiles(mid_events).collect()}
    flat = on_site(flatten_events(mid_events)).where(
        (F.col("event_name") == "user_engagement") & F.col("engagement_time_msec").isNotNull())
    values = defaultdict(list)
    for r in flat.select(month_start(F.col("date_ymd")).alias("m"), category(F.col("page_path"), DEFAULT_RULES).alias("c"),
                         "engagement_time_msec").collect():
        values[(r.m, r.c)].append(r.engagement_time_msec)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        got = out[key]
        assert got.n == n
        for q, v in ((0.5, got.p50_ms), (0.9, got.p90_ms), (0.99, got.p99_ms)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (key, q, v)


def test_top_queries_estimate(spark):
    search = readers.read_search(spark, os.path.join(data_root(), "sf0.01"))
    got = es.approx_top_queries(search).collect()
    exact = {r.query: r.t for r in search.where(F.col("query").isNotNull()).groupBy("query").agg(F.sum("impressions").alias("t")).collect()}
    assert len(got) == min(20, len(exact)) and [r.rank for r in got] == list(range(1, len(got) + 1))
    twentieth = sorted(exact.values(), reverse=True)[len(got) - 1]
    names = {r.query for r in got}
    assert all(q in names for q, t in exact.items() if t > 1.02 * twentieth)
    assert all(abs(r.impressions_est - exact[r.query]) <= 0.01 * exact[r.query] for r in got)


def test_propensity_beats_chance_on_held_out_sessions(mid_events):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from sitelens.operators.sessions import session_table

    scored = purchase_propensity(mid_events)
    held = scored.where("held_out").withColumn("label", F.col("purchased").cast("double"))
    assert held.where("purchased").count() > 0 and held.where("NOT purchased").count() > 0
    purchases = session_table(mid_events).where("purchases > 0").count()
    assert scored.where("purchased").count() == purchases
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="label").evaluate(held)
    assert auc > 0.6, auc


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_ctr_gap_uses_fitted_rates(spark):
    from sitelens.operators.models import page_ctr_gap
    from tests.builders import search_df, search_row

    model = spark.createDataFrame(
        [("WEB", 1, 0.5), ("WEB", 3, 0.1), ("IMAGE", 1, 0.2)], "search_type string, position long, fitted_ctr double")
    rows = [
        search_row("2026-01-03", f"{S}/a/", 10, 6, 0),  # position 1: expects 5
        search_row("2026-01-20", f"{S}/a/#x", 20, 1, 45),  # position 3: expects 2
        search_row("2026-01-20", f"{S}/a/", 10, 1, 0, search_type="IMAGE"),  # expects 2
        search_row("2026-01-20", f"{S}/a/", 0, 0, 0),  # no impressions: left out
        search_row("2026-01-20", "https://other.example/a/", 10, 9, 0),  # off site
    ]
    got = page_ctr_gap(search_df(spark, rows), model).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.page_path, r.impressions, r.clicks) == ("/a/", 40, 8)
    assert abs(r.expected_clicks - 9.0) < 1e-9 and abs(r.click_gap + 1.0) < 1e-9
    assert abs(r.click_ratio - 8 / 9) < 1e-9


def test_validation_quarantines_unusable_rows(spark, scratch_dir):
    from sitelens.plans.quality import validate_and_quarantine
    from tests.builders import param, write_sources

    # Made-up rows: an impossible shard date, a repeated page_location, and
    # a row breaking both rules.
    rows = [
        event("20260105", location=f"{S}/a/"),
        event("20260230", ts=0, location=f"{S}/a/"),
        event("20260105", location=f"{S}/a/", params=[param("page_location", string=f"{S}/b/")]),
        event("20260231", ts=0, location=f"{S}/a/", params=[param("page_location", string=f"{S}/b/")]),
    ]
    src = write_sources(spark, f"{scratch_dir}/src", rows)
    counts = {r.event_date: (r.rows, r.bad_date, r.multi_key) for r in
              validate_and_quarantine(spark, src, f"{scratch_dir}/out").collect()}
    assert counts == {"20260105": (2, 0, 1), "20260230": (1, 1, 0), "20260231": (1, 1, 1)}
    quarantined = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    got = sorted((r.event_date, r.rule) for r in quarantined.select("event_date", "rule").collect())
    assert got == [("20260105", "multi_key"), ("20260230", "bad_date"), ("20260231", "bad_date"), ("20260231", "multi_key")]


def test_revenue_by_landing(spark):
    from sitelens.operators.sessions import revenue_by_landing

    # Made-up sessions and purchases; t1 is recorded twice, t3 has no session.
    rows = [
        event(user="a", session=1, ts=100, name="page_view", location=f"{S}/land/", campaign="spring", medium="cpc"),
        event(user="a", session=1, ts=200, name="purchase", location=f"{S}/pay/", transaction="t1", revenue=300.0),
        event(user="a", session=1, ts=200, name="purchase", location=f"{S}/pay/", transaction="t1", revenue=300.0),
        event(user="a", session=1, ts=250, name="purchase", location=f"{S}/pay/", transaction="t2", revenue=None),
        event(user="b", session=7, ts=100, name="page_view", location="https://other.example/", medium="organic"),
        event(user="b", session=7, ts=150, name="purchase", transaction="t4", revenue=50.0),
        event(user="c", ts=300, name="purchase", location=f"{S}/pay/", transaction="t3", revenue=20.0),
    ]
    got = {(r.landing_path, r.campaign, r.medium): (r.transactions, r.revenue)
           for r in revenue_by_landing(events_df(spark, rows)).collect()}
    assert got == {("/land/", "spring", "cpc"): (2, 300.0), (None, None, "organic"): (1, 50.0), (None, None, None): (1, 20.0)}


def test_user_stitching_follows_a_long_chain(spark):
    # Made-up logins: visitor k and k+1 share member k, for 50 links.
    rows = []
    for i in range(50):
        rows.append(event(user=f"w{i:03d}", user_id=f"n{i}"))
        rows.append(event(user=f"w{i + 1:03d}", user_id=f"n{i}"))
    got = {r.person_key for r in user_stitching(events_df(spark, rows)).collect()}
    assert got == {"w000"}


def test_repartitioned_input_gives_the_same_tables(spark):
    from collections import Counter

    from sitelens.operators.pages import daily_page_metrics
    from sitelens.operators.users import daily_user_metrics
    from tests.compare import spark_rows

    src = os.path.join(data_root(), "sf0.001")
    events, search = readers.read_events(spark, src), readers.read_search(spark, src)
    base_users = daily_user_metrics(events)
    shuffled_users = daily_user_metrics(events.repartition(13))
    assert Counter(spark_rows(base_users)) == Counter(spark_rows(shuffled_users))
    base = daily_page_metrics(base_users, search)
    shuffled = daily_page_metrics(shuffled_users, search.repartition(7, "url"))
    assert Counter(spark_rows(base)) == Counter(spark_rows(shuffled))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_table_keys_are_unique(spark, table_set):
    from sitelens.operators.pages import daily_page_metrics
    from sitelens.operators.users import daily_user_metrics

    src = os.path.join(data_root(), table_set)
    if not os.path.isdir(src):
        pytest.skip("table set not present")
    users = daily_user_metrics(readers.read_events(spark, src))
    pages = daily_page_metrics(users, readers.read_search(spark, src))
    assert users.groupBy("date_ymd", "user_pseudo_id").count().where("count > 1").count() == 0
    assert pages.groupBy("date_ymd", "page_path").count().where("count > 1").count() == 0
