"""Jobs that order rows in time, built without one task per visitor, checked
against plain Python over small made-up histories; tiny time buckets force
sessions and page sequences across bucket edges."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitelens.operators.models import make_position_fitter
from sitelens.operators.ordering import global_row_number
from sitelens.operators.sessions import gap_sessions, page_transitions
from tests.builders import BASE_US, event, events_df

MIN = 60_000_000


def brute_gap_sessions(rows, gap_us):
    out = {}
    by_user = {}
    for u, ts, name in rows:
        if u is not None:
            by_user.setdefault(u, []).append((ts, name))
    for u, evs in by_user.items():
        evs.sort()
        n, prev = 0, None
        for ts, name in evs:
            if prev is None or ts - prev > gap_us:
                n += 1
                out[(u, n)] = [ts, ts, 0, 0, 0]
            s = out[(u, n)]
            s[1] = ts
            s[2] += 1
            s[3] += name == "page_view"
            s[4] += name == "purchase"
            prev = ts
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_gap_sessions_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for u in ["a", "b", "c", None]:
        t = BASE_US
        for _ in range(rnd.randint(5, 40)):
            t += rnd.choice([0, MIN, 5 * MIN, 29 * MIN, 30 * MIN, 31 * MIN, 3 * 60 * MIN])
            rows.append((u, t, rnd.choice(["page_view", "purchase", "scroll"])))
    rows += rows[:3]  # repeated rows count as they are
    df = events_df(spark, [event(user=u, ts=t, name=n) for u, t, n in rows])
    got = {(r.user_pseudo_id, r.session_number): (r.start_us, r.end_us, r.events, r.page_views, r.purchases)
           for r in gap_sessions(df, 30).collect()}
    assert got == brute_gap_sessions(rows, 30 * MIN)


def test_page_transitions_match_brute_force(spark):
    rnd = random.Random(5)
    rows, expected = [], {}
    for u in ["a", "b"]:
        for sid in [1, 2]:
            seq, t = [], BASE_US
            for _ in range(25):
                t += rnd.choice([0, MIN, 9 * MIN, 40 * MIN])
                path = rnd.choice(["/", "/x/", "/y/"])
                seq.append((t, path))
                rows.append(event(user=u, session=sid, ts=t, name="page_view", location=f"https://site.example{path}"))
            rows.append(event(user=u, session=sid, ts=t, name="scroll", location="https://site.example/z/"))
            seq.sort()
            for (_, a), (_, b) in zip(seq, seq[1:]):
                n, sessions = expected.get((a, b), (0, set()))
                expected[(a, b)] = (n + 1, sessions | {(u, sid)})
    got = {(r.from_path, r.to_path): (r.transitions, r.sessions)
           for r in page_transitions(events_df(spark, rows), bucket_us=11 * MIN).collect()}
    assert got == {k: (n, len(s)) for k, (n, s) in expected.items()}


def test_global_row_number_follows_total_order(spark):
    rnd = random.Random(9)
    data = [(rnd.randint(0, 20), f"k{i:03d}") for i in range(300)]
    df = spark.createDataFrame(data, "v int, k string").repartition(7)
    got = [(r.v, r.k, r.rank) for r in global_row_number(df, [F.desc("v"), F.asc("k")]).collect()]
    want = sorted(data, key=lambda x: (-x[0], x[1]))
    assert sorted(got, key=lambda x: x[2]) == [(v, k, i + 1) for i, (v, k) in enumerate(want)]


def brute_non_increasing(y, w):
    # Minimum over earlier starts of the maximum over later ends of the
    # weighted mean: the closed form of the monotone least-squares fit.
    n = len(y)

    def mean(a, b):
        return sum(y[i] * w[i] for i in range(a, b + 1)) / sum(w[a:b + 1])

    return [min(max(mean(j, k) for k in range(i, n)) for j in range(0, i + 1)) for i in range(n)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 1), st.integers(1, 50)), min_size=1, max_size=9))
def test_position_fit_is_the_least_squares_monotone_fit(pairs):
    y = [p[0] for p in pairs]
    w = [float(p[1]) for p in pairs]
    fit = list(make_position_fitter().non_increasing_fit(y, w))
    want = brute_non_increasing(y, w)
    assert all(abs(a - b) < 1e-9 for a, b in zip(fit, want))
    assert all(a >= b - 1e-12 for a, b in zip(fit, fit[1:]))
