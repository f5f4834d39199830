"""Channel credit against rows worked out by hand and a plain loop over every
journey. All rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from sitelens.operators.attribution import channel_attribution
from tests.builders import event, events_df

JAN, FEB = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


def credit(spark, rows):
    got = channel_attribution(events_df(spark, rows)).collect()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in got}
    assert len(found) == len(got)
    return found


def test_credit_of_one_buyer_and_of_unknown_ones(spark):
    def visit(session, ts, source, **more):
        return event(user="u1", session=session, ts=ts, source=source, medium="m", **more)

    rows = [
        visit(1, 100, "ads"), visit(1, 150, "later row"), visit(2, 200, "mail"), visit(3, 200, "tied"), visit(4, 900, "after"),
        visit(3, 300, "tied", name="purchase", transaction="t1", revenue=90.0),
        visit(3, 310, "tied", name="purchase", transaction="t1", revenue=90.0),  # recorded twice
        event("20260203", user="u1", ts=150, name="purchase", transaction="t2", revenue=10.0),
        event(user=None, ts=500, name="purchase", transaction="t3", revenue=5.0),
        event(user="u2", ts=500, name="purchase", transaction="t4"),
    ]
    third = pytest.approx(1 / 3)
    assert credit(spark, rows) == {
        (JAN, "ads", "m"): (1, 0, third, 90.0, 0.0, pytest.approx(30.0)),
        (JAN, "mail", "m"): (0, 1, third, 0.0, 90.0, pytest.approx(30.0)),
        (JAN, "tied", "m"): (0, 0, third, 0.0, 0.0, pytest.approx(30.0)),
        (JAN, None, None): (2, 2, 2.0, 5.0, 5.0, 5.0),
        (FEB, "ads", "m"): (1, 1, 1.0, 10.0, 10.0, 10.0),
    }


def test_credit_equals_a_loop_over_journeys(spark):
    rng = random.Random(5)
    rows, starts, sales = [], defaultdict(list), []
    for user in ("u1", "u2", "u3"):
        for session in range(25):
            ts, source = rng.randrange(60), rng.choice(["a", "b", None])
            starts[user].append((ts, session, source))
            rows.append(event(user=user, session=session, ts=ts, source=source, medium=None))
        for n in range(15):
            ts, day = rng.randrange(60), rng.choice(["20260105", "20260205"])
            sales.append((user, ts, JAN if day < "202602" else FEB, float(n)))
            rows.append(event(day, user=user, ts=ts, name="purchase", transaction=f"{user}-{n}", revenue=float(n)))
    want = defaultdict(lambda: [0.0] * 6)
    for user, ts, month, revenue in sales:
        journey = sorted(s for s in starts[user] if s[0] <= ts)
        last = min((s for s in journey if s[0] == journey[-1][0]), default=None)
        given = [(0, s[2], 1) for s in journey[:1]] + [(1, s[2], 1) for s in [last] if s] + [(2, s[2], 1 / len(journey)) for s in journey]
        for model, source, share in given or [(model, None, 1) for model in range(3)]:
            want[month, source, None][model] += share
            want[month, source, None][model + 3] += share * revenue
    assert credit(spark, rows) == {key: pytest.approx(tuple(values)) for key, values in want.items()}


def test_no_events(spark):
    assert credit(spark, []) == {}
