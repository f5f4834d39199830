"""Streams over exports split into several files, in shard order, stopped
and restarted from their checkpoints: final results equal the batch jobs."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitelens.operators.events import dedupe_events
from sitelens.operators.pages import search_by_page
from sitelens.operators.users import daily_user_metrics
from sitelens.reference_sql import reference_sql
from sitelens.sources import readers, schemas, store
from sitelens.streaming import jobs
from tests.builders import event, events_df, param
from tests.compare import duck_rows, norm, spark_rows
from tests.conftest import data_root

GROUPS = 6


@pytest.fixture(scope="module")
def split_source(spark, tmp_path_factory):
    """sf0.001 exports rewritten as one folder of files per export, each
    file holding a run of consecutive days, written in day order."""
    src = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path_factory.mktemp("split"))
    events = readers.read_events(spark, src)
    days = sorted(r[0] for r in events.select("event_date").distinct().collect())
    size = -(-len(days) // GROUPS)
    groups = [days[i:i + size] for i in range(0, len(days), size)]
    search = readers.read_search(spark, src)
    sdays = sorted(r[0] for r in search.select("data_date").distinct().collect())
    ssize = -(-len(sdays) // GROUPS)
    sgroups = [sdays[i:i + ssize] for i in range(0, len(sdays), ssize)]
    return {"src": src, "out": out, "events": events, "search": search, "groups": groups, "sgroups": sgroups}


def publish(spark, split, upto, folder):
    """Make the first `upto` files of each export visible under `folder`."""
    os.makedirs(f"{folder}/web_events", exist_ok=True)
    os.makedirs(f"{folder}/search_urls", exist_ok=True)
    for i, g in enumerate(split["groups"][:upto]):
        path = f"{folder}/web_events/part-{i:02d}"
        if not os.path.exists(path):
            split["events"].where(F.col("event_date").isin(g)).coalesce(1).write.parquet(path)
    for i, g in enumerate(split["sgroups"][:upto]):
        path = f"{folder}/search_urls/part-{i:02d}"
        if not os.path.exists(path):
            split["search"].where(F.col("data_date").isin(g)).coalesce(1).write.parquet(path)


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_user_metrics_stream_with_restart(spark, split_source, scratch_dir):
    folder = f"{scratch_dir}/src"
    table, cp = f"{scratch_dir}/users", f"{scratch_dir}/cp"
    publish(spark, split_source, 3, folder)
    finish(jobs.user_metrics_stream(spark, folder, table, cp, files_per_batch=1))
    publish(spark, split_source, GROUPS, folder)
    finish(jobs.user_metrics_stream(spark, folder, table, cp, files_per_batch=2))
    got = store.read_table(spark, table, schemas.USER_TABLE)
    want = daily_user_metrics(split_source["events"])
    assert Counter(spark_rows(got)) == Counter(spark_rows(want))


def test_dedup_stream_passes_each_row_once(spark, split_source, scratch_dir):
    folder = f"{scratch_dir}/src"
    out, cp = f"{scratch_dir}/events", f"{scratch_dir}/cp"
    publish(spark, split_source, 4, folder)
    finish(jobs.event_dedup_stream(spark, folder, out, cp, files_per_batch=1))
    publish(spark, split_source, GROUPS, folder)
    finish(jobs.event_dedup_stream(spark, folder, out, cp, files_per_batch=1))
    got = store.read_table(spark, out, schemas.WEB_EVENTS)
    assert Counter(spark_rows(got)) == Counter(spark_rows(dedupe_events(split_source["events"])))


def test_search_stream_with_restart(spark, split_source, scratch_dir):
    folder = f"{scratch_dir}/src"
    table, cp = f"{scratch_dir}/pages", f"{scratch_dir}/cp"
    publish(spark, split_source, 3, folder)
    finish(jobs.search_by_page_stream(spark, folder, table, cp, files_per_batch=1))
    publish(spark, split_source, GROUPS, folder)
    finish(jobs.search_by_page_stream(spark, folder, table, cp, files_per_batch=1))
    got = store.read_table(spark, table, jobs.SEARCH_PAGE_SCHEMA)
    assert Counter(spark_rows(got)) == Counter(spark_rows(search_by_page(split_source["search"])))


def test_abandoned_bookings_with_restarts(spark, split_source, scratch_dir):
    folder, out, cp = f"{scratch_dir}/src", f"{scratch_dir}/abandoned", f"{scratch_dir}/cp"
    for upto in (2, 3, GROUPS):
        publish(spark, split_source, upto, folder)
        finish(jobs.abandoned_bookings_stream(spark, folder, out, cp))
    got = store.read_table(spark, out, jobs.ABANDONED_SCHEMA)
    _, want = duck_rows(split_source["src"], reference_sql("stream_abandoned_bookings"))
    assert want and Counter(spark_rows(got)) == Counter(tuple(norm(v) for v in row) for row in want)


def test_abandoned_bookings_are_decided_once(spark, scratch_dir):
    """Visitors and clicks are made up for the test."""
    def click(day, user, ts, *links):
        return event(day, user, "open_booking_site", ts=ts, params=[param("link_url", string=link) for link in links])

    deliveries = [
        [
            click("20260105", "leaves", 50, "b"), click("20260105", "leaves", 50, None, "a"), click("20260105", "leaves", 40, "0"),
            click("20260105", "buys next day", 60), click("20260105", "bought before", 70),
            event("20260105", "bought before", "purchase", ts=69), click("20260105", None, 10),
        ],
        [event("20260106", "buys next day", "purchase", ts=90), click("20260106", "late", 95)],
        # A purchase of the 6th that comes after the verdicts on the 5th, and before those on the 6th.
        [event("20260106", "leaves", "purchase", ts=99), event("20260106", "late", "purchase", ts=96), event("20260107", "other", ts=200)],
        [click("20260109", "other", 400)],
    ]
    folder, out, cp = f"{scratch_dir}/src", f"{scratch_dir}/abandoned", f"{scratch_dir}/cp"
    seen = []
    for i, rows in enumerate(deliveries):
        events_df(spark, rows).coalesce(1).write.parquet(f"{folder}/web_events/part-{i}")
        finish(jobs.abandoned_bookings_stream(spark, folder, out, cp))
        seen.append(sorted(tuple(r)[0::2] + (r.clicks, r.last_link) for r in store.read_table(spark, out, jobs.ABANDONED_SCHEMA).collect()))
    decided = [("bought before", 70, None, 1, None), ("leaves", 40, "a", 2, "a")]
    assert seen == [[], decided, decided, decided]
