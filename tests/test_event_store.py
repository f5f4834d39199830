"""Stored events: imports of delivered folders and expiry of visitors. All events are
made up for the tests."""

import os

import pytest

from sitelens.operators.related import also_viewed_pages
from sitelens.operators.users import daily_user_metrics
from sitelens.plans import event_store
from sitelens.plans.tables import TableLocations
from sitelens.sources import store
from tests.builders import event, events_df
from tests.test_tables import files_under

S = "https://site.example"


def deliver(spark, folder, day, users, family="events_"):
    rows = [event(day[-8:], user=u, location=f"{S}/") for u in users]
    events_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{family}{day}")


def stored(spark, tables):
    return sorted((r.event_date, r.user_pseudo_id) for r in tables.read_events(spark).collect())


def summary(spark, tables):
    return {r.event_date: (r.imports, r.first_rows, r.rows) for r in event_store.import_summary(spark, tables).collect()}


def test_only_new_and_redelivered_days_are_imported(spark, scratch_dir):
    folder, tables = f"{scratch_dir}/in", TableLocations(f"{scratch_dir}/out")
    assert event_store.import_deliveries(spark, f"file://{folder}", tables) == []
    deliver(spark, folder, "20260105", ["a", "a"])
    deliver(spark, folder, "20260106", ["b"])
    deliver(spark, folder, "20260107", ["x"], "events_intraday_")
    assert event_store.import_deliveries(spark, f"file://{folder}", tables) == ["20260105", "20260106"]
    before = files_under(f"{tables.events}/event_date=20260105")
    deliver(spark, folder, "20260106", ["b", "c"])
    deliver(spark, folder, "20260107", ["d"])
    assert event_store.import_deliveries(spark, folder, tables) == ["20260106", "20260107"]
    assert event_store.import_deliveries(spark, folder, tables) == []
    assert files_under(f"{tables.events}/event_date=20260105") == before
    assert stored(spark, tables) == [("20260105", "a"), ("20260105", "a"), ("20260106", "b"), ("20260106", "c"), ("20260107", "d")]
    assert summary(spark, tables) == {"20260105": (1, 2, 2), "20260106": (2, 1, 2), "20260107": (1, 0, 1)}
    deliver(spark, folder, "20260106", [])
    event_store.import_deliveries(spark, folder, tables)
    assert [d for d, _ in stored(spark, tables)] == ["20260105", "20260105", "20260107"]


def test_stopped_import_is_repeated(spark, scratch_dir, monkeypatch):
    folder, tables = f"{scratch_dir}/in", TableLocations(f"{scratch_dir}/out")
    deliver(spark, folder, "20260105", ["a"])

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(store, "empty_days", stop)
        event_store.import_deliveries(spark, folder, tables)
    assert event_store.import_deliveries(spark, folder, tables) == ["20260105"]
    assert stored(spark, tables) == [("20260105", "a")] and summary(spark, tables) == {"20260105": (1, 1, 1)}


def test_wrong_days_fail_before_anything_is_stored(spark, scratch_dir):
    deliver(spark, f"{scratch_dir}/in", "20260105", ["a"])
    os.rename(f"{scratch_dir}/in/events_20260105", f"{scratch_dir}/in/events_20260106")
    with pytest.raises(Exception, match="holds a row of 20260105"):
        event_store.import_deliveries(spark, f"{scratch_dir}/in", TableLocations(f"{scratch_dir}/out"))
    os.rename(f"{scratch_dir}/in/events_20260106", f"{scratch_dir}/in/events_20260230")
    with pytest.raises(ValueError):
        event_store.import_deliveries(spark, f"{scratch_dir}/in", TableLocations(f"{scratch_dir}/out"))


@pytest.fixture
def visited(spark, scratch_dir):
    tables = TableLocations(scratch_dir)
    days = [("20260101", "old"), ("20260102", "old"), ("20260102", "back"), ("20260103", None), ("20260104", "edge"), ("20260310", "back"), ("20260305", "new")]
    rows = [event(day, user=user, location=f"{S}/") for day, user in days] + [event("20260103", user="old", location="https://other.example/")]
    event_store.store_events(events_df(spark, rows), tables)
    store.replace_table(daily_user_metrics(events_df(spark, rows)), tables.users)
    return tables


EXPIRED = {
    "20260101": (0, 1, 0, 1), "20260102": (1, 1, 1, 1), "20260103": (1, 1, 1, 0),
    "20260104": (1, 0, 1, 0), "20260305": (1, 0, 1, 0), "20260310": (1, 0, 1, 0),
}


def report(df):
    return {r.event_date: tuple(r)[1:] for r in df.collect()}


def test_inactive_visitors_expire(spark, visited):
    untouched = files_under(f"{visited.events}/event_date=20260104")
    assert report(event_store.expire_visitors(spark, visited, days=65)) == EXPIRED
    assert files_under(f"{visited.events}/event_date=20260104") == untouched
    assert "old" not in {u for _, u in stored(spark, visited)} and len(stored(spark, visited)) == 5
    assert visited.read_users(spark).count() == 5
    again = report(event_store.expire_visitors(spark, visited, "20260310", 65))
    assert {r[1] + r[3] for r in again.values()} == {0}
    assert sum(r[1] for r in report(event_store.expire_visitors(spark, visited, days=64)).values()) == 1  # edge


def test_stopped_expiry_is_completed(spark, visited, monkeypatch):
    real = event_store._delete

    def stop_at_users(spark_, path, *rest):
        if path == visited.users:
            raise RuntimeError("stopped")
        real(spark_, path, *rest)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(event_store, "_delete", stop_at_users)
        event_store.expire_visitors(spark, visited, "20260310", 65)
    assert visited.read_users(spark).count() == 7
    assert report(event_store.expire_visitors(spark, visited, "20260310", 65)) == EXPIRED
    assert visited.read_users(spark).where("user_pseudo_id = 'old'").count() == 0


def test_long_sessions_in_parts_give_the_same_pages(spark):
    rows = [event(user=u, session=1, location=f"{S}/{p}/?q={u}") for u in range(6) for p in range(u * u + 1)]
    df = events_df(spark, [{**r, "user_pseudo_id": str(r["user_pseudo_id"])} for r in rows])
    whole = sorted(map(tuple, also_viewed_pages(df).collect()))
    assert whole == sorted(map(tuple, also_viewed_pages(df, pages_at_once=3).collect()))
    assert ("/0/", "/1/", 5, 5 / 6, 1) in whole


def test_events_are_stored_by_the_tasks_that_read_them(spark, scratch_dir):
    rows = events_df(spark, [event(day, location=f"{S}/") for day in ("20260105", "20260106", "20260105")]).coalesce(1)
    tables, context = TableLocations(f"{scratch_dir}/out"), spark.sparkContext
    context.setJobGroup(scratch_dir, "store events")
    event_store.store_events(rows, tables)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    assert [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(scratch_dir)] == [1]
    assert [day for day, _ in stored(spark, tables)] == ["20260105", "20260105", "20260106"]
