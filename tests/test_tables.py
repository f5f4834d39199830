"""Stored tables: replace, upsert, one-day refresh, backfill and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sitelens.operators.pages import page_metrics_refresh_rules
from sitelens.operators.users import daily_user_metrics
from sitelens.plans import catalog, cli
from sitelens.plans import tables as tb
from sitelens.sources import readers, store
from sitelens.sources.schemas import PAGE_TABLE, USER_KEY, USER_TABLE
from tests.builders import event, search_row, write_sources

S = "https://site.example"


def user_row(day, user, sessions):
    return (dt.date.fromisoformat(day), user, 0, 1, sessions, 1.0, 0, ["/"], "/")


def files_under(path):
    out = {}
    for root, _, names in os.walk(path):
        if "/_" in root.replace(path, ""):
            continue
        for n in names:
            full = os.path.join(root, n)
            out[full] = os.stat(full).st_mtime_ns
    return out


def test_upsert_replaces_inserts_and_keeps(spark, scratch_dir):
    table = f"{scratch_dir}/users"
    target = spark.createDataFrame(
        [user_row("2026-01-01", "a", 1), user_row("2026-01-01", "b", 1), user_row("2026-01-02", "z", 9),
         user_row("2026-01-01", None, 4)], USER_TABLE)
    store.replace_table(target, table)
    other_day = files_under(f"{table}/date_ymd=2026-01-02")
    delta = spark.createDataFrame(
        [user_row("2026-01-01", "b", 2), user_row("2026-01-01", "c", 3), user_row("2026-01-01", None, 5)], USER_TABLE)
    staged = store.stage(delta, f"{scratch_dir}/delta")
    written = store.upsert_days(spark, table, USER_TABLE, staged, USER_KEY, f"{scratch_dir}/merged1")
    got = {(str(r.date_ymd), r.user_pseudo_id): r.session_count for r in store.read_table(spark, table, USER_TABLE).collect()}
    assert got == {("2026-01-01", "a"): 1, ("2026-01-01", "b"): 2, ("2026-01-01", "c"): 3,
                   ("2026-01-01", None): 5, ("2026-01-02", "z"): 9}
    assert [str(d) for d in written] == ["2026-01-01"]
    assert files_under(f"{table}/date_ymd=2026-01-02") == other_day
    # The same delta again, or an empty one, changes nothing.
    store.upsert_days(spark, table, USER_TABLE, staged, USER_KEY, f"{scratch_dir}/merged2")
    empty = store.stage(spark.createDataFrame([], USER_TABLE), f"{scratch_dir}/empty")
    assert store.upsert_days(spark, table, USER_TABLE, empty, USER_KEY, f"{scratch_dir}/merged3") == []
    again = {(str(r.date_ymd), r.user_pseudo_id): r.session_count for r in store.read_table(spark, table, USER_TABLE).collect()}
    assert again == got


def test_upsert_rejects_duplicate_delta_keys(spark, scratch_dir):
    table = f"{scratch_dir}/users"
    store.replace_table(spark.createDataFrame([user_row("2026-01-01", "a", 1)], USER_TABLE), table)
    delta = spark.createDataFrame([user_row("2026-01-01", "b", 1), user_row("2026-01-01", "b", 2)], USER_TABLE)
    with pytest.raises(ValueError, match="more than once"):
        store.upsert_days(spark, table, USER_TABLE, delta, USER_KEY, f"{scratch_dir}/merged")
    assert store.read_table(spark, table, USER_TABLE).count() == 1


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("site") / "src")
    ev, sr = [], []
    for d in range(1, 6):
        day = f"202601{d:02d}"
        for u in range(4):
            ev.append(event(day, f"u{u}", "session_start", f"{S}/category/east/p{u}/", session=u))
            ev.append(event(day, f"u{u}", "user_engagement", f"{S}/category/west/q{(u + d) % 3}/", ms=1000 * u + d))
        ev.append(event(day, "u0", "purchase", f"{S}/"))
        sr.append(search_row(f"2026-01-{d:02d}", f"{S}/category/east/p1/", 40 + d, d, 200))
        sr.append(search_row(f"2026-01-{d:02d}", f"{S}/category/east/p1/#faq", 7, 1, 21))
        sr.append(search_row(f"2026-01-{d:02d}", f"{S}/only-search/", 9, 0, 50))
        sr.append(search_row(f"2026-01-{d:02d}", f"{S}/fragment-only/#faq", 5, 1, 10))
    return write_sources(spark, folder, ev, sr)


def refresh_rows_of_day(spark, source, day):
    shard = day.strftime("%Y%m%d")
    users = daily_user_metrics(readers.read_events(spark, source, shard, shard))
    return page_metrics_refresh_rules(users, readers.read_search(spark, source, day, day))


def table_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_day_touches_only_that_day_and_reruns_cleanly(spark, site, scratch_dir):
    tables = tb.TableLocations(scratch_dir)
    tb.full_rebuild(spark, site, tables, view_name=None)
    before = {str(r.date_ymd): r for r in tables.read_pages(spark).where(F.col("date_ymd") != "2026-01-03").collect()}
    untouched = files_under(f"{tables.pages}/date_ymd=2026-01-01")
    tb.refresh_day(spark, site, tables, "2026-01-03")
    first = table_rows(tables.read_pages(spark))
    tb.refresh_day(spark, site, tables, "2026-01-03")
    assert table_rows(tables.read_pages(spark)) == first
    assert files_under(f"{tables.pages}/date_ymd=2026-01-01") == untouched
    day3 = tables.read_pages(spark).where(F.col("date_ymd") == "2026-01-03")
    refreshed = table_rows(refresh_rows_of_day(spark, site, dt.date(2026, 1, 3)))
    stale = day3.join(refresh_rows_of_day(spark, site, dt.date(2026, 1, 3)).select("date_ymd", "page_path"),
                      ["date_ymd", "page_path"], "left_anti")
    # A page known only by a fragment URL survives from the full build under
    # its fragment-free path: a stale key the refresh does not produce.
    assert [r.page_path for r in stale.collect()] == ["/fragment-only/"]
    assert set(refreshed) <= set(table_rows(day3))
    after = {str(r.date_ymd): r for r in tables.read_pages(spark).where(F.col("date_ymd") != "2026-01-03").collect()}
    assert after == before
    assert not os.path.exists(f"{tables.pages}/_staging/date_ymd=2026-01-03")


def test_restart_after_stop_resumes_from_staged_steps(spark, site, scratch_dir):
    # A run stopped after staging its merged visitor rows: the staged copy is
    # applied on restart, and the tables end as after an uninterrupted run.
    clean = tb.TableLocations(f"{scratch_dir}/clean")
    tb.full_rebuild(spark, site, clean, view_name=None)
    tb.refresh_day(spark, site, clean, "2026-01-02")

    stopped = tb.TableLocations(f"{scratch_dir}/stopped")
    tb.full_rebuild(spark, site, stopped, view_name=None)
    d = dt.date(2026, 1, 2)
    delta = store.stage(daily_user_metrics(readers.read_events(spark, site, "20260102", "20260102")),
                        store.staging_path(stopped.users, "delta", d))
    target = stopped.read_users(spark).where(F.col("date_ymd") == d)
    store.stage(store.merge_rows(target, delta, USER_KEY), store.staging_path(stopped.users, "merged", d))
    tb.refresh_day(spark, site, stopped, d)
    assert table_rows(stopped.read_users(spark)) == table_rows(clean.read_users(spark))
    assert table_rows(stopped.read_pages(spark)) == table_rows(clean.read_pages(spark))


def test_backfill_equals_daily_refresh_rows_and_resumes(spark, site, scratch_dir, monkeypatch):
    tables = tb.TableLocations(scratch_dir)
    days = [dt.date(2026, 1, d) for d in range(1, 6)]
    expected = []
    for d in days:
        expected += table_rows(refresh_rows_of_day(spark, site, d))
    real = tb.refresh_days
    seen = []

    def stop_at_third_day(spark_, source, tables_, batch, rules=tb.DEFAULT_RULES):
        if dt.date(2026, 1, 3) in batch:
            raise RuntimeError("stopped")
        seen.append(list(batch))
        return real(spark_, source, tables_, batch, rules)

    monkeypatch.setattr(tb, "refresh_days", stop_at_third_day)
    with pytest.raises(RuntimeError, match="stopped"):
        tb.backfill_days(spark, site, tables, days[0], days[-1], days_per_pass=1)
    monkeypatch.setattr(tb, "refresh_days", lambda *a, **k: (seen.append(list(a[3])), real(*a, **k))[1])
    tb.backfill_days(spark, site, tables, days[0], days[-1], days_per_pass=2)
    assert seen == [[days[0]], [days[1]], [days[2], days[3]], [days[4]]]
    assert table_rows(tables.read_pages(spark)) == sorted(expected)
    users = daily_user_metrics(readers.read_events(spark, site))
    assert table_rows(tables.read_users(spark)) == table_rows(users)


def test_rebuild_outside_range_gives_no_visitors(spark, site, scratch_dir):
    tables = tb.TableLocations(scratch_dir)
    tb.full_rebuild(spark, site, tables, "20300101", "20300131", view_name=None)
    assert tables.read_users(spark).count() == 0


def test_run_entry_validates_before_writing(spark, site, scratch_dir):
    root = f"{scratch_dir}/never"
    with pytest.raises(ValueError, match="unknown mode"):
        cli.run(spark, "rebiuld", site, root)
    with pytest.raises(ValueError, match="not a day"):
        cli.run(spark, "refresh", site, root, day="2026-02-30")
    assert not os.path.exists(root)
    summary = {r.table_name: (r.days_written, r.rows_written) for r in cli.run(spark, "refresh", site, root, day="20260104").collect()}
    assert summary["daily_user_metrics"] == (1, 4)
    assert summary["daily_page_metrics"][0] == 1


def test_export_window_excludes_start_and_includes_end(spark):
    from sitelens.sources.schemas import EXPORT_LOG

    t1 = dt.datetime(2026, 3, 10, 12, 0, 0)
    url, site = "SEARCHDATA_URL_IMPRESSION", "SEARCHDATA_SITE_IMPRESSION"
    rows = [
        ("SEARCHDATA", url, dt.date(2026, 3, 8), 0, t1),                              # at the end: in
        ("SEARCHDATA", url, dt.date(2026, 3, 1), 0, t1 - dt.timedelta(days=7)),      # at the start: out
        ("SEARCHDATA", url, dt.date(2026, 3, 2), 1, t1 - dt.timedelta(days=3)),      # re-export: in
        ("SEARCHDATA", site, dt.date(2026, 3, 5), 0, t1 - dt.timedelta(days=1)),     # other namespace
    ]
    log = spark.createDataFrame(rows, EXPORT_LOG)
    assert tb.completed_export_days(log) == [dt.date(2026, 3, 2), dt.date(2026, 3, 8)]
    assert tb.completed_export_days(log, after=t1 - dt.timedelta(days=8), until=t1 - dt.timedelta(days=2)) == [
        dt.date(2026, 3, 1), dt.date(2026, 3, 2)]


def more_clicks(spark, site, folder, clicks):
    """The same exports with the clicks of every search row replaced."""
    search = readers.read_search(spark, site).withColumn("clicks", F.lit(clicks).cast("long"))
    readers.read_events(spark, site).write.parquet(f"{folder}/web_events.parquet")
    search.write.parquet(f"{folder}/search_urls.parquet")
    return folder


def test_refresh_after_a_stopped_one_uses_current_data(spark, site, scratch_dir, monkeypatch):
    tables = tb.TableLocations(f"{scratch_dir}/tables")
    tb.full_rebuild(spark, site, tables, view_name=None)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(store, "upsert_days", stop)
        tb.refresh_day(spark, site, tables, "2026-01-02")
    tb.refresh_day(spark, more_clicks(spark, site, f"{scratch_dir}/new", 5), tables, "2026-01-02")
    page = tables.read_pages(spark).where("date_ymd = '2026-01-02' AND page_path = '/only-search/'").first()
    assert page.clicks == 5


def test_backfill_repeats_a_finished_range(spark, site, scratch_dir):
    tables = tb.TableLocations(f"{scratch_dir}/tables")
    tb.backfill_days(spark, site, tables, "2026-01-01", "2026-01-02")
    changed = more_clicks(spark, site, f"{scratch_dir}/new", 6)
    pages = tb.backfill_days(spark, changed, tables, "2026-01-01", "2026-01-02")
    assert {r.clicks for r in pages.where("page_path = '/only-search/'").collect()} == {6}


def test_stopped_refresh_never_undoes_a_later_repair(spark, site, scratch_dir, monkeypatch):
    tables = tb.TableLocations(scratch_dir)
    tb.full_rebuild(spark, site, tables, view_name=None)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(store, "remove_own_folder", stop)
        tb.refresh_day(spark, site, tables, "2026-01-02")  # leaves its stages behind
    repaired = table_rows(tb.normalize_stored_rates(spark, tables))
    assert max(r.ctr_percent for r in tables.read_pages(spark).collect()) <= 1
    tb.refresh_day(spark, site, tables, "2026-01-04")
    other_days = [r for r in repaired if str(r[0]) != "2026-01-04"]
    assert [r for r in table_rows(tables.read_pages(spark)) if str(r[0]) != "2026-01-04"] == other_days


def test_stopped_repair_is_completed(spark, site, scratch_dir, monkeypatch):
    tables = tb.TableLocations(scratch_dir)
    tb.full_rebuild(spark, site, tables, view_name=None)
    tb.refresh_day(spark, site, tables, "2026-01-02")
    write = store.apply_merged

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(store, "apply_merged", stop)
        tb.normalize_stored_rates(spark, tables)
    assert store.apply_merged is write
    store.finish_merges(spark, tables.pages, PAGE_TABLE)
    assert max(r.ctr_percent for r in tables.read_pages(spark).collect()) <= 1


def test_registered_refresh_covers_the_latest_day_with_both_sources(spark, sf_small):
    day = catalog._latest_common_day(spark, sf_small)[0]
    stored = catalog.nightly_refresh(spark, sf_small)
    assert table_rows(stored.where(F.col("date_ymd") == day)) == table_rows(catalog.page_metrics_refresh_rules(spark, sf_small))
    assert stored.agg(F.max("date_ymd")).first()[0] == day
