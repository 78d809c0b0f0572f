"""Tables that last between runs: weekly loads resume and repeat, registrations are upserted, deletions reach old versions."""

from __future__ import annotations

import datetime as dt
from hashlib import sha256
from pathlib import Path

import pytest

from readerscope import schemas
from readerscope.operators.sql import load_sql
from readerscope.plans import lasting
from readerscope.sources.lasting import LastingTables
from readerscope.sources.snapshots import shared_dir
from tests.conftest import d, table, ts
from tests.oracle import compare, duckdb_connection


def _event(i, day, **kw):
    return {"event_id": f"e{i}", "user_id": 1, "user_pseudo_id": "p", "event_name": "page_view", "event_date": d("2026-05-01"),
            "event_timestamp": ts("2026-05-01 10:00:00"), "engagement_time_msec": 1, "is_bounce": False,
            "created_at": ts(f"2026-05-{day:02} 09:00:00"), **kw}


def _files(path) -> set[str]:
    return {str(p) for p in Path(path).rglob("*.parquet")}


def test_weeks_resume_after_a_stop_and_repeat_without_change(spark, tmp_path, monkeypatch):
    # Weeks start on Monday, 4, 11 and 18 May. Event 2 is delivered twice; 3 and 6 name nobody's browser or an unknown user.
    events = table(spark, "web_events", [_event(1, 4), _event(2, 10), _event(2, 10), _event(3, 10, user_pseudo_id=None), _event(4, 11),
                                         _event(5, 18), _event(6, 18, user_id=9)])
    users = table(spark, "users", [{"user_id": 1}]).select("user_id")
    load = lasting._load_source

    def stops(tables, export, users, name, week):
        result = load(tables, export, users, name, week)
        if week == dt.date(2026, 5, 11):
            raise RuntimeError("stopped after writing")
        return result

    monkeypatch.setattr(lasting, "_load_source", stops)
    with pytest.raises(RuntimeError):
        lasting.catch_up(LastingTables(spark, str(tmp_path)), {"web_events": events}, users)
    monkeypatch.setattr(lasting, "_load_source", load)
    tables = LastingTables(spark, str(tmp_path))
    assert list(tables.steps) == ["week 2026-05-04"] and tables.read("web_events").count() == 2
    found = sorted(tuple(r) for r in lasting.catch_up(tables, {"web_events": events}, users).collect())
    assert found == [("web_events", d("2026-05-04"), 4, 1, 1, 2, 1, 2), ("web_events", d("2026-05-11"), 1, 0, 0, 1, 1, 3),
                     ("web_events", d("2026-05-18"), 2, 0, 1, 1, 1, 4)]
    again = LastingTables(spark, str(tmp_path))
    for week in ("2026-05-04", "2026-05-18"):
        assert not lasting.load_week(again, {"web_events": events}, users, d(week))
    assert again.folders("web_events") == tables.folders("web_events")
    assert {r.event_id: r.reasons for r in again.read("quarantine/web_events").collect()} == {
        "e3": ["not_null:user_pseudo_id"], "e6": ["foreign_key:user_id"]}


def test_catch_up_matches_sql(spark, data_root, tmp_path):
    """Over the last weeks of the given tables."""
    con = duckdb_connection(f"{data_root}/sf0.01")
    for name in schemas.TABLES:
        recent = "WHERE created_at >= '2026-05-06'" if name in lasting.WEEKLY_SOURCES else ""
        con.execute(f"COPY (SELECT * FROM {name} {recent}) TO '{tmp_path}/{name}.parquet'")
    assert not compare(lasting.catch_up_weeks(spark, str(tmp_path)), duckdb_connection(str(tmp_path)), load_sql("catch_up_weeks"))


def test_registrations(spark, tmp_path):
    # Made-up people and addresses.
    day = "2026-05-01 00:00:00"
    tables = LastingTables(spark, str(tmp_path))
    stored = table(spark, "users", [{"user_id": i, "email": f"{i}@example.com", "is_registered": False, "first_name": "old"} for i in (1, 2, 3)])
    tables.finish("start", {"users": [tables.write("users", stored)[0]]})
    columns = ["user_id", "email", "first_name", "account_age_days", "registration_date"]
    export = spark.createDataFrame([
        ("1", "1@example.com", "new", None, day), (None, "fresh@example.com", None, "7", day),
        ("4", "2@example.com", None, "7", day), ("5", "twice@example.com", None, "7", day), ("6", "twice@example.com", "x" * 101, "7", day),
        ("7", None, None, "12,5", None)], ", ".join(f"{c} string" for c in columns))
    after = {r.user_id: r for r in lasting.load_registrations(tables, export).collect()}
    made = int(sha256(b"fresh@example.com").hexdigest()[:15], 16)
    assert set(after) == {1, 2, 3, made}
    assert (after[1].first_name, after[1].is_registered, after[1].account_age_days) == ("new", True, 0)
    assert (after[2].first_name, after[2].is_registered) == ("old", False)
    assert {r.user_id: r.reasons for r in tables.read("quarantine/users").collect()} == {
        4: ["unique:email"], 5: ["unique:email"], 6: ["length:first_name", "unique:email"],
        7: ["malformed:account_age_days", "not_null:email", "not_null:registration_date"]}
    before = _files(tmp_path)
    lasting.load_registrations(LastingTables(spark, str(tmp_path)), export)
    assert _files(tmp_path) == before


def test_erasure_reaches_every_version(spark, tmp_path):
    tables = LastingTables(spark, str(tmp_path))
    clicks = table(spark, "affiliate_clicks", [{"click_id": i, "user_id": i % 3} for i in range(9)])
    events = table(spark, "web_events", [{"event_id": str(i), "user_id": i % 3 or None, "page_path": "/a"} for i in range(9)])
    added = {}
    for name, rows in (("affiliate_clicks/2026-05-01", clicks.filter("click_id < 2")), ("affiliate_clicks/2026-06-01", clicks),
                       ("web_events/2026-06-01", events)):
        added[name] = [tables.write(name, rows)[0]]
    tables.finish("history", added)
    request = spark.createDataFrame([(2,), (2,), (None,), (77,)], "user_id long")
    found = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in lasting.erase_from_history(tables, request).collect())
    assert found == [("affiliate_clicks", 2, 0, 0, 2), ("affiliate_clicks", 9, 3, 0, 6), ("web_events", 9, 0, 3, 9)]
    assert tables.folders("affiliate_clicks/2026-05-01") == added["affiliate_clicks/2026-05-01"]  # held nobody asked for
    # No file that is left, whether a table uses it or not, holds the user.
    assert spark.read.option("recursiveFileLookup", True).parquet(*[str(tmp_path / n) for n in added]).filter("user_id = 2").count() == 0
    assert sorted(r.event_id for r in tables.read("web_events/2026-06-01").collect()) == [str(i) for i in range(9)]
    files = _files(tmp_path)
    again = lasting.erase_from_history(LastingTables(spark, str(tmp_path)), request)
    assert again.selectExpr("sum(rows_removed + rows_nulled)").first()[0] == 0 and _files(tmp_path) == files


def test_files_of_other_runs_are_not_deleted(spark, tmp_path):
    tables = LastingTables(spark, str(tmp_path))
    folder, _ = tables.write("users/2026-06-01", table(spark, "users", [{"user_id": 1}, {"user_id": 2}]))
    tables.finish("history", {"users/2026-06-01": [folder]})
    later = LastingTables(spark, str(tmp_path))
    lasting.erase_from_history(later, spark.createDataFrame([(1,)], "user_id long"))
    assert later.read("users/2026-06-01").count() == 1 and later.discard([folder]) == [folder] and Path(folder).exists()


def test_a_week_is_read_without_the_other_weeks(spark, tmp_path, monkeypatch):
    events = table(spark, "web_events", [_event(1, 4), _event(2, 11), _event(3, 18), _event(4, 18, created_at=None)])
    users = table(spark, "users", [{"user_id": 1}]).select("user_id")
    load, read = lasting._load_source, {}

    def laid_out():
        return set(Path(shared_dir(spark).removeprefix("file:"), "readerscope").glob("exports_by_week*"))

    earlier = laid_out()

    def watched(tables, export, known, name, week):
        read[week] = export.count()
        return load(tables, export, known, name, week)

    monkeypatch.setattr(lasting, "_load_source", watched)
    lasting.catch_up(LastingTables(spark, str(tmp_path)), {"web_events": events}, users)
    assert read == {None: 1, d("2026-05-04"): 1, d("2026-05-11"): 1, d("2026-05-18"): 1}
    # What was laid out for the call is gone.
    assert laid_out() == earlier
