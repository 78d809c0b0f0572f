"""Streaming flows give the batch result, and a restart or a replay adds nothing."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from readerscope import schemas
from readerscope.operators import loads
from readerscope.operators.identity import BRIDGE_COLUMNS
from readerscope.plans.loading import ingest_export
from readerscope.sources.lasting import BucketedTable, LastingTables
from readerscope.streaming import flows
from tests.conftest import d, table, ts


def _ev(i, user, created, **kw):
    # Made-up web events for the test.
    row = {"event_id": f"e{i}", "user_id": user, "user_pseudo_id": f"p{i % 3}", "event_name": "page_view",
           "event_date": d("2026-05-01"), "event_timestamp": ts("2026-05-01 10:00:00"), "session_id": "s",
           "device_category": "desktop", "page_category": "opinion", "engagement_time_msec": 5,
           "is_bounce": False, "created_at": ts(created)}
    row.update(kw)
    return row


def _files(folder) -> set[str]:
    return {str(p) for p in folder.rglob("*.parquet")}


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"day={i}")
        table(spark, "web_events", rows).coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + i
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))


def test_stream_equals_batch_and_survives_restart(spark, tmp_path):
    users = table(spark, "users", [{"user_id": u, "email": f"{u}@example.com"} for u in (1, 2)])
    day1 = [_ev(1, 1, "2026-05-01 12:00:00"), _ev(2, None, "2026-05-01 13:00:00"),
            _ev(3, 1, "2026-05-20 00:00:00")]                       # more than 7 days late
    day2 = [_ev(2, None, "2026-05-01 13:00:00"),                   # redelivered in a later file
            _ev(4, 2, "2026-05-02 09:00:00", event_date=d("2026-05-02"), event_timestamp=ts("2026-05-02 08:00:00")),
            _ev(5, 7, "2026-05-02 09:00:00")]                      # unknown user
    landing = str(tmp_path / "landing")
    _land(spark, landing, [day1, day2])
    out = str(tmp_path / "out")
    first = flows.stream_web_events(spark, landing, users, out, files_per_trigger=1)
    assert sorted(r.event_id for r in first.collect()) == ["e1", "e2", "e4"]
    assert [r.event_id for r in spark.read.parquet(f"{out}/backfill").collect()] == ["e3"]
    restarted = flows.stream_web_events(spark, landing, users, out, files_per_trigger=1)
    assert restarted.count() == 3

    batch_target = str(tmp_path / "batch")
    on_time = table(spark, "web_events", [r for r in day1 + day2 if r["event_id"] != "e3"])
    ingest_export(spark, on_time, users, "web_events", batch_target, str(tmp_path / "q"), "event_date")
    batch = spark.read.schema(schemas.SCHEMAS["web_events"]).parquet(batch_target).select(*first.columns)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, first.collect()))


def test_subscription_state_ignores_arrival_order(spark, tmp_path):
    def change(cid, status, updated):
        return {"change_id": cid, "subscription_id": 1, "user_id": 1, "plan_id": "home_delivery", "status": status,
                "amount": 19.99, "billing_cycle_count": cid, "started_at": ts("2026-01-01 00:00:00"),
                "updated_at": ts(updated), "received_at": ts("2026-05-30 00:00:00")}

    import decimal
    rows = [change(2, "canceled", "2026-05-29 00:00:00"), change(1, "active", "2026-05-27 00:00:00")]
    for r in rows:
        r["amount"] = decimal.Decimal("19.99")
    landing = tmp_path / "updates"
    for i, r in enumerate(rows):
        path = str(landing / f"arrival={i}")
        table(spark, "subscription_updates", [r]).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (time.time() - 100 + i,) * 2)
    state = BucketedTable(LastingTables(spark, str(tmp_path / "tables")), "state", "subscription_id")
    out = flows.stream_subscription_state(spark, str(landing), state, str(tmp_path / "ckpt")).collect()
    assert len(out) == 1 and out[0].status == "canceled" and out[0].change_id == 2


def test_bridge_remembers_events_from_before_the_sign_in(spark, tmp_path):
    landing = str(tmp_path / "landing")
    days = [[_ev(1, None, "2026-05-01 12:00:00", user_pseudo_id="p")],
            [_ev(2, 2, "2026-05-02 12:00:00", user_pseudo_id="p", event_timestamp=ts("2026-05-02 10:00:00"))]]
    _land(spark, landing, days)
    stored = table(spark, "identity_bridge", [{"bridge_id": 7, "user_pseudo_id": "q", "user_id": 1}])
    tables = LastingTables(spark, str(tmp_path / "tables"))
    bridge = BucketedTable(tables, "bridge", "user_pseudo_id")
    tables.finish("stored", *bridge.stage(stored.select(*BRIDGE_COLUMNS)))
    before = _files(tmp_path / "tables" / "bridge")
    flows.stream_identity_bridge(spark, landing, bridge, str(tmp_path / "ckpt"))
    row = bridge.read().filter("user_pseudo_id = 'p'").first()
    assert (row["user_id"], row["first_seen_at"], row["last_seen_at"]) == (
        2, ts("2026-05-01 10:00:00"), ts("2026-05-02 10:00:00"))
    assert row["bridge_id"] == 8
    # The stored browser q is in another bucket, whose file is still in use.
    used = {f for name in tables.names() if name.startswith("bridge/") for f in tables.folders(name)}
    assert len(before) == 1 and any(path.startswith(folder) for path in before for folder in used)


def test_new_events_stay_where_they_are(spark, tmp_path):
    # Made-up events: 2 comes twice, 3 is stored, 4 comes twice with different contents.
    stored = table(spark, "web_events", [_ev(3, 1, "2026-05-01 12:00:00")])
    batch = table(spark, "web_events", [_ev(i, 1, "2026-05-01 12:00:00") for i in (1, 2, 2, 3, 4)]
                  + [_ev(4, 2, "2026-05-01 12:00:00")]).repartition(3).withColumn("part", F.spark_partition_id())
    before = {(r.event_id, r.part) for r in batch.collect()}
    plain = batch.drop("part")
    for known, expected in ((stored, ["e1", "e2", "e4", "e4"]), (None, ["e1", "e2", "e3", "e4", "e4"])):
        rows = loads.new_rows_in_place(plain, known, "event_id", "event_date", [d("2026-05-01")])
        found = rows.withColumn("part", F.spark_partition_id()).collect()
        assert sorted(r.event_id for r in found) == expected
        assert {(r.event_id, r.part) for r in found if r.event_id == "e1"} <= before


def test_stream_with_more_repeated_events_than_are_sent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "MOST_SENT_IDS", 0)
    users = table(spark, "users", [{"user_id": 1, "email": "1@example.com"}])
    _land(spark, str(tmp_path / "landing"), [[_ev(1, 1, "2026-05-01 12:00:00")] * 2, [_ev(i, 1, "2026-05-01 12:00:00") for i in (1, 2)]])
    found = flows.stream_web_events(spark, str(tmp_path / "landing"), users, str(tmp_path / "out"))
    assert sorted(r.event_id for r in found.collect()) == ["e1", "e2"]
