"""Loads are idempotent, quarantine bad rows with reasons, and merges ignore arrival order."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from readerscope import schemas
from readerscope.operators import identity as idn
from readerscope.operators import loads as ld
from readerscope.plans.loading import ingest_export
from tests.conftest import d, table, ts

D = decimal.Decimal


def _users(spark):
    # Made-up users and addresses for the test.
    return table(spark, "users", [{"user_id": u, "email": f"U{u}@Example.com ", "is_registered": u != 3,
                                   "created_at": ts("2026-01-01 00:00:00")} for u in (1, 2, 3)])


def _ev(i, user, **kw):
    row = {"event_id": f"e{i}", "user_id": user, "user_pseudo_id": f"p{user}", "event_name": "page_view",
           "event_date": d("2026-05-01"), "event_timestamp": ts("2026-05-01 10:00:00"), "session_id": "s",
           "device_category": "mobile", "page_category": "sports", "engagement_time_msec": 1,
           "is_bounce": False, "created_at": ts("2026-05-02 00:00:00")}
    row.update(kw)
    return row


def test_ingest_is_idempotent_and_quarantines(spark, tmp_path):
    export = table(spark, "web_events", [
        _ev(1, 1), _ev(1, 1),                               # a redelivered copy
        _ev(2, None, event_date=d("2026-05-03")),
        _ev(3, 1, device_category="Mobile"),                # case matters: rejected
        _ev(4, 99),                                         # unknown user: rejected
        _ev(5, 2, user_pseudo_id=None),                     # missing required value: rejected
    ])
    target, quarantine = str(tmp_path / "events"), str(tmp_path / "quarantine")
    first = ingest_export(spark, export, _users(spark), "web_events", target, quarantine, "event_date")
    again = ingest_export(spark, export, _users(spark), "web_events", target, quarantine, "event_date")
    assert (first.appended, again.appended) == (2, 0)
    assert (first.quarantined, again.quarantined) == (3, 0)
    stored = spark.read.schema(schemas.SCHEMAS["web_events"]).parquet(target)
    assert sorted(r.event_id for r in stored.collect()) == ["e1", "e2"]
    reasons = {r.event_id: list(r.reasons) for r in spark.read.parquet(quarantine).collect()}
    assert reasons["e3"] == ["domain:device_category"]
    assert reasons["e4"] == ["foreign_key:user_id"]
    assert reasons["e5"] == ["not_null:user_pseudo_id"]


def _change(cid, sid, status, updated, **kw):
    row = {"change_id": cid, "subscription_id": sid, "user_id": 1, "plan_id": "sports_plus", "status": status,
           "amount": D("14.99"), "billing_cycle_count": 1, "started_at": ts("2026-01-01 00:00:00"),
           "updated_at": ts(updated), "received_at": ts("2026-05-30 00:00:00")}
    row.update(kw)
    return row


def test_subscription_merge_order_and_replay(spark):
    stored = table(spark, "subscriptions", [{
        "subscription_id": 10, "user_id": 1, "billing_customer_id": "c10", "plan_id": "sports_plus",
        "status": "active", "amount": D("14.99"), "currency": "EUR", "billing_cycle_count": 4,
        "started_at": ts("2025-01-01 00:00:00"), "created_at": ts("2025-01-01 00:00:00"),
        "updated_at": ts("2026-05-20 00:00:00")}])
    feed = [_change(1, 10, "past_due", "2026-05-28 00:00:00"), _change(3, 10, "canceled", "2026-05-29 00:00:00"),
            _change(2, 10, "active", "2026-05-29 00:00:00"),   # same time, smaller id: loses
            _change(4, 11, "active", "2026-05-27 00:00:00"), _change(5, 11, "active", "2026-05-26 00:00:00")]
    once = ld.merge_subscription_updates(stored, table(spark, "subscription_updates", feed))
    twice = ld.merge_subscription_updates(once, table(spark, "subscription_updates", feed + feed))
    rows = {r.subscription_id: r for r in twice.collect()}
    assert rows[10].status == "canceled" and rows[10].currency == "EUR" and rows[10].billing_customer_id == "c10"
    assert rows[11].currency == "USD" and rows[11].billing_customer_id is None
    assert rows[11].created_at == ts("2026-05-26 00:00:00")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_delete_users_everywhere(spark):
    users = _users(spark)
    tables = {
        "users": users,
        "web_events": table(spark, "web_events", [_ev(1, 3), _ev(2, 1), _ev(3, None)]),
        "social_events": table(spark, "social_events", [{"engagement_id": 1, "user_id": 3},
                                                        {"engagement_id": 2, "user_id": 2}]),
    }
    request = users.filter(~F.col("is_registered")).select("user_id")
    out, summary = ld.delete_requested(tables, request)
    counts = {r.table_name: r for r in summary.collect()}
    assert (counts["users"].rows_removed, counts["users"].rows_after) == (1, 2)
    assert counts["web_events"].rows_nulled == 1 and counts["web_events"].rows_after == 3
    assert all(r.user_id != 3 for name in out for r in out[name].select("user_id").collect())


def test_upsert_keeps_model_columns_and_is_idempotent(spark):
    stored = table(spark, "feature_store", [{"user_id": 1, "total_sessions": 3, "persona_label": "loyalist",
                                             "cluster_id": 2},
                                            {"user_id": 2, "total_sessions": 9, "persona_label": "low_engager"}])
    update = table(spark, "feature_store", [{"user_id": 1, "total_sessions": 4}, {"user_id": 5, "total_sessions": 1}]
                   ).drop(*schemas.MODEL_OUTPUTS)
    once = ld.upsert_features(stored, update)
    twice = ld.upsert_features(once, update)
    rows = {r.user_id: r for r in twice.collect()}
    assert rows[1].total_sessions == 4 and rows[1].persona_label == "loyalist" and rows[1].cluster_id == 2
    assert rows[2].total_sessions == 9 and rows[5].persona_label is None
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_refresh_demographics_one_row_per_user(spark):
    import hashlib
    # Made-up match file rows; the hash is of a made-up address.
    users = _users(spark)
    key = hashlib.sha256(b"u1@example.com").hexdigest()
    rows = [{"demo_id": 1, "hashed_email": key.upper(), "match_confidence": D("0.800"), "age_range": "age_25_34",
             "gender": "x", "match_date": d("2026-05-01"), "created_at": ts("2026-05-01 00:00:00"),
             "updated_at": ts("2026-05-01 00:00:00")},
            {"demo_id": 2, "hashed_email": key, "match_confidence": D("0.900"), "age_range": "age_25_34",
             "match_date": d("2026-04-01"), "created_at": ts("2026-05-01 00:00:00"),
             "updated_at": ts("2026-05-01 00:00:00")},
            {"demo_id": 3, "hashed_email": "h", "match_confidence": D("0.650"), "age_range": "age_65_plus",
             "match_date": d("2026-04-01"), "created_at": ts("2026-05-01 00:00:00"),
             "updated_at": ts("2026-05-01 00:00:00")},
            {"demo_id": 4, "hashed_email": None, "match_confidence": D("0.900"), "match_date": d("2026-04-01"),
             "created_at": ts("2026-05-01 00:00:00"), "updated_at": ts("2026-05-01 00:00:00")}]
    out, rejected = ld.refresh_demographics(table(spark, "demographics", rows), users)
    got = {r.demo_id: r for r in out.collect()}
    assert set(got) == {1, 2, 3} and [r.demo_id for r in rejected.collect()] == [4]
    assert got[2].user_id == 1 and got[1].user_id is None and got[1].gender is None
    assert got[3].excluded and got[3].age_range is None


def test_bridge_never_reassigns(spark):
    stored = spark.createDataFrame([(100, "p1", 2, ts("2026-01-01 00:00:00"), ts("2026-01-02 00:00:00"))],
                                   "bridge_id BIGINT, user_pseudo_id STRING, user_id BIGINT, "
                                   "first_seen_at TIMESTAMP_NTZ, last_seen_at TIMESTAMP_NTZ")
    events = table(spark, "web_events", [
        _ev(1, 1, user_pseudo_id="p1", event_timestamp=ts("2025-12-01 00:00:00")),
        _ev(2, 2, user_pseudo_id="p9", event_timestamp=ts("2026-02-01 00:00:00")),
        _ev(3, 1, user_pseudo_id="p9", event_timestamp=ts("2026-02-01 00:00:00")),
        _ev(4, None, user_pseudo_id="p9", event_timestamp=ts("2026-01-15 00:00:00")),
        _ev(5, None, user_pseudo_id="anon", event_timestamp=ts("2026-01-15 00:00:00"))])
    rows = {r.user_pseudo_id: r for r in idn.build_identity_bridge(stored, events).collect()}
    assert set(rows) == {"p1", "p9"}
    assert rows["p1"].user_id == 2 and rows["p1"].bridge_id == 100
    assert rows["p1"].first_seen_at == ts("2025-12-01 00:00:00")
    assert rows["p9"].user_id == 1 and rows["p9"].bridge_id == 101
    assert rows["p9"].first_seen_at == ts("2026-01-15 00:00:00")


def test_malformed_amount_is_quarantined(spark, tmp_path):
    # Made-up clicks as text, one with a decimal comma.
    clicks = table(spark, "affiliate_clicks", [
        {"click_id": i, "user_id": 1, "advertiser_id": "a", "click_timestamp": ts("2026-05-01 10:00:00"), "converted": True,
         "created_at": ts("2026-05-01 11:00:00")} for i in (1, 2)])
    amount = F.when(F.col("click_id") == 1, "12.50").otherwise("12,50")
    target, rejected = str(tmp_path / "clicks"), str(tmp_path / "rejected")
    report = ingest_export(spark, clicks.withColumn("transaction_amount", amount), _users(spark), "affiliate_clicks", target, rejected)
    assert (report.appended, report.quarantined) == (1, 1)
    assert spark.read.parquet(target).first()["transaction_amount"] == D("12.50")
    assert spark.read.parquet(rejected).first()["reasons"] == ["malformed:transaction_amount"]


def test_bridge_keeps_when_a_mapping_was_made_and_changed(spark):
    old = ts("2026-05-01 00:00:00")
    stored = table(spark, "identity_bridge", [
        {"bridge_id": i, "user_pseudo_id": f"p{i}", "user_id": i, "first_seen_at": old, "last_seen_at": old, "created_at": old, "updated_at": old}
        for i in (1, 2)])
    events = table(spark, "web_events", [_ev(1, 1), _ev(2, 3)])  # p1 is seen again, p3 for the first time
    found = {r.user_pseudo_id: (r.created_at, r.updated_at) for r in idn.build_identity_bridge(stored, events, as_of="2026-05-09").collect()}
    now = ts("2026-05-09 00:00:00")
    assert found == {"p1": (old, now), "p2": (old, old), "p3": (now, now)}
