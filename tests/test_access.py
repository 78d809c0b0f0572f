"""A data access request brings together all rows about a reader, named in them or not."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from readerscope import schemas
from readerscope.operators.access import rows_about
from tests.conftest import table, ts


def test_rows_that_name_no_user_are_found(spark):
    # Invented readers; 1 and 2 share an address, and 3 asks for nothing.
    address = hashlib.sha256(b"a@example.org").hexdigest()
    moment = dt.datetime(2026, 5, 1, 10, 0, 0, 123_456)
    rows = {
        "users": [{"user_id": 1, "email": " A@example.org"}, {"user_id": 2, "email": "a@example.org"}, {"user_id": 3, "email": "c@example.org"}],
        "identity_bridge": [{"bridge_id": 1, "user_pseudo_id": "p", "user_id": 1}, {"bridge_id": 2, "user_pseudo_id": "q", "user_id": 3}],
        "web_events": [{"event_id": "named", "user_pseudo_id": "q", "user_id": 1, "event_timestamp": moment},
                       *[{"event_id": "anonymous", "user_pseudo_id": "p", "event_timestamp": moment}] * 2,
                       {"event_id": "of another", "user_pseudo_id": "p", "user_id": 3}, {"event_id": "of nobody", "user_pseudo_id": "x"}],
        "newsletter": [{"record_id": 5, "email": "a@EXAMPLE.org "}, {"record_id": 6, "email": None}],
        "demographics": [{"demo_id": 7, "hashed_email": address.upper()}, {"demo_id": 8, "user_id": 3, "hashed_email": address}],
        "subscriptions": [{"subscription_id": 9, "user_id": 2, "started_at": ts("2026-01-01 00:00:00")}],
    }
    tables = {name: table(spark, name, rows.get(name, [])) for name in schemas.TABLES}
    readers = spark.createDataFrame([(1,), (2,), (2,), (None,)], "user_id long")
    found = rows_about(readers, tables).collect()
    assert sorted((r["user_id"], r["table_name"], r["record_key"]) for r in found) == sorted([
        (1, "users", "1"), (2, "users", "2"), (1, "identity_bridge", "1"), (1, "web_events", "named"), (1, "web_events", "anonymous"),
        (1, "newsletter", "5"), (2, "newsletter", "5"), (1, "demographics", "7"), (2, "demographics", "7"), (2, "subscriptions", "9")])
    event = json.loads(next(r["payload"] for r in found if r["record_key"] == "anonymous"))
    assert set(event) == set(schemas.columns("web_events"))
    assert event["user_id"] is None and dt.datetime.fromisoformat(event["event_timestamp"]) == moment
