"""Predictive views and their helpers. The session actions are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tillroll.plans import events
from tillroll.plans.customers import customer_current
from tillroll.plans.sales import activity_with_customer

T0 = dt.datetime(2026, 5, 1, 10, 0, 0)


def _steps(spark, sessions):
    rows = [
        (name, "web", kind, T0 + dt.timedelta(days=day, seconds=i), i + 1)
        for name, (day, kinds) in sessions.items() for i, kind in enumerate(kinds)
    ]
    return spark.createDataFrame(
        rows, "session_id string, platform string, activity_type string, event_timestamp timestamp, step int")


def test_actions_keep_their_customer(spark, small_dir):
    current = {r["customer_id"]: r["segment"] for r in customer_current(spark, small_dir).collect()}
    rows = activity_with_customer(spark, small_dir).collect()
    assert len(rows) == events.fact_user_activity(spark, small_dir).count()
    assert all(r["segment"] == current.get(r["user_id"]) for r in rows)
