"""Gap sessions against Spark's own session-window aggregation on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tillroll.operators.sessions import gap_session_numbers, gap_session_pieces


def _actions(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 5, 1)
    rows = []
    # A hot user, quiet users, actions without a user (dropped), and gaps just
    # under, at and just over the limit.
    for user in ["hot"] * 2000 + ["a"] * 50 + ["b"] * 5 + [None] * 20:
        step = rng.choice([0, 1799, 1800, 1801]) * rng.randint(0, 40) + rng.randint(0, 3)
        rows.append((user, base + dt.timedelta(seconds=step), f"s{rng.randint(0, 3)}"))
    rows.append(("late", base, "x"))
    rows.append(("late", base + dt.timedelta(hours=5), None))
    return spark.createDataFrame(rows, "user_id string, event_timestamp timestamp, session_id string")


def _session_windows(df):
    signed_in = df.where(F.col("user_id").isNotNull())
    ref = signed_in.groupBy("user_id", F.session_window("event_timestamp", "30 minutes").alias("w")).agg(
        F.count("*").alias("n"), F.count_distinct("session_id").alias("ids")
    )
    return sorted(map(tuple, ref.select("user_id", "w.start", "w.end", "n", "ids").collect()), key=str)


def test_gap_sessions_equal_session_windows(spark):
    df = _actions(spark)
    numbered = gap_session_numbers(df, "user_id", "event_timestamp", 1800, F.date_trunc("hour", "event_timestamp"))
    mine = numbered.groupBy("user_id", "session_no").agg(
        F.min("event_timestamp").alias("start"),
        (F.max("event_timestamp") + F.expr("INTERVAL 30 MINUTES")).alias("end"),
        F.count("*").alias("n"),
        F.count_distinct("session_id").alias("ids"),
    )
    got = sorted(map(tuple, mine.select("user_id", "start", "end", "n", "ids").collect()), key=str)
    assert got == _session_windows(df)
    per_user = {}
    assert numbered.where(F.col("user_id").isNull()).count() == 0
    for r in numbered.collect():
        per_user.setdefault(r["user_id"], set()).add(r["session_no"])
    assert all(s == set(range(1, len(s) + 1)) for s in per_user.values())


def test_session_pieces_merge_to_session_windows(spark):
    df = _actions(spark)
    pieces = gap_session_pieces(
        df, "user_id", "event_timestamp", 1800, F.date_trunc("hour", "event_timestamp"), ["session_id"]
    )
    merged = pieces.groupBy("user_id", "session_no").agg(
        F.min("first_ts").alias("start"),
        (F.max("last_ts") + F.expr("INTERVAL 30 MINUTES")).alias("end"),
        F.sum("actions").alias("n"),
        F.count_distinct("session_id").alias("ids"),
    )
    out = merged.select("user_id", "start", "end", "n", "ids")
    got = sorted(map(tuple, out.collect()), key=str)
    assert got == _session_windows(df)
    # The actions are shuffled once: the per-bucket spans reuse that exchange.
    plan = out._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
