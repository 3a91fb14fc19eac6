"""The Spark classification against a one-message-at-a-time Python model."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from tillroll.plans import events
from tillroll.schemas import E_RANGE, E_REASON, E_STATUS, E_TOTAL

RULE_TEXT = {"status": E_STATUS, "total": E_TOTAL, "reason": E_REASON, "range": E_RANGE}


def _expected(data_dir):
    rows = pq.read_table(f"{data_dir}/bus_messages.parquet").to_pylist()
    return {mid: bf.classify(r["payload"]) for mid, r in bf.distinct_messages(rows).items()}


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_routes_conformance_and_errors_match_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = _expected(data_dir)
    c = events.classified_events(spark, data_dir).select(
        "message_id", "route", "conforms", "event_time", "errors", "valid"
    )
    got = {r["message_id"]: r for r in c.collect()}
    assert set(got) == set(want)
    mismatches = []
    for mid, w in want.items():
        g = got[mid]
        if g["route"] != w["route"] or g["conforms"] != w["conforms"]:
            mismatches.append((mid, "route/conforms", g["route"], g["conforms"], w["route"], w["conforms"]))
            continue
        if w["route"] != "malformed" and g["event_time"] != w["event_time"]:
            mismatches.append((mid, "time", g["event_time"], w["event_time"]))
        if w["conforms"]:
            assert g["errors"] == [RULE_TEXT[e] for e in w["rule_errors"]], mid
            assert g["valid"] == (not w["rule_errors"])
        else:
            assert g["valid"] is False and len(g["errors"]) == 1
    assert not mismatches, mismatches[:5]


def test_valid_and_dead_letters_partition_messages(spark, medium_dir):
    v = events.union_valid_events(spark, medium_dir).select("message_id")
    d = events.union_dead_letters(spark, medium_dir).select("message_id")
    all_ids = events.route_events(spark, medium_dir).select("message_id")
    assert v.intersect(d).count() == 0
    assert v.count() + d.count() == all_ids.count()


def test_header_total_equals_sum_of_lines(spark, medium_dir):
    from pyspark.sql import functions as F

    from tillroll.functions.money import line_amount

    orders = events.valid_orders(spark, medium_dir)
    lines = orders.select("message_id", "total_amount", F.explode("items").alias("it"))
    per = lines.groupBy("message_id", "total_amount").agg(
        F.sum(line_amount(F.col("it.quantity"), F.col("it.price"))).alias("s")
    )
    assert per.where(F.col("s") != F.col("total_amount")).count() == 0
