"""Order attribution, backlog, sales mart and field report against plain-Python answers."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from tillroll.operators.attribution import last_action_before
from tillroll.operators.customers import customer_history
from tillroll.operators.orders import order_state_from_valid
from tillroll.plans import drift
from tillroll.plans.events import classified_events
from tillroll.session import materialize
from tillroll.sources.dims import read_dim_customer, read_dim_product

RANK = {"pending": 1, "processing": 2, "shipped": 3, "delivered": 4}


def naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


@pytest.fixture(scope="module")
def model(odd_dir):
    out = []
    for mid, r in bf.distinct_messages(pq.read_table(f"{odd_dir}/bus_messages.parquet").to_pylist()).items():
        out.append({**bf.classify(r["payload"]), "message_id": mid, "publish_ts": naive(r["publish_ts"])})
    return out


def valid(model, route):
    return [m for m in model if m["route"] == route and m["conforms"] and not m["rule_errors"]]


def order_key(m):
    return m["publish_ts"], RANK[m["obj"]["status"]], m["message_id"]


def current(messages):
    best = {}
    for m in messages:
        i = m["obj"]["order_id"]
        if i is not None and (i not in best or order_key(m) > order_key(best[i])):
            best[i] = m
    return best


def text_key(x):
    return (x is not None, x or "")


def test_equal_times_and_a_busy_customer(spark):
    at = lambda s: dt.datetime(2026, 5, 1, 10) + dt.timedelta(seconds=s)
    actions = [("busy", at(s), f"s{s:05}", "web") for s in range(0, 20_000, 7)]
    actions += [("tie", at(60), "a", "web"), ("tie", at(60), "b", None), ("tie", at(60), "b", "ios"), ("tie", at(60), None, "z"), (None, at(0), "x", "x")]
    asked = [("busy", at(s)) for s in (0, 6, 7, 59, 60, 61, 12_345)] + [("busy", at(-1)), ("tie", at(60)), ("tie", at(59)), ("none", at(99)), (None, at(99))]
    found = last_action_before(
        spark.createDataFrame([(*a, i) for i, a in enumerate(asked)], "customer_id string, order_ts timestamp, n int"),
        spark.createDataFrame(actions, "user_id string, event_timestamp timestamp, session_id string, platform string"))
    got = {r.n: r.action and (r.action.session_id, r.action.platform) for r in found.collect()}
    assert got == {0: ("s00000", "web"), 1: ("s00000", "web"), 2: ("s00007", "web"), 3: ("s00056", "web"), 4: ("s00056", "web"),
                   5: ("s00056", "web"), 6: ("s12341", "web"), 7: None, 8: ("b", "ios"), 9: None, 10: None, 11: None}


@pytest.fixture(scope="module")
def mart_input(spark, odd_dir):
    messages = materialize(order_state_from_valid(classified_events(spark, odd_dir), "event_time", "items"), "order_messages")
    return messages, read_dim_product(spark, odd_dir), customer_history(read_dim_customer(spark, odd_dir))


def made_up_orders(spark, rows):
    """Order messages made up for the test: (message, published on day, order, order date)."""
    day = lambda d: dt.datetime(2026, 5, d, 12)
    return spark.createDataFrame(
        [(m, day(p), o, "c", day(d).date(), "pending", Decimal(2), "France", day(d), [("p", "n", 1, Decimal(2))]) for m, p, o, d in rows],
        "message_id string, publish_ts timestamp, order_id string, customer_id string, order_date date, status string, "
        "total_amount decimal(27,9), shipping_address_country string, event_time timestamp, "
        "items array<struct<product_id:string,product_name:string,quantity:bigint,price:decimal(27,9)>>")


def json_type(v):
    kinds = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    return kinds.get(type(v), "number")


def fields(v, path=""):
    if isinstance(v, dict):
        for k, x in v.items():
            name = f"{path}.{k}" if path else k
            yield name, json_type(x)
            yield from fields(x, name)
    elif isinstance(v, list):
        for x in v:
            yield from fields(x, path + "[]")


def test_field_report_equals_a_walk_through_the_messages(spark, odd_dir, model):
    want = defaultdict(list)
    for m in model:
        if m["obj"] is not None:
            kind = m["obj"].get("event_type")
            for f in set(fields(m["obj"])):
                want[(kind if isinstance(kind, str) else None, *f)].append(m["publish_ts"])
    got = {(r.event_type, r.field, r.json_type): (r.messages, r.first_seen, r.last_seen) for r in drift.schema_drift_report(spark, odd_dir).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def test_fields_of_deep_and_mixed_json(spark):
    payloads = [{"a": [[{"b": 1}, {"b": "x", "c": None}], 5], "d": {"e.f": {"g": {"h": {"i": [{"j": True}]}}}}, "items": [{"price": 1}]}, {}, {"a": {}, "": 1}]
    rows = spark.createDataFrame([("order", dt.datetime(2026, 5, 1), json.dumps(p)) for p in payloads], "event_type string, publish_ts timestamp, s string")
    got = drift.field_report(rows.select("event_type", "publish_ts", F.parse_json("s").alias("v"))).collect()
    assert sorted((r.field, r.json_type) for r in got) == sorted({f for p in payloads for f in fields(p)})
    assert {r.field for r in got if r.declared} == {"items", "items[].price"}
