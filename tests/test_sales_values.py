"""Values of sales, stock and activity reports against a plain model, and the same reports on stored tables."""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from tillroll.operators import facts
from tillroll.plans import activity, sales
from tillroll.plans.customers import current_customers
from tillroll.plans.events import classified_events


@pytest.fixture(scope="module")
def valid(small_dir):
    """Valid events by type, each with its event time."""
    out = defaultdict(list)
    for r in bf.distinct_messages(pq.read_table(f"{small_dir}/bus_messages.parquet").to_pylist()).values():
        m = bf.classify(r["payload"])
        if m["conforms"] and not m["rule_errors"]:
            out[m["route"]].append((m["obj"], m["event_time"]))
    return out


def _customers(spark, data_dir):
    rows = current_customers(spark, data_dir, ["customer_name", "segment", "country"]).collect()
    return {r["customer_id"]: (r["customer_name"], r["segment"], r["country"]) for r in rows}


def test_delivered_orders_by_country(spark, small_dir, valid):
    days = Counter(t.date() for o, t in valid["order"] if o["status"] == "delivered")
    day = days.most_common(1)[0][0]
    expected = Counter(o["shipping_address"]["country"] for o, t in valid["order"]
                       if o["status"] == "delivered" and t.date() == day)
    header = facts.fact_order_header(classified_events(spark, small_dir))
    assert {tuple(r) for r in sales.delivered_orders_by_country_of(header, day).collect()} == set(expected.items())


def test_customer_sales(spark, small_dir, valid):
    orders, revenue = defaultdict(set), defaultdict(Decimal)
    for o, _ in valid["order"]:
        for item in o["items"]:
            orders[o["customer_id"]].add(o["order_id"])
            revenue[o["customer_id"]] += bf.line_amount(item["quantity"], bf._money(item["price"]))
    names = _customers(spark, small_dir)
    got = {r["customer_id"]: tuple(r)[1:] for r in sales.customer_sales(spark, small_dir).collect()}
    assert {c: got[c] for c in orders} == {
        c: (names.get(c, (None,))[0], len(orders[c] - {None}), revenue[c]) for c in orders}


def test_product_returns(spark, small_dir, valid):
    expected = Counter()
    for o, _ in valid["inventory"]:
        if o["reason"] == "return":
            expected[o["product_id"]] += o["quantity_change"]
    assert {tuple(r) for r in sales.product_returns(spark, small_dir).collect()} == set(expected.items())


def test_items_with_product(spark, small_dir, valid):
    catalogue = {r["product_id"]: r["brand"] for r in pq.read_table(f"{small_dir}/dim_product.parquet").to_pylist()}
    expected = Counter((o["order_id"], i["product_id"], i["quantity"], catalogue.get(i["product_id"]))
                       for o, _ in valid["order"] for i in o["items"])
    rows = sales.items_with_product(spark, small_dir).select("order_id", "product_id", "quantity", "brand").collect()
    assert Counter(map(tuple, rows)) == expected


def test_activity_with_customer(spark, small_dir, valid):
    known = _customers(spark, small_dir)
    expected = Counter((o["user_id"], o["session_id"], o["activity_type"], *known.get(o["user_id"], (None,) * 3))
                       for o, _ in valid["user_activity"])
    rows = sales.activity_with_customer(spark, small_dir).select(
        "user_id", "session_id", "activity_type", "customer_name", "segment", "country").collect()
    assert Counter(map(tuple, rows)) == expected


def test_daily_active_users(spark, small_dir, valid):
    groups = defaultdict(list)
    for o, t in valid["user_activity"]:
        groups[t.date(), o["platform"]].append(o)
    distinct = lambda rows, key: len({o[key] for o in rows} - {None})
    assert {tuple(r) for r in activity.daily_active_users(spark, small_dir).collect()} == {
        (*k, distinct(v, "user_id"), len(v), distinct(v, "session_id")) for k, v in groups.items()}
