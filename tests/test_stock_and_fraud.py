"""Stock age, restocking, linked accounts and refunds against plain-Python answers."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

import bruteforce as bf
from tillroll.plans import fraud, stock
from test_order_jobs import current, model, valid

MOVEMENTS = "product_id string, warehouse_id string, quantity_change bigint, reason string, event_date date"


def movements_of(model):
    return [(m["obj"]["product_id"], m["obj"]["warehouse_id"], m["obj"]["quantity_change"], m["obj"]["reason"], m["event_time"].date())
            for m in valid(model, "inventory")]


def aged(movements, price):
    by_pair = defaultdict(list)
    for p, w, n, _, day in movements:
        by_pair[p, w].append((day, n))
    out = {}
    for (p, w), rows in by_pair.items():
        left = sum(n for _, n in rows)
        for day, n in sorted((r for r in rows if r[1] > 0), reverse=True):
            if left > 0:
                units = out.get((p, w, day), (0,))[0] + min(n, left)
                value = None if price.get(p) is None else units * price[p]
                out[p, w, day] = (units, (dt.date(2026, 5, 29) - day).days, value)
                left -= n
    return out


def planned(movements):
    need = defaultdict(lambda: defaultdict(int))
    for p, w, n, reason, day in movements:
        if p is not None and w is not None:
            need[p][w] -= n * (2 if reason == "sale" and dt.date(2026, 5, 15) <= day <= dt.date(2026, 5, 28) else 1)
    out = {}
    for p, by_warehouse in need.items():
        order = sorted(by_warehouse.items(), key=lambda x: (-abs(x[1]), x[0]))
        spare = {w: -n for w, n in order if n < 0}
        for w, short in [x for x in order if x[1] > 0]:
            for sender in [*spare, None]:
                units = short if sender is None else min(short, spare[sender])
                if units:
                    out[p, sender, w] = units
                    short -= units
                    if sender is not None:
                        spare[sender] -= units
    return out


def test_stock_is_what_arrived_last(spark, odd_dir, model):
    price = {r["product_id"]: r["list_price"] for r in pq.read_table(f"{odd_dir}/dim_product.parquet").to_pylist()}
    got = [tuple(r) for r in stock.stock_age(spark, odd_dir).collect()]
    want = aged(movements_of(model), price)
    assert len(got) == len(want) and {r[:3]: r[3:] for r in got} == want


def test_plan_fills_the_greatest_shortage_first(spark, odd_dir, model):
    got = [tuple(r) for r in stock.restock_plan(spark, odd_dir).collect()]
    want = planned(movements_of(model))
    assert len(got) == len(want) and {r[:3]: r[3] for r in got} == want


def test_plan_with_several_senders(spark):
    day = dt.date(2026, 5, 20)
    # Made-up movements: "a" and "b" sold more than they hold, "c" to "e" hold more than they sell.
    rows = [("p", "a", -50, "sale", day), ("p", "a", 60, "restock", day), ("p", "b", -40, "sale", day), ("p", "c", 30, "restock", day),
            ("p", "d", 30, "restock", day), ("p", "e", 5, "return", day), ("q", "a", -3, "sale", day), ("r", "a", 9, "restock", day),
            (None, "a", -9, "sale", day), ("p", None, 99, "restock", day), ("s", "a", -10, "sale", day), ("s", "b", 20, "restock", day)]
    got = {tuple(r)[:3]: r.units for r in stock.restock_plan_of(spark.createDataFrame(rows, MOVEMENTS)).collect()}
    assert got == planned(rows) and got["p", "c", "b"] == 30 and got["q", None, "a"] == 6
    assert stock.restock_plan_of(spark.createDataFrame([], MOVEMENTS)).count() == 0


def linked(rows):
    group = {r[0]: r[0] for r in rows if None not in r[:3]}
    first = {}
    for who, *device in rows:
        if who is not None and None not in device[:2]:
            low, high = sorted((group[who], group[first.setdefault(tuple(device), who)]))
            group = {k: low if g == high else g for k, g in group.items()}
    sizes = list(group.values())
    return {k: (g, sizes.count(g)) for k, g in group.items()}


def test_accounts_on_one_device_share_a_group(spark, odd_dir, model):
    rows = [(o["user_id"], o["ip_address"], o["user_agent"], m["event_time"].date()) for m in valid(model, "user_activity") for o in [m["obj"]]]
    got = [tuple(r) for r in fraud.linked_accounts(spark, odd_dir).collect()]
    want = linked(rows)
    assert len(got) == len(want) and {r[0]: r[1:] for r in got} == want


def test_links_carry_on(spark):
    day = dt.date(2026, 5, 1)
    rows = [(f"u{i:03}", f"ip{i // 2 if k else (i + 1) // 2 + 100}", "x", day) for i in range(60) for k in (0, 1)]
    rows += [("v", "ip0", "x", dt.date(2026, 5, 2)), ("w", "ip0", None, day), ("w", None, "x", day), (None, "ip0", "x", day), ("z", "one", "x", day)]
    table = spark.createDataFrame([*rows, rows[0]], "user_id string, ip_address string, user_agent string, event_date date")
    got = {r.user_id: (r.group_id, r.accounts) for r in fraud.linked_accounts_of(table).collect()}
    assert got == linked(rows) and got["u059"] == ("u000", 60) and got["z"] == ("z", 1) and "w" not in got


def test_refunds_beside_their_orders(spark, odd_dir, model):
    last = {}
    for m in model:
        o = m["obj"]
        if o is not None and o.get("event_type") == "refund":
            named = isinstance(o.get("refund_id"), str)
            key = (named, o["refund_id"] if named else m["message_id"])
            if key not in last or (m["publish_ts"], m["message_id"]) > (last[key]["publish_ts"], last[key]["message_id"]):
                last[key] = m
    want = defaultdict(lambda: [0, Decimal(0)])
    for m in last.values():
        order, amount = m["obj"].get("order_id"), m["obj"].get("amount")
        row = want[order if isinstance(order, str) else None]
        row[0] += 1
        row[1] += (None if isinstance(amount, (bool, dict, list)) else bf._money(amount)) or 0
    orders = current(valid(model, "order"))
    for i, row in want.items():
        total = bf._money(orders[i]["obj"]["total_amount"]) if i in orders else None
        row += [total, orders[i]["obj"]["status"] if i in orders else None, "no order" if total is None else "too high" if row[1] > total else "ok"]
    got = [tuple(r) for r in fraud.refund_reconciliation(spark, odd_dir).collect()]
    assert len(got) == len(want) and {r[0]: list(r[1:]) for r in got} == want and want
