"""Replay of dead letters, erasure of customers and merging of fact files, over stored outputs."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from tillroll.operators.facts import FACT_MODELS
from tillroll.plans.events import classified_events
from tillroll.streaming.ingest import IngestTargets, run_backfill

AT = "2026-05-03T10:00:00"


def movement(**over):
    return {"event_type": "inventory", "inventory_id": "i1", "product_id": "p1", "warehouse_id": "w1", "quantity_change": 5,
            "reason": "restock", "timestamp": AT + "Z", **over}


def action(user, **over):
    return {"event_type": "user_activity", "user_id": user, "session_id": "s", "platform": "web", "activity_type": "search",
            "ip_address": "::1", "user_agent": "a", "timestamp": AT + "Z", **over}


def order(customer, **over):
    return {"event_type": "order", "order_id": "o1", "customer_id": customer, "order_date": AT + "Z", "status": "pending", "total_amount": 3,
            "items": [{"product_id": "p1", "product_name": "n", "quantity": 2, "price": 1.5}],
            "shipping_address": {"street": "s", "city": None, "country": "France"}, **over}


# Messages made up for the tests: valid ones, some with faults of form only, and some beyond repair.
MADE_UP = [
    movement(), movement(event_type=" Inventory\n"), movement(reason="Sale "), movement(reason="lost"), movement(timestamp=AT), movement(extra=1),
    movement(extra=1), movement(quantity_change=500), movement(timestamp="yesterday"), action("ann"), action("ann", timestamp=AT), action("bob"),
    order("ann"), order("ann", status="PENDING"), order("bob", status="Shipped", note="x", order_date=AT), order("bob", total_amount=4),
    order("cy", order_date=None), {"event_type": "refund", "customer_id": "ann", "timestamp": AT + "Z"}, {"event_type": "İnventory"}, {"user_id": 7},
]


@pytest.fixture(scope="module")
def landing(small_dir, tmp_path_factory):
    """The made-up messages and some landed ones."""
    table = pq.read_table(f"{small_dir}/bus_messages.parquet").slice(0, 60)
    ts = dt.datetime(2026, 5, 3, 12, tzinfo=dt.timezone.utc)
    payloads = [*(json.dumps(p).encode() for p in MADE_UP), b"{broken", b"\xff"]
    made_up = pa.Table.from_pylist([{"message_id": f"m{i}", "delivery_attempt": 1, "publish_ts": ts, "ordering_key": None, "payload": p}
                                    for i, p in enumerate(payloads)], schema=table.schema)
    folder = tmp_path_factory.mktemp("landing")
    pq.write_table(pa.concat_tables([table, made_up]), folder / "bus_messages.parquet")
    return folder


@pytest.fixture
def stored(spark, landing, tmp_path):
    targets = IngestTargets(f"{tmp_path}/out", f"{tmp_path}/err", f"t_{uuid.uuid4().hex[:10]}", f"{tmp_path}/tables")
    run_backfill(spark, f"{landing}/bus_messages.parquet", targets, "full")
    return targets


def repaired(event):
    out = dict(event)
    for k in ("event_type", "status", "reason"):
        if isinstance(out.get(k), str):
            out[k] = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in out[k].strip(" \t\r\n"))
    keys = {"order": bf.ORDER_KEYS, "inventory": bf.INVENTORY_KEYS, "user_activity": bf.ACTIVITY_KEYS}.get(str(out.get("event_type")))
    out = {k: v for k, v in out.items() if keys is None or k in keys}
    for k in ("order_date", "timestamp"):
        if isinstance(out.get(k), str) and bf.instant(out[k]) is None and bf.instant(out[k] + "Z"):
            out[k] += "Z"
    return bf.classify(json.dumps(out, default=float).encode())


def is_valid(c):
    return c["conforms"] and not c["rule_errors"]


def same_json(text):
    """Equal for lines that are equal as JSON, however numbers and keys are written."""
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def test_archive_folders_and_lines(spark, landing, stored):
    found = Counter()
    for folder, _, files in os.walk(stored.archive_root):
        for name in (f for f in files if f.startswith("part-")):
            with open(os.path.join(folder, name)) as lines:
                for line in lines:
                    found[os.path.relpath(folder, stored.archive_root), same_json(line)] += 1
    want = Counter()
    for r in bf.distinct_messages(pq.read_table(f"{landing}/bus_messages.parquet").to_pylist()).values():
        c = bf.classify(r["payload"])
        if is_valid(c):
            folder = f"event_type={c['route']}/" + c["event_time"].strftime("year=%Y/month=%m/day=%d/hour=%H/minute=%M/_load_id=backfill-full")
            want[folder, same_json(r["payload"])] += 1
    assert found == want
