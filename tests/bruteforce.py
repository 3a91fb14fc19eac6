"""A plain-Python model of message classification, used only to check the Spark jobs.

It follows the written rules directly, one message at a time, with the
standard json module and exact decimals. It is deliberately simple and slow.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$")
ORDER_KEYS = {"event_type", "order_id", "customer_id", "order_date", "status", "shipping_address", "items", "total_amount"}
INVENTORY_KEYS = {"event_type", "inventory_id", "product_id", "warehouse_id", "quantity_change", "reason", "timestamp"}
ACTIVITY_KEYS = {"event_type", "user_id", "session_id", "platform", "activity_type", "ip_address", "user_agent", "timestamp"}
STATUSES = {"pending", "processing", "shipped", "delivered"}
REASONS = {"restock", "sale", "return", "damage"}
MONEY_LIMIT = Decimal(10) ** 18


class _Dup(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _no_constants(_):
    raise ValueError("constant")


def parse(payload: bytes):
    """(raw text or None, parsed dict or None)."""
    try:
        raw = payload.decode("utf-8")
    except UnicodeDecodeError:
        return None, None
    try:
        obj = json.loads(raw, object_pairs_hook=_pairs, parse_float=Decimal, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return raw, None
    return raw, obj if isinstance(obj, dict) else None


def instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def event_time(obj):
    od = obj.get("order_date")
    src = od if isinstance(od, str) and od != "" else obj.get("timestamp")
    return instant(src)


def _text_or_null(x):
    return x is None or isinstance(x, str)


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63


def _is_num(x):
    return _is_int(x) or isinstance(x, Decimal) or (isinstance(x, int) and not isinstance(x, bool))


def _money(x):
    try:
        d = Decimal(x.strip()) if isinstance(x, str) else Decimal(x)
    except (InvalidOperation, ValueError, TypeError):
        return None
    if not d.is_finite():
        return None
    d = d.quantize(Decimal("1e-9"), rounding="ROUND_HALF_UP")
    return d if abs(d) < MONEY_LIMIT else None


def line_amount(q, p):
    return (Decimal(q) * p).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)


def order_shape_ok(o):
    if set(o) != ORDER_KEYS:
        return False
    if not all(_text_or_null(o[k]) for k in ("order_id", "customer_id", "order_date", "status")):
        return False
    items = o["items"]
    if not isinstance(items, list):
        return False
    for it in items:
        if not isinstance(it, dict) or not {"product_id", "product_name", "quantity", "price"} <= set(it):
            return False
        if not (_text_or_null(it["product_id"]) and _text_or_null(it["product_name"])):
            return False
        if not _is_int(it["quantity"]) or not _is_num(it["price"]) or _money(it["price"]) is None:
            return False
        if abs(it["quantity"] * _money(it["price"])) >= MONEY_LIMIT:
            return False
    a = o["shipping_address"]
    if not isinstance(a, dict) or not {"street", "city", "country"} <= set(a):
        return False
    if not all(_text_or_null(a[k]) for k in ("street", "city", "country")):
        return False
    t = o["total_amount"]
    return t is None or ((_is_num(t) or isinstance(t, str)) and _money(t) is not None)


def inventory_shape_ok(o):
    if set(o) != INVENTORY_KEYS:
        return False
    if not all(_text_or_null(o[k]) for k in ("inventory_id", "product_id", "warehouse_id", "reason", "timestamp")):
        return False
    return _is_int(o["quantity_change"])


def activity_shape_ok(o):
    return set(o) == ACTIVITY_KEYS and all(_text_or_null(o[k]) for k in ACTIVITY_KEYS - {"event_type"})


def classify(payload: bytes) -> dict:
    """route, conforms, event_time and rule errors of one message."""
    raw, obj = parse(payload)
    if obj is None:
        return {"route": "malformed", "conforms": False, "event_time": None, "rule_errors": None, "obj": None}
    et = obj.get("event_type")
    route = et if isinstance(et, str) and et in ("order", "inventory", "user_activity") else "unknown"
    t = event_time(obj)
    shape = {"order": order_shape_ok, "inventory": inventory_shape_ok, "user_activity": activity_shape_ok}
    ok = route in shape and shape[route](obj) and t is not None
    rule_errors = None
    if ok and route == "order":
        rule_errors = []
        if obj["status"] not in STATUSES:
            rule_errors.append("status")
        expected = sum((line_amount(i["quantity"], _money(i["price"])) for i in obj["items"]), Decimal(0))
        total = _money(obj["total_amount"]) if obj["total_amount"] is not None else None
        if total is None or total != expected:
            rule_errors.append("total")
    elif ok and route == "inventory":
        rule_errors = []
        if obj["reason"] not in REASONS:
            rule_errors.append("reason")
        if not (-100 < obj["quantity_change"] < 100):
            rule_errors.append("range")
    elif ok:
        rule_errors = []
    return {"route": route, "conforms": ok, "event_time": t, "rule_errors": rule_errors, "obj": obj}


def distinct_messages(rows):
    """Lowest delivery attempt per message id from (message_id, attempt, ...) dicts."""
    best = {}
    for r in rows:
        cur = best.get(r["message_id"])
        if cur is None or r["delivery_attempt"] < cur["delivery_attempt"]:
            best[r["message_id"]] = r
    return best
