"""Schema contract per event type, and the typed records of conforming events.

A routed event conforms when it has an event time and its JSON matches the
fixed shape of its type: exactly the type's top-level keys, strings (or null)
where text is expected, an items list of well-formed line objects, an address
object, numeric money that fits decimal(27,9) and an integer stock change.
Only conforming events meet the business rules; the rest become dead letters.
The check and cast expressions do not depend on the input, so each is built
once per process and reused by every job.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import jsonvalue as J
from tillroll.functions.money import line_amount
from tillroll.schemas import (
    ADDRESS_KEYS,
    E_NO_TIME,
    E_NOT_OBJECT,
    E_NOT_UTF8,
    E_SCHEMA,
    E_UNKNOWN,
    INVENTORY,
    INVENTORY_KEYS,
    ITEM_KEYS,
    MALFORMED,
    MONEY_SQL,
    ORDER,
    ORDER_KEYS,
    UNKNOWN,
    USER_ACTIVITY,
    USER_ACTIVITY_KEYS,
)



def _money(v: Column) -> Column:
    return F.try_variant_get(v, "$", MONEY_SQL)


def _all(*conds: Column) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


@cache
def _order_part_columns() -> dict[str, Column]:
    is_order = F.col("route") == ORDER
    items = F.try_variant_get(J.member(F.col("obj"), "items"), "$", "array<variant>")
    return {
        "item_maps": F.when(is_order, F.transform(items, J.as_object)),
        "address": F.when(is_order, J.as_object(J.member(F.col("obj"), "shipping_address"))),
    }


def with_order_parts(routed: DataFrame) -> DataFrame:
    """Adds ``item_maps`` (each item as map<string, variant>) and ``address`` for orders.

    Items and the address are unpacked once so every later check and cast
    reads map entries instead of re-navigating the payload.
    """
    return routed.withColumns(_order_part_columns())


def _item_conforms(m: Column) -> Column:
    qty, price = J.member(m, "quantity"), J.member(m, "price")
    return F.coalesce(
        _all(
            m.isNotNull(),
            J.has_keys(F.map_keys(m), ITEM_KEYS),
            J.is_text_or_null(J.member(m, "product_id")),
            J.is_text_or_null(J.member(m, "product_name")),
            J.is_integer(qty),
            J.is_number(price),
            line_amount(F.try_variant_get(qty, "$", "bigint"), _money(price)).isNotNull(),
        ),
        F.lit(False),
    )


def order_conforms() -> Column:
    total = J.member(F.col("obj"), "total_amount")
    total_ok = J.is_json_null(total) | (
        (J.is_number(total) | J.is_string(total)) & _money(total).isNotNull()
    )
    return _all(
        J.has_exact_keys(F.col("keys"), ORDER_KEYS),
        *[J.is_text_or_null(J.member(F.col("obj"), k)) for k in ("order_id", "customer_id", "order_date", "status")],
        F.col("item_maps").isNotNull(),
        F.coalesce(F.forall(F.col("item_maps"), _item_conforms), F.lit(False)),
        F.col("address").isNotNull(),
        J.has_keys(F.map_keys(F.col("address")), ADDRESS_KEYS),
        *[J.is_text_or_null(J.member(F.col("address"), k)) for k in ADDRESS_KEYS],
        total_ok,
    )


def inventory_conforms() -> Column:
    return _all(
        J.has_exact_keys(F.col("keys"), INVENTORY_KEYS),
        *[
            J.is_text_or_null(J.member(F.col("obj"), k))
            for k in ("inventory_id", "product_id", "warehouse_id", "reason", "timestamp")
        ],
        J.is_integer(J.member(F.col("obj"), "quantity_change")),
    )


def user_activity_conforms() -> Column:
    return _all(
        J.has_exact_keys(F.col("keys"), USER_ACTIVITY_KEYS),
        *[J.is_text_or_null(J.member(F.col("obj"), k)) for k in USER_ACTIVITY_KEYS if k != "event_type"],
    )


@cache
def _conformance_columns() -> tuple[Column, Column, Column]:
    route = F.col("route")
    shape_ok = (
        F.when(route == ORDER, order_conforms())
        .when(route == INVENTORY, inventory_conforms())
        .when(route == USER_ACTIVITY, user_activity_conforms())
        .otherwise(F.lit(False))
    )
    conforms = F.col("shape_ok") & F.col("event_time").isNotNull()
    reason = (
        F.when((route == MALFORMED) & F.col("raw").isNull(), F.lit(E_NOT_UTF8))
        .when(route == MALFORMED, F.lit(E_NOT_OBJECT))
        .when(route == UNKNOWN, F.lit(E_UNKNOWN))
        .when(~F.col("shape_ok"), F.lit(E_SCHEMA))
        .otherwise(F.lit(E_NO_TIME))
    )
    return F.coalesce(shape_ok, F.lit(False)), conforms, F.when(~F.col("conforms"), F.array(reason))


def with_conformance(routed: DataFrame) -> DataFrame:
    """Adds ``conforms`` and, for rejected rows, ``reject_errors`` naming the problem."""
    shape_ok, conforms, reject_errors = _conformance_columns()
    checked = with_order_parts(routed).withColumn("shape_ok", shape_ok)
    checked = checked.withColumn("conforms", conforms)
    return checked.withColumn("reject_errors", reject_errors)


ORDER_FIELDS = ["order_id", "customer_id", "status", "street", "city", "country", "items", "total_amount"]
INVENTORY_FIELDS = ["inventory_id", "product_id", "warehouse_id", "quantity_change", "reason"]
ACTIVITY_FIELDS = ["user_id", "session_id", "platform", "activity_type", "ip_address", "user_agent"]


def _item_struct(m: Column) -> Column:
    return F.struct(
        F.try_variant_get(J.member(m, "product_id"), "$", "string").alias("product_id"),
        F.try_variant_get(J.member(m, "product_name"), "$", "string").alias("product_name"),
        F.try_variant_get(J.member(m, "quantity"), "$", "bigint").alias("quantity"),
        F.try_variant_get(J.member(m, "price"), "$", MONEY_SQL).alias("price"),
    )


def with_typed_fields(checked: DataFrame) -> DataFrame:
    """Adds the typed record fields of conforming events; null on every other row.

    Text is taken as sent (no trimming or case change); items keep payload
    order and repeated products, with extra item keys dropped; money is
    decimal(27,9) and quantities bigint.
    """
    return checked.withColumns(_typed_columns())


@cache
def _typed_columns() -> dict[str, Column]:
    route, ok = F.col("route"), F.col("conforms")
    is_order = ok & (route == ORDER)
    is_inventory = ok & (route == INVENTORY)
    is_activity = ok & (route == USER_ACTIVITY)

    def text_of(src: Column, key: str, when: Column) -> Column:
        return F.when(when, F.try_variant_get(J.member(src, key), "$", "string"))

    cols = {
        "order_id": text_of(F.col("obj"), "order_id", is_order),
        "customer_id": text_of(F.col("obj"), "customer_id", is_order),
        "status": text_of(F.col("obj"), "status", is_order),
        "street": text_of(F.col("address"), "street", is_order),
        "city": text_of(F.col("address"), "city", is_order),
        "country": text_of(F.col("address"), "country", is_order),
        "items": F.when(is_order, F.transform(F.col("item_maps"), _item_struct)),
        "total_amount": F.when(is_order, _money(J.member(F.col("obj"), "total_amount"))),
        "inventory_id": text_of(F.col("obj"), "inventory_id", is_inventory),
        "product_id": text_of(F.col("obj"), "product_id", is_inventory),
        "warehouse_id": text_of(F.col("obj"), "warehouse_id", is_inventory),
        "quantity_change": F.when(is_inventory, F.try_variant_get(J.member(F.col("obj"), "quantity_change"), "$", "bigint")),
        "reason": text_of(F.col("obj"), "reason", is_inventory),
    }
    cols.update({k: text_of(F.col("obj"), k, is_activity) for k in ACTIVITY_FIELDS})
    return cols


def _keep(classified: DataFrame, cond: Column, columns: list[str]) -> DataFrame:
    from tillroll.operators.events import keep_rows

    return keep_rows(classified, cond, columns)


def typed_orders(classified: DataFrame, *extra: str) -> DataFrame:
    """The fixed order record of every conforming order event."""
    cols = [
        "message_id", "order_id", "customer_id", "event_time", "status",
        "street", "city", "country", "items", "total_amount", *extra,
    ]
    return _keep(classified, (F.col("route") == ORDER) & F.col("conforms"), cols)


def typed_inventory(classified: DataFrame, *extra: str) -> DataFrame:
    """The fixed movement record of every conforming inventory event."""
    cols = ["message_id", *INVENTORY_FIELDS, "event_time", *extra]
    return _keep(classified, (F.col("route") == INVENTORY) & F.col("conforms"), cols)


def typed_user_activity(classified: DataFrame, *extra: str) -> DataFrame:
    """The fixed activity record of every conforming user activity event."""
    cols = ["message_id", *ACTIVITY_FIELDS, "event_time", *extra]
    return _keep(classified, (F.col("route") == USER_ACTIVITY) & F.col("conforms"), cols)
