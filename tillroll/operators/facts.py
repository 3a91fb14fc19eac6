"""Fact models of valid events.

Each model is a projection of the classified messages; the order-line models
add one ``explode`` (not ``explode_outer``: an order without items has no
lines). Dates are UTC dates of the event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount
from tillroll.operators.events import keep_rows
from tillroll.schemas import FACT_COLUMNS, INVENTORY, ORDER, USER_ACTIVITY


ORDER_SOURCE = [
    "order_id", "customer_id", "event_date", "event_time", "status", "street", "city", "country",
    "total_amount", "items",
]
INVENTORY_SOURCE = [
    "inventory_id", "product_id", "warehouse_id", "quantity_change", "reason", "event_date", "event_time",
]
ACTIVITY_SOURCE = [
    "user_id", "session_id", "platform", "activity_type", "ip_address", "user_agent", "event_date",
    "event_time",
]
SOURCE_COLUMNS = {ORDER: ORDER_SOURCE, INVENTORY: INVENTORY_SOURCE, USER_ACTIVITY: ACTIVITY_SOURCE}


def _valid(classified: DataFrame, route: str, *extra: str) -> DataFrame:
    cols = SOURCE_COLUMNS[route] + list(extra)
    return keep_rows(classified, (F.col("route") == route) & F.col("valid"), cols)


def _header_columns():
    return [
        F.col("order_id"),
        F.col("customer_id"),
        F.col("event_date").alias("order_date"),
        F.col("event_time").alias("order_ts"),
        F.col("status"),
        F.col("street").alias("shipping_address_street"),
        F.col("city").alias("shipping_address_city"),
        F.col("country").alias("shipping_address_country"),
        F.col("total_amount"),
    ]


def fact_order_header(classified: DataFrame) -> DataFrame:
    """One row per valid order message; status updates add rows."""
    return _valid(classified, ORDER).select(*_header_columns())


def _order_lines(classified: DataFrame, *keep: str) -> DataFrame:
    orders = _valid(classified, ORDER, *keep).select(*_header_columns(), "items", *keep)
    lines = orders.select("*", F.explode("items").alias("it")).drop("items")
    return lines.select(
        "*",
        F.col("it.product_id").alias("product_id"),
        F.col("it.product_name").alias("product_name"),
        F.col("it.quantity").alias("quantity"),
        F.col("it.price").alias("price"),
        line_amount(F.col("it.quantity"), F.col("it.price")).alias("line_amount"),
    ).drop("it")


def fact_order_item(classified: DataFrame) -> DataFrame:
    """One row per item of each valid order; total_amount is the line amount."""
    lines = _order_lines(classified).drop("total_amount").withColumnRenamed("line_amount", "total_amount")
    return lines.select(*FACT_COLUMNS["fact_order_item"])


def fact_order(classified: DataFrame) -> DataFrame:
    """Header columns repeated on each item line, plus item_amount."""
    lines = _order_lines(classified).withColumnRenamed("line_amount", "item_amount")
    return lines.select(*FACT_COLUMNS["fact_order"])


def fact_inventory(classified: DataFrame) -> DataFrame:
    """One row per valid stock movement."""
    rows = _valid(classified, INVENTORY).withColumnsRenamed({"event_time": "event_timestamp"})
    return rows.select(*FACT_COLUMNS["fact_inventory"])


def fact_user_activity(classified: DataFrame) -> DataFrame:
    """One row per conforming user activity event."""
    rows = _valid(classified, USER_ACTIVITY).withColumnsRenamed({"event_time": "event_timestamp"})
    return rows.select(*FACT_COLUMNS["fact_user_activity"])


FACT_MODELS = {
    "fact_order_header": fact_order_header,
    "fact_order_item": fact_order_item,
    "fact_order": fact_order,
    "fact_inventory": fact_inventory,
    "fact_user_activity": fact_user_activity,
}
