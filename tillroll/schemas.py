"""Schemas, key sets, rule texts and table layouts of the retail event model."""

from __future__ import annotations

from pyspark.sql import types as T

# The landed bus message, declared so nothing is inferred.
BUS_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("delivery_attempt", T.IntegerType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

MONEY = T.DecimalType(27, 9)
MONEY_SUM = T.DecimalType(38, 9)
MONEY_SQL = "decimal(27,9)"

# Event types with their own route.
ORDER, INVENTORY, USER_ACTIVITY = "order", "inventory", "user_activity"
KNOWN_TYPES = (ORDER, INVENTORY, USER_ACTIVITY)
UNKNOWN, MALFORMED = "unknown", "malformed"

# Top-level keys each event type must carry, no more and no fewer.
ORDER_KEYS = (
    "event_type", "order_id", "customer_id", "order_date", "status",
    "shipping_address", "items", "total_amount",
)
INVENTORY_KEYS = (
    "event_type", "inventory_id", "product_id", "warehouse_id",
    "quantity_change", "reason", "timestamp",
)
USER_ACTIVITY_KEYS = (
    "event_type", "user_id", "session_id", "platform", "activity_type",
    "ip_address", "user_agent", "timestamp",
)
EVENT_KEYS = {ORDER: ORDER_KEYS, INVENTORY: INVENTORY_KEYS, USER_ACTIVITY: USER_ACTIVITY_KEYS}

# Keys every order item and the shipping address must hold (extra keys allowed).
ITEM_KEYS = ("product_id", "product_name", "quantity", "price")
ADDRESS_KEYS = ("street", "city", "country")

# Business rule value sets, in the order the messages print them.
VALID_STATUSES = ("pending", "processing", "shipped", "delivered")
VALID_REASONS = ("restock", "sale", "return", "damage")
QUANTITY_CHANGE_LIMIT = 100  # valid movements satisfy -100 < q < 100

# Error texts carried in envelopes: status, total, reason, range, unknown type.
E_STATUS = (
    "Value of field 'status' is not in set of valid states: "
    "{'pending', 'processing', 'shipped', 'delivered'}."
)
E_TOTAL = "Value of field 'total_amount' != sum(price * quantity) for all items."
E_REASON = (
    "Value of field 'reason' is not in set of valid reasons: "
    "{'restock', 'sale', 'return', 'damage'}."
)
E_RANGE = "Value of field 'quantity_change' is not within range [-100, 100]"
E_UNKNOWN = "Value of 'event_type' is unknown."

# Texts for rejections found before the business rules.
E_NOT_UTF8 = "Payload is not valid UTF-8."
E_NOT_OBJECT = "Payload is not a single JSON object."
E_NO_TIME = "Event has no usable event time."
E_SCHEMA = "Event does not conform to the schema of its type."

# Fact tables: columns in declared order, partition column, cluster keys.
FACT_COLUMNS = {
    "fact_order_header": [
        "order_id", "customer_id", "order_date", "order_ts", "status",
        "shipping_address_street", "shipping_address_city",
        "shipping_address_country", "total_amount",
    ],
    "fact_order_item": [
        "order_id", "order_date", "order_ts", "product_id", "product_name",
        "quantity", "price", "total_amount",
    ],
    "fact_order": [
        "order_id", "customer_id", "order_date", "order_ts", "status",
        "shipping_address_street", "shipping_address_city",
        "shipping_address_country", "total_amount", "product_id",
        "product_name", "quantity", "price", "item_amount",
    ],
    "fact_inventory": [
        "inventory_id", "product_id", "warehouse_id", "quantity_change",
        "reason", "event_date", "event_timestamp",
    ],
    "fact_user_activity": [
        "user_id", "session_id", "platform", "activity_type", "ip_address",
        "user_agent", "event_date", "event_timestamp",
    ],
}
FACT_DATE_COLUMN = {
    "fact_order_header": "order_date",
    "fact_order_item": "order_date",
    "fact_order": "order_date",
    "fact_inventory": "event_date",
    "fact_user_activity": "event_date",
}
FACT_CLUSTER_KEYS = {
    "fact_order_header": ["shipping_address_country", "status"],
    "fact_order_item": ["product_id"],
    "fact_order": ["customer_id", "order_id"],
    "fact_inventory": ["product_id", "reason"],
    "fact_user_activity": ["user_id", "session_id"],
}
FACT_TABLES = tuple(FACT_COLUMNS)
