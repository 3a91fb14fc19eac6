"""As-of join: for each order the customer's last action up to the moment of ordering.

A customer's actions and orders are put in order minute by minute, so one very
busy account is spread over many tasks. An order that finds no earlier action
in its own minute takes the last one of the minutes before, which are one row
each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def last_action_before(orders: DataFrame, actions: DataFrame) -> DataFrame:
    """``orders`` with ``action``: the customer's last action at or before ``order_ts``, or null.

    ``orders`` has customer_id and order_ts; ``actions`` has user_id,
    event_timestamp, session_id and platform. Of actions at the same time the
    greater session_id counts, then the greater platform, null the least.
    Orders without a customer have no action.
    """
    order = F.struct(*orders.columns)
    action = F.struct("event_timestamp", "session_id", "platform")
    none = lambda df, column: F.lit(None).cast(df.select(column.alias("x")).schema["x"].dataType)
    rows = materialize(
        orders.select(F.col("customer_id").alias("who"), F.col("order_ts").alias("at"), order.alias("order"), none(actions, action).alias("action"))
        .union(actions.where(F.col("user_id").isNotNull()).select("user_id", "event_timestamp", none(orders, order), action))
        .withColumn("minute", F.date_trunc("minute", "at")), "orders_and_actions")
    # Equal times share a frame, so an action counts for an order at the very same moment.
    so_far = Window.partitionBy("who", "minute").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = rows.where(F.col("who").isNotNull())
    in_minute = known.withColumn("action", F.max("action").over(so_far)).where(F.col("order").isNotNull())
    earlier = Window.partitionBy("who").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = known.groupBy("who", "minute").agg(F.max("action").alias("last")).select(
        "who", "minute", F.max("last").over(earlier).alias("before"))
    found = in_minute.join(before, ["who", "minute"]).select("order.*", F.coalesce("action", "before").alias("action"))
    return found.union(rows.where(F.col("who").isNull()).select("order.*", "action"))
