"""Jobs that look for misuse: people with several accounts, and refunds that fit no order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import jsonvalue as J
from tillroll.operators.components import connected_components
from tillroll.operators.events import keep_rows
from tillroll.operators.facts import fact_user_activity
from tillroll.operators.orders import current_orders
from tillroll.plans.events import classified_events
from tillroll.schemas import MONEY_SQL, ORDER, UNKNOWN
from tillroll.session import materialize


def linked_accounts_of(activity: DataFrame) -> DataFrame:
    """Groups of accounts that were active with the same address and browser on the same day.

    Links carry on from account to account. Each account is linked to the
    least account of its device and day, not to all others, so a device
    shared by a million accounts brings a million links.
    """
    device = ["ip_address", "user_agent", "event_date"]
    seen = materialize(activity.select("user_id", *device).dropna(
        subset=["user_id", "ip_address", "user_agent"]).distinct(), "devices_of_accounts")
    least = seen.groupBy(*device).agg(F.min("user_id").alias("least"), F.count("*").alias("users")).where("users > 1")
    groups = connected_components(seen.join(least, device).select("user_id", "least"), "user_id", "least")
    users = seen.select("user_id").distinct()
    placed = materialize(users.join(groups, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("component", "user_id").alias("group_id")), "account_groups")
    return placed.join(placed.groupBy("group_id").agg(F.count("*").alias("accounts")), "group_id").select("user_id", "group_id", "accounts")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active account with its group of linked accounts and the group's size."""
    return linked_accounts_of(fact_user_activity(classified_events(spark, data_dir)))


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds per order beside the order's total, with a verdict: ``no order``, ``too high`` or ``ok``.

    Ingestion rejects refunds as events of an unknown type; they are read from
    there. A refund that was sent again counts once, at its latest message; one
    without a refund id counts by its message. Amounts that are no money add 0.
    """
    order_columns = ["route", "valid", "message_id", "publish_ts", "order_id", "customer_id", "event_date", "status", "total_amount", "country"]
    is_refund = (F.col("route") == UNKNOWN) & (F.col("event_type") == "refund")
    rows = keep_rows(classified_events(spark, data_dir), ((F.col("route") == ORDER) & F.col("valid")) | is_refund, [*order_columns, "v"])
    refund = rows.withColumn("refund", F.when(F.col("route") == UNKNOWN, J.as_object(F.col("v"))))
    part = lambda key: J.member(F.col("refund"), key)
    money = F.when(J.is_number(part("amount")) | J.is_string(part("amount")), F.try_variant_get(part("amount"), "$", MONEY_SQL))
    events = materialize(refund.select(
        *order_columns, J.text(part("refund_id")).alias("refund_id"), J.text(part("order_id")).alias("refunded_order"), money.alias("amount")),
        "orders_and_refunds")
    latest = F.max(F.struct("publish_ts", "message_id", "refunded_order", "amount")).alias("last")
    own = F.when(F.col("refund_id").isNull(), F.col("message_id"))
    refunds = events.where(F.col("route") == UNKNOWN).groupBy("refund_id", own.alias("own")).agg(latest)
    per_order = refunds.groupBy(F.col("last.refunded_order").alias("refunded_order")).agg(
        F.count("*").alias("refunds"), F.coalesce(F.sum(F.col("last.amount").cast("decimal(38,9)")), F.lit(0)).cast("decimal(38,9)").alias("refunded"))
    orders = current_orders(events).select("order_id", "status", F.col("total_amount").alias("order_total"))
    verdict = F.when(F.col("order_id").isNull(), "no order").when(F.col("refunded") > F.col("order_total"), "too high").otherwise("ok")
    return per_order.join(orders, F.col("refunded_order") == F.col("order_id"), "left").select(
        F.col("refunded_order").alias("order_id"), "refunds", "refunded", "order_total", "status", verdict.alias("verdict"))
