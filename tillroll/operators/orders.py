"""Order state: each order's current message among its valid status messages.

An order is re-sent as its status moves on (pending, processing, shipped,
delivered) and producers may retry a message under a new id. The current
message of an order is the one published last; ties go to the later status,
then to the greater message id. The reduction is an associative maximum of a
struct led by that ordering, so Spark computes it as a partial aggregate per
split and a final aggregate after one shuffle on order_id, and any batching of
the input gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.events import keep_rows
from tillroll.schemas import ORDER, VALID_STATUSES

HEADER_FIELDS = ["customer_id", "order_date", "status", "total_amount", "shipping_address_country"]


def status_rank(status: Column) -> Column:
    """Position of a status in the order life cycle; unknown statuses rank lowest."""
    rank = F.lit(0)
    for i, s in enumerate(VALID_STATUSES, start=1):
        rank = F.when(status == s, F.lit(i)).otherwise(rank)
    return rank


def order_state_from_valid(classified: DataFrame, *extra: str) -> DataFrame:
    """Valid order messages with their publish time, one row per message; ``extra`` names further columns."""
    cols = [
        "message_id", "publish_ts", "order_id", "customer_id", "event_date", "status",
        "total_amount", "country", *extra,
    ]
    valid = keep_rows(classified, (F.col("route") == ORDER) & F.col("valid"), cols)
    return valid.select(
        "message_id", "publish_ts", "order_id", "customer_id",
        F.col("event_date").alias("order_date"), "status", "total_amount",
        F.col("country").alias("shipping_address_country"), *extra,
    )


def reduce_to_current(messages: DataFrame, *extra: str) -> DataFrame:
    """One row per non-null order_id: the current message's fields plus publish span and count."""
    fields = [*HEADER_FIELDS, *extra]
    keyed = messages.where(F.col("order_id").isNotNull())
    latest = F.max(
        F.struct(
            F.col("publish_ts").alias("publish_ts"),
            status_rank(F.col("status")).alias("status_rank"),
            F.col("message_id").alias("message_id"),
            *[F.col(c).alias(c) for c in fields],
        )
    ).alias("cur")
    agg = keyed.groupBy("order_id").agg(
        latest,
        F.min("publish_ts").alias("first_published"),
        F.max("publish_ts").alias("last_published"),
        F.count("*").alias("messages"),
    )
    return agg.select(
        "order_id",
        *[F.col(f"cur.{c}").alias(c) for c in fields],
        F.col("cur.message_id").alias("message_id"),
        "first_published", "last_published", "messages",
    )


def current_orders(classified: DataFrame, *extra: str) -> DataFrame:
    """Each non-null order once, at its current valid message.

    The reduction carries its columns through a shuffle, so ``items`` comes
    only to those who name it in ``extra``.
    """
    return reduce_to_current(order_state_from_valid(classified, *extra), *extra)
