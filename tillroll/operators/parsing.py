"""Decode, parse, time, window and route messages.

Each function adds columns to a DataFrame of distinct messages and keeps every
row: nothing is dropped for its content. The JSON text is parsed exactly once
into a VARIANT column ``v``; later steps navigate it. The column expressions
do not depend on the input, so each is built once per process.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import jsonvalue as J
from tillroll.functions.instants import minute_start, to_instant
from tillroll.schemas import KNOWN_TYPES, MALFORMED, UNKNOWN


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Strict UTF-8 decode and single-object JSON parse of ``payload``.

    Adds ``raw`` (decoded text, null for invalid UTF-8), ``v`` (the parsed
    variant, null when the text is not JSON or repeats a key), ``keys`` (the
    top-level keys when the value is an object), ``parsed`` (true only for one
    JSON object) and ``event_type`` (the top-level value when it is a string,
    kept exactly).
    """
    out = messages
    for stage in _parse_stages():
        out = out.withColumns(stage)
    return out


@cache
def _parse_stages() -> list[dict[str, Column]]:
    as_text = F.col("payload").cast("string")
    return [
        {"raw": F.when(F.is_valid_utf8(as_text), as_text)},
        {"v": F.try_parse_json("raw")},
        {"obj": J.as_object(F.col("v"))},
        {"keys": F.map_keys("obj"), "parsed": F.col("obj").isNotNull()},
        {"event_type": F.when(F.col("parsed"), J.text(J.member(F.col("obj"), "event_type")))},
    ]


def with_event_time(parsed: DataFrame) -> DataFrame:
    """Event time from order_date when it is a non-empty string, else timestamp.

    The rule applies to every event before routing. ``event_time`` is the UTC
    instant, null when the text is missing or not an ISO-8601 instant with an
    offset; ``event_date`` is its UTC date.
    """
    event_time, event_date = _time_columns()
    return parsed.withColumn("event_time", event_time).withColumn("event_date", event_date)


@cache
def _time_columns() -> tuple[Column, Column]:
    obj = F.col("obj")
    order_date = J.text(J.member(obj, "order_date"))
    timestamp = J.text(J.member(obj, "timestamp"))
    source = F.when(order_date.isNotNull() & (order_date != ""), order_date).otherwise(timestamp)
    return F.when(F.col("parsed"), to_instant(source)), F.to_date("event_time")


def with_window(timed: DataFrame) -> DataFrame:
    """One-minute tumbling event-time window [start, start + 1 minute)."""
    start = minute_start(F.col("event_time"))
    return timed.withColumn("window_start", start).withColumn(
        "window_end", start + F.expr("INTERVAL 1 MINUTE")
    )


def with_route(timed: DataFrame) -> DataFrame:
    """Exclusive route: malformed, an exact known type, or unknown."""
    route = (
        F.when(~F.col("parsed"), F.lit(MALFORMED))
        .when(F.col("event_type").isin(*KNOWN_TYPES), F.col("event_type"))
        .otherwise(F.lit(UNKNOWN))
    )
    return timed.withColumn("route", route)


def routed_messages(messages: DataFrame) -> DataFrame:
    """Parse, time and route distinct messages in one narrow pass."""
    return with_route(with_event_time(parse_payloads(messages)))
