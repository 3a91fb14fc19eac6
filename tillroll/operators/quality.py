"""Business rules over typed events, and the valid / invalid split.

Rules are data: a list of (passes, message) pairs per event type, evaluated in
order. A failing row carries one envelope listing every failed rule's message
in rule order; a passing row continues unchanged. Null values fail a rule, they
never slip through as SQL null.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import items_total
from tillroll.schemas import (
    E_RANGE,
    E_REASON,
    E_STATUS,
    E_TOTAL,
    QUANTITY_CHANGE_LIMIT,
    VALID_REASONS,
    VALID_STATUSES,
)


def status_ok() -> Column:
    return F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False))


def expected_total() -> Column:
    return items_total(F.col("items"))


def total_ok() -> Column:
    return F.coalesce(F.col("total_amount") == expected_total(), F.lit(False))


def reason_ok() -> Column:
    return F.coalesce(F.col("reason").isin(*VALID_REASONS), F.lit(False))


def range_ok(inclusive: bool = False) -> Column:
    q, lim = F.col("quantity_change"), QUANTITY_CHANGE_LIMIT
    ok = q.between(-lim, lim) if inclusive else (q > -lim) & (q < lim)
    return F.coalesce(ok, F.lit(False))


def order_rules() -> list[tuple[Column, str]]:
    return [(status_ok(), E_STATUS), (total_ok(), E_TOTAL)]


def inventory_rules(inclusive: bool = False) -> list[tuple[Column, str]]:
    return [(reason_ok(), E_REASON), (range_ok(inclusive), E_RANGE)]


def with_rule_errors(typed: DataFrame, rules: list[tuple[Column, str]]) -> DataFrame:
    """Adds ``errors``: failed rule messages in rule order, empty when all pass."""
    failures = F.array_compact(F.array(*[F.when(~ok, F.lit(msg)) for ok, msg in rules]))
    return typed.withColumn("errors", failures)


def dq_order_status(orders: DataFrame) -> DataFrame:
    checked = orders.withColumn("status_ok", status_ok())
    return checked.select(
        "message_id", "status", "status_ok",
        F.when(~F.col("status_ok"), F.lit(E_STATUS)).alias("error"),
    )


def dq_order_total(orders: DataFrame) -> DataFrame:
    checked = orders.withColumn("expected_total", expected_total())
    checked = checked.withColumn(
        "total_ok", F.coalesce(F.col("total_amount") == F.col("expected_total"), F.lit(False))
    )
    return checked.select(
        "message_id", "total_amount", "expected_total", "total_ok",
        F.when(~F.col("total_ok"), F.lit(E_TOTAL)).alias("error"),
    )


def dq_inventory_reason(movements: DataFrame) -> DataFrame:
    checked = movements.withColumn("reason_ok", reason_ok())
    return checked.select(
        "message_id", "reason", "reason_ok",
        F.when(~F.col("reason_ok"), F.lit(E_REASON)).alias("error"),
    )


def dq_inventory_range(movements: DataFrame, inclusive: bool = False) -> DataFrame:
    checked = movements.withColumn("range_ok", range_ok(inclusive))
    return checked.select(
        "message_id", "quantity_change", "range_ok",
        F.when(~F.col("range_ok"), F.lit(E_RANGE)).alias("error"),
    )


def split_by_rules(typed: DataFrame, rules: list[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows with the typed columns, failing rows with ``errors`` added)."""
    checked = with_rule_errors(typed, rules)
    valid = checked.where(F.size("errors") == 0).drop("errors")
    invalid = checked.where(F.size("errors") > 0)
    return valid, invalid


def with_outcome(typed_all: DataFrame, inclusive_range: bool = False) -> DataFrame:
    """Adds ``errors`` and ``valid`` to every classified message.

    Rejected (non-conforming) rows keep their contract error; conforming orders
    and movements get their failed business rules in order; activity events
    have no rules. ``valid`` is true exactly when ``errors`` is empty.
    """
    errors = _outcome_errors(inclusive_range)
    with_errors = typed_all.withColumn("errors", errors)
    return with_errors.withColumn("valid", F.size("errors") == 0)


@cache
def _outcome_errors(inclusive_range: bool) -> Column:
    route = F.col("route")
    order_failures = F.array_compact(
        F.array(*[F.when(~ok, F.lit(msg)) for ok, msg in order_rules()])
    )
    inventory_failures = F.array_compact(
        F.array(*[F.when(~ok, F.lit(msg)) for ok, msg in inventory_rules(inclusive_range)])
    )
    empty = F.array().cast("array<string>")
    errors = (
        F.when(~F.col("conforms"), F.col("reject_errors"))
        .when(route == "order", order_failures)
        .when(route == "inventory", inventory_failures)
        .otherwise(empty)
    )
    return errors
