"""Exact decimal money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import MONEY_SQL

def line_amount(quantity: Column, price: Column) -> Column:
    """quantity x price rounded to cents, half to even, in exact decimals.

    Any quantity multiplies exactly with a price under a billion, and smaller
    ones with any price. Null if the amount does not fit the money type.
    """
    # Both products have type decimal(38,9), the widest that keeps every digit.
    usual = quantity.cast("decimal(19,0)") * price.try_cast("decimal(18,9)")
    product = F.coalesce(usual, quantity.try_cast("decimal(10,0)") * price)
    return F.bround(product, 2).try_cast(MONEY_SQL)


def items_total(items: Column) -> Column:
    """Sum of the rounded line amounts of an items array; 0 for an empty array."""
    zero = F.lit(0).cast("decimal(38,9)")
    return F.aggregate(
        items,
        zero,
        lambda acc, it: (acc + line_amount(it["quantity"], it["price"])).cast("decimal(38,9)"),
    )
