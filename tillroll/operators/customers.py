"""Customer dimension versions: the current row and the validity history.

The export holds one row per customer version; rows equal in customer_id and
updated_ts are copies. Both reductions group by customer, whose version count
is tiny, so no group can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ["customer_name", "segment", "country", "signup_date"]


def current_customer_rows(dim_customer: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """One row per customer from its latest version, with the number of versions.

    ``attributes`` limits the carried columns (default all), so the scan reads
    only what the caller needs.
    """
    attrs = list(attributes) if attributes is not None else ATTRIBUTES
    latest = F.max(F.struct("updated_ts", *attrs)).alias("cur")
    agg = dim_customer.groupBy("customer_id").agg(
        latest, F.count_distinct("updated_ts").alias("versions")
    )
    return agg.select(
        "customer_id", *[F.col(f"cur.{c}").alias(c) for c in attrs],
        F.col("cur.updated_ts").alias("updated_ts"), "versions",
    )


def customer_history(dim_customer: DataFrame) -> DataFrame:
    """Type-2 history: one row per version with [valid_from, valid_to) and is_current."""
    versions = dim_customer.dropDuplicates(["customer_id", "updated_ts"])
    w = Window.partitionBy("customer_id").orderBy("updated_ts")
    nxt = F.lead("updated_ts").over(w)
    out = versions.withColumn("valid_to", nxt)
    return out.select(
        "customer_id", "customer_name", "segment", "country",
        F.col("updated_ts").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
