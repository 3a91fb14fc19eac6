"""Approximate dashboards: mergeable sketches with bounded memory per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import facts
from tillroll.operators.orders import current_orders
from tillroll.plans.events import classified_events

# HyperLogLog++ relative standard deviation (about 16 KB of registers per group).
DISTINCT_RSD = 0.01
# DataSketches HLL precision: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000
# Products a frequent-items sketch follows at a time; its error is a few lines in this many.
SKETCH_ITEMS = 10_000


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per shipping country (HyperLogLog++)."""
    header = facts.fact_order_header(classified_events(spark, data_dir))
    return header.groupBy("shipping_address_country").agg(
        F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).cast("double").alias("customers")
    )


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily distinct signed-in users from mergeable HLL sketches.

    Sketches are built per (day, platform) and unioned per day, the same
    merge a dashboard uses to combine stored daily or per-platform sketches.
    """
    act = facts.fact_user_activity(classified_events(spark, data_dir))
    per_platform = act.groupBy("event_date", "platform").agg(
        F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch")
    )
    per_day = per_platform.groupBy("event_date").agg(F.hll_union_agg("sketch").alias("sketch"))
    return per_day.select("event_date", F.hll_sketch_estimate("sketch").cast("double").alias("users"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of current order values per shipping country."""
    cur = current_orders(classified_events(spark, data_dir))
    value = F.col("total_amount").cast("double")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = cur.groupBy("shipping_address_country").agg(F.count("*").alias("orders"), q.alias("q"))
    return agg.select(
        "shipping_address_country", "orders",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_top_products(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Heavy-hitter products by order lines.

    One pass keeps a frequent-items sketch of fixed size per split and merges
    the sketches. Products estimated at three quarters of ``support`` or more
    are reported; the sketch's error is far below the remaining quarter, so
    every product at ``support`` is there and none below half of it.
    """
    items = facts.fact_order_item(classified_events(spark, data_dir))
    least = 0.75 * support
    top = items.agg(
        F.count("*").alias("lines"),
        F.expr(f"approx_top_k(product_id, {math.ceil(1 / least)}, {SKETCH_ITEMS})").alias("top"),
    )
    return top.select("lines", F.inline("top")).where(F.col("count") >= least * F.col("lines")).select(
        F.col("item").alias("product_id"), F.col("count").alias("est_lines")
    )
