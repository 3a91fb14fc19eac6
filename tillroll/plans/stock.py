"""Jobs about the goods in the warehouses: how long they have been there, and where they are needed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.facts import fact_inventory
from tillroll.plans.events import classified_events
from tillroll.sources.dims import read_dim_product

#: The day after the last business date of the movements.
AS_OF = dt.date(2026, 5, 29)
#: Days of sales that a warehouse should hold.
COVER_DAYS = 14


def stock_age_of(movements: DataFrame, products: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Units still in stock per product, warehouse and the date they arrived, with their age and value.

    The oldest units leave first, so what is left are the latest arrivals.
    Movements are summed per date before dates are compared, so a busy product
    brings one row per warehouse and date.
    """
    pair = ["product_id", "warehouse_id"]
    daily = movements.groupBy(*pair, "event_date").agg(
        F.sum("quantity_change").alias("net"), F.sum(F.greatest("quantity_change", F.lit(0))).alias("arrived"))
    newest = Window.partitionBy(*pair).orderBy(F.desc("event_date"))
    later = F.coalesce(F.sum("arrived").over(newest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = daily.withColumn("units", F.least(F.col("arrived"), F.sum("net").over(Window.partitionBy(*pair)) - later)).where("units > 0")
    prices = products.select(F.col("product_id").alias("priced"), "list_price")
    return left.join(prices, F.col("product_id") == F.col("priced"), "left").select(
        *pair, F.col("event_date").alias("arrived_date"), "units", F.date_diff(F.lit(as_of), "event_date").alias("age_days"),
        (F.col("units") * F.col("list_price")).cast("decimal(38,2)").alias("value"))


def stock_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the stock of each warehouse has been lying there and what it is worth."""
    return stock_age_of(fact_inventory(classified_events(spark, data_dir)), read_dim_product(spark, data_dir))


def restock_plan_of(movements: DataFrame, as_of: dt.date = AS_OF, days: int = COVER_DAYS) -> DataFrame:
    """Units to send between warehouses, or to buy (no sender), so that each can sell for ``days`` more days.

    Per product, the shortages are laid end to end on a line, greatest first,
    and the surpluses on another. Where a piece of one lies over a piece of the
    other, these units are sent. The lines are walked once, so no shortage is
    ever paired with every surplus.
    """
    recent = F.col("event_date").between(F.lit(as_of) - F.expr(f"interval {days} days"), F.lit(as_of) - F.expr("interval 1 day"))
    sold = -F.sum(F.when(recent & (F.col("reason") == "sale"), F.col("quantity_change")).otherwise(0))
    needs = movements.dropna(subset=["product_id", "warehouse_id"]).groupBy("product_id", "warehouse_id").agg(
        (sold - F.sum("quantity_change")).alias("need")).where("need != 0").select(
        "product_id", "warehouse_id", (F.col("need") > 0).alias("short"), F.abs("need").alias("units"))
    line = Window.partitionBy("product_id", "short").orderBy(F.desc("units"), "warehouse_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = needs.withColumn("end", F.sum("units").over(line))
    starts = placed.select("product_id", "short", (F.col("end") - F.col("units")).alias("at"), F.struct("warehouse_id").alias("who"))
    # After the last piece of a line comes nobody.
    nobody = F.struct(F.lit(None).cast("string").alias("warehouse_id"))
    ends = placed.groupBy("product_id", "short").agg(F.max("end").alias("at")).select("product_id", "short", "at", nobody.alias("who"))
    side: Column = F.col("short")
    points = starts.union(ends).groupBy("product_id", "at").agg(
        F.max(F.when(side, F.col("who"))).alias("receiver"), F.max(F.when(~side, F.col("who"))).alias("sender"))
    walk = Window.partitionBy("product_id").orderBy("at")
    pieces = points.select(
        "product_id", F.last("sender", ignorenulls=True).over(walk).alias("sender"),
        F.last("receiver", ignorenulls=True).over(walk).alias("receiver"), (F.lead("at").over(walk) - F.col("at")).alias("units"))
    return pieces.where("receiver.warehouse_id is not null").select(
        "product_id", F.col("sender.warehouse_id").alias("from_warehouse"), F.col("receiver.warehouse_id").alias("to_warehouse"), "units")


def restock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which warehouse sends what to which, and what to buy, to sell for two more weeks."""
    return restock_plan_of(fact_inventory(classified_events(spark, data_dir)))
