"""Order, product, stock and customer analytics over the fact models.

Aggregations are plain ``groupBy`` aggregates: Spark computes partial
aggregates before the shuffle, so a hot product or customer costs one partial
row per input split, not one row per event. Where two facts meet, each side is
aggregated to the join key first, so the join never multiplies sums and the
shuffled sides are as small as the key space. Dimensions are joined with
plain equi-joins; Spark broadcasts them only while their measured size stays
under the broadcast threshold and falls back to a sort-merge join beyond it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount
from tillroll.operators import facts
from tillroll.operators.events import keep_rows
from tillroll.operators.orders import current_orders, order_state_from_valid
from tillroll.plans.customers import current_customers
from tillroll.plans.events import classified_events
from tillroll.schemas import INVENTORY, ORDER, USER_ACTIVITY
from tillroll.session import materialize
from tillroll.sources.dims import read_dim_product, read_dim_warehouse

MONEY_SUM = "decimal(38,9)"

# The sample date of the delivered-orders report and the fact scan.
REPORT_DATE = dt.date(2026, 5, 10)
# The reference day from which recency is measured.
RECENCY_AS_OF = dt.date(2026, 5, 29)


def _sum_money(col: str) -> F.Column:
    return F.sum(F.col(col).cast(MONEY_SUM)).cast(MONEY_SUM)


def delivered_orders_by_country_of(header: DataFrame, date: dt.date = REPORT_DATE) -> DataFrame:
    delivered = header.where((F.col("order_date") == F.lit(date)) & (F.col("status") == "delivered"))
    return (
        delivered.groupBy("shipping_address_country")
        .agg(F.count("*").alias("delivered_orders"))
        .orderBy(F.col("shipping_address_country").asc_nulls_first())
    )


def delivered_orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered order-header rows per shipping country on the report date."""
    header = facts.fact_order_header(classified_events(spark, data_dir))
    return delivered_orders_by_country_of(header)


def product_sales_of(items: DataFrame) -> DataFrame:
    return (
        items.groupBy("product_id")
        .agg(
            F.max("product_name").alias("product_name"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("total_items_sold"),
            _sum_money("total_amount").alias("total_revenue"),
        )
        .orderBy(F.col("product_id").asc_nulls_first())
    )


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: distinct orders, units and revenue over all stored order lines."""
    return product_sales_of(facts.fact_order_item(classified_events(spark, data_dir)))


def customer_sales_of(orders: DataFrame, names: DataFrame) -> DataFrame:
    """``orders`` is the wide order fact, ``names`` has one row (customer_id, customer_name) per customer."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        _sum_money("item_amount").alias("total_revenue"),
    )
    joined = per_customer.join(names, "customer_id", "left")
    return joined.select("customer_id", "customer_name", "orders", "total_revenue").orderBy(
        F.col("customer_id").asc_nulls_first()
    )


def customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: current name, distinct orders and line revenue from the wide fact."""
    names = current_customers(spark, data_dir, ["customer_name"]).select("customer_id", "customer_name")
    return customer_sales_of(facts.fact_order(classified_events(spark, data_dir)), names)


def product_returns_of(inventory: DataFrame) -> DataFrame:
    returns = inventory.where(F.col("reason") == "return")
    return (
        returns.groupBy("product_id")
        .agg(F.sum("quantity_change").alias("n_returns"))
        .orderBy(F.desc("n_returns"), F.col("product_id").asc_nulls_first())
    )


def product_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by units returned to stock."""
    return product_returns_of(facts.fact_inventory(classified_events(spark, data_dir)))


def revenue_by_country_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows and revenue per shipping country and status."""
    header = facts.fact_order_header(classified_events(spark, data_dir))
    return header.groupBy("shipping_address_country", "status").agg(
        F.count("*").alias("orders"), _sum_money("total_amount").alias("revenue")
    )


def stock_movements_of(inv: DataFrame) -> DataFrame:
    def by_reason(reason: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("reason") == reason, F.col("quantity_change"))), F.lit(0))

    return inv.groupBy("product_id").agg(
        by_reason("restock").cast("bigint").alias("restocked"),
        by_reason("sale").cast("bigint").alias("sold"),
        by_reason("return").cast("bigint").alias("returned"),
        by_reason("damage").cast("bigint").alias("damaged"),
        F.sum("quantity_change").alias("on_hand"),
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: signed units per reason and net stock from zero."""
    return stock_movements_of(facts.fact_inventory(classified_events(spark, data_dir)))


def product_sales_vs_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold beside net stock movement per sold product, each side summed on its own.

    Order lines and stock movements are read in one pass over the classified
    events and co-grouped by product in one partially aggregated shuffle:
    ``units_sold`` sums only line quantities and ``on_hand`` only movements
    (null when the product has none), so no raw rows are ever paired and no
    sum is multiplied. Null product ids form their own group.
    """
    rows = keep_rows(
        classified_events(spark, data_dir),
        F.col("route").isin(ORDER, INVENTORY) & F.col("valid"),
        ["route", "items", "product_id", "quantity_change"],
    )
    nothing = F.lit(None).cast("bigint")
    contributions = F.when(
        F.col("route") == ORDER,
        F.transform(
            "items",
            lambda it: F.struct(
                it["product_id"].alias("pid"), it["quantity"].alias("sold"), nothing.alias("change"),
                F.lit(True).alias("line"),
            ),
        ),
    ).otherwise(
        F.array(F.struct(
            F.col("product_id").alias("pid"), nothing.alias("sold"), F.col("quantity_change").alias("change"),
            F.lit(False).alias("line"),
        ))
    )
    per_product = rows.select(F.inline(contributions)).groupBy(F.col("pid").alias("product_id")).agg(
        F.sum("sold").alias("units_sold"), F.sum("change").alias("on_hand"), F.max("line").alias("has_lines")
    )
    return per_product.where("has_lines").select("product_id", "units_sold", "on_hand")


def customer_orders_vs_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordering customer: orders and revenue beside sessions and actions.

    Order lines and user actions are read in one pass and co-grouped by
    customer (an action's user id is its customer id); each measure reads
    only its own side, so the result equals aggregating each side before a
    join, with one shuffle and no join.
    """
    rows = keep_rows(
        classified_events(spark, data_dir),
        F.col("route").isin(ORDER, USER_ACTIVITY) & F.col("valid"),
        ["route", "items", "order_id", "customer_id", "user_id", "session_id"],
    )
    no_text = F.lit(None).cast("string")
    no_money = F.lit(None).cast(MONEY_SUM)
    contributions = F.when(
        F.col("route") == ORDER,
        F.transform(
            "items",
            lambda it: F.struct(
                F.col("customer_id").alias("cid"), F.col("order_id").alias("order_id"),
                line_amount(it["quantity"], it["price"]).cast(MONEY_SUM).alias("amount"),
                no_text.alias("session_id"), F.lit(0).alias("action"), F.lit(True).alias("line"),
            ),
        ),
    ).otherwise(
        F.array(F.struct(
            F.col("user_id").alias("cid"), no_text.alias("order_id"), no_money.alias("amount"),
            F.col("session_id").alias("session_id"), F.lit(1).alias("action"), F.lit(False).alias("line"),
        ))
    )
    keyed = rows.select(F.inline(contributions)).where(F.col("cid").isNotNull())
    per_customer = keyed.groupBy(F.col("cid").alias("customer_id")).agg(
        F.count_distinct("order_id").alias("orders"),
        _sum_money("amount").alias("revenue"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("action").cast("bigint").alias("actions"),
        F.max("line").alias("has_lines"),
    )
    return per_customer.where("has_lines").select("customer_id", "orders", "revenue", "sessions", "actions")


def items_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with the catalogue attributes of its product."""
    items = facts.fact_order_item(classified_events(spark, data_dir))
    catalogue = read_dim_product(spark, data_dir).select(
        "product_id", F.col("product_name").alias("catalogue_name"), "brand", "category",
        "list_price", "is_active",
    )
    joined = items.join(catalogue, "product_id", "left")
    return joined.select(
        "order_id", "order_date", "product_id", "product_name", "quantity", "price",
        "total_amount", "catalogue_name", "brand", "category", "list_price", "is_active",
    )


def activity_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user action with the current attributes of its customer.

    The current customers are stored first: adaptive execution splits a hot
    user, or the many actions without one, only if both sides of the join come
    straight from a shuffle.
    """
    act = facts.fact_user_activity(classified_events(spark, data_dir))
    cust = materialize(current_customers(spark, data_dir, ["customer_name", "segment", "country"]).select(
        F.col("customer_id").alias("user_id"), "customer_name", "segment", "country"
    ), "current_customers")
    joined = act.join(cust, "user_id", "left")
    return joined.select(
        "user_id", "session_id", "platform", "activity_type", "event_timestamp",
        "customer_name", "segment", "country",
    )


def warehouse_stock_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net stock per warehouse against its capacity."""
    inv = facts.fact_inventory(classified_events(spark, data_dir))
    held = inv.groupBy("warehouse_id").agg(
        F.sum("quantity_change").alias("on_hand"), F.count("*").alias("movements")
    )
    wh = read_dim_warehouse(spark, data_dir).select("warehouse_id", "country", "capacity_units")
    joined = held.join(wh, held["warehouse_id"].eqNullSafe(wh["warehouse_id"]), "full")
    cap = F.col("capacity_units")
    return joined.select(
        F.coalesce(held["warehouse_id"], wh["warehouse_id"]).alias("warehouse_id"),
        "country",
        "capacity_units",
        F.coalesce("on_hand", F.lit(0)).cast("bigint").alias("on_hand"),
        F.coalesce("movements", F.lit(0)).cast("bigint").alias("movements"),
        F.when(cap.isNotNull() & (cap != 0), F.coalesce("on_hand", F.lit(0)) / cap.cast("double")).alias(
            "utilisation"
        ),
    )


def stock_level_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closing stock per product and warehouse as a running total.

    Movements are first reduced to one row per pair and day; the running sum
    then runs over days only, so a hot product's window holds one row per day
    with movements, not one per movement.
    """
    inv = facts.fact_inventory(classified_events(spark, data_dir))
    daily = inv.groupBy("product_id", "warehouse_id", "event_date").agg(
        F.sum("quantity_change").alias("day_change")
    )
    w = (
        Window.partitionBy("product_id", "warehouse_id")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("closing_level", F.sum("day_change").over(w))


def daily_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net daily orders, revenue and deliveries per country, each order once at its current state."""
    cur = current_orders(classified_events(spark, data_dir))
    return cur.groupBy("order_date", "shipping_address_country").agg(
        F.count("*").alias("orders"),
        _sum_money("total_amount").alias("revenue"),
        F.count(F.when(F.col("status") == "delivered", 1)).alias("delivered"),
    )


def top_products_daily(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k products with the highest line revenue per order date."""
    items = facts.fact_order_item(classified_events(spark, data_dir)).where(F.col("product_id").isNotNull())
    per_day = items.groupBy("order_date", "product_id").agg(_sum_money("total_amount").alias("revenue"))
    w = Window.partitionBy("order_date").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = per_day.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("order_date", "rank", "product_id", "revenue")


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue by category and country, with category subtotals and a grand total."""
    wide = facts.fact_order(classified_events(spark, data_dir))
    cats = read_dim_product(spark, data_dir).select("product_id", "category")
    lines = wide.join(cats, "product_id", "left")
    rolled = lines.rollup("category", "shipping_address_country").agg(
        F.count("*").alias("lines"),
        _sum_money("item_amount").alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "category").otherwise("total")
    return rolled.select(level.alias("level"), "category", "shipping_address_country", "lines", "revenue")


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold in orders that the catalogue does not know."""
    items = facts.fact_order_item(classified_events(spark, data_dir))
    known = read_dim_product(spark, data_dir).select("product_id")
    orphans = items.join(known, "product_id", "left_anti")
    return orphans.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    ).select("product_id", "product_name", "lines", "orders")


def customer_rfm(spark: SparkSession, data_dir: str, as_of: dt.date = RECENCY_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per ordering customer, from net orders."""
    cur = current_orders(classified_events(spark, data_dir)).where(F.col("customer_id").isNotNull())
    per = cur.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count("*").alias("frequency"),
        _sum_money("total_amount").alias("monetary"),
    )
    return per.select(
        "customer_id", "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("recency_days"),
        "frequency", "monetary",
    )


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from an order's first pending message to its first delivered message."""
    state = order_state_from_valid(classified_events(spark, data_dir))
    firsts = state.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "pending", F.col("publish_ts"))).alias("pending_ts"),
        F.min(F.when(F.col("status") == "delivered", F.col("publish_ts"))).alias("delivered_ts"),
    )
    both = firsts.where(F.col("pending_ts").isNotNull() & F.col("delivered_ts").isNotNull())
    hours = (F.unix_micros("delivered_ts") - F.unix_micros("pending_ts")) / F.lit(3_600_000_000.0)
    return both.select("order_id", "pending_ts", "delivered_ts", hours.alias("hours"))


def warehouse_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units moved per warehouse and day by reason, beside the warehouse's capacity.

    Signs are kept as sent, so sales and damage are usually negative;
    ``net_change`` sums every valid movement of the day.
    """
    inv = facts.fact_inventory(classified_events(spark, data_dir))

    def by_reason(reason: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("reason") == reason, F.col("quantity_change"))), F.lit(0))

    daily = inv.groupBy("warehouse_id", "event_date").agg(
        by_reason("restock").cast("bigint").alias("restocked"),
        by_reason("sale").cast("bigint").alias("sold"),
        by_reason("return").cast("bigint").alias("returned"),
        by_reason("damage").cast("bigint").alias("damaged"),
        F.sum("quantity_change").alias("net_change"),
        F.count("*").alias("movements"),
    )
    wh = read_dim_warehouse(spark, data_dir).select("warehouse_id", "warehouse_name", "capacity_units")
    return daily.join(wh, "warehouse_id", "left")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net order revenue per signup-month cohort and months since signup, cumulated.

    Cohorts are the signup months of the current customer rows; each order
    counts once at its current state, in the month of its order date. Orders
    are first summed per customer and month, so the join with the customer
    dimension sees one row per customer and month however many orders a
    customer places. Orders of customers the dimension does not know have no
    cohort and are left out. ``value_per_customer`` is the cumulative revenue
    divided by the cohort's size.
    """
    cur = current_orders(classified_events(spark, data_dir)).where(F.col("customer_id").isNotNull())
    per_month = cur.groupBy("customer_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("*").alias("orders"), _sum_money("total_amount").alias("revenue")
    )
    cohorts = current_customers(spark, data_dir, ["signup_date"]).select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    joined = per_month.join(cohorts, "customer_id")
    offset = F.months_between("order_month", "cohort_month").cast("int")
    monthly = joined.groupBy("cohort_month", offset.alias("months_since_signup")).agg(
        F.count("*").alias("ordering_customers"),
        F.sum("orders").alias("orders"),
        _sum_money("revenue").alias("revenue"),
    )
    upto = (
        Window.partitionBy("cohort_month")
        .orderBy("months_since_signup")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    curve = monthly.join(sizes, "cohort_month").withColumn(
        "cumulative_revenue", F.sum("revenue").over(upto).cast(MONEY_SUM)
    )
    return curve.select(
        "cohort_month", "months_since_signup", "cohort_customers", "ordering_customers", "orders",
        "revenue", "cumulative_revenue",
        (F.col("cumulative_revenue") / F.col("cohort_customers")).cast(MONEY_SUM).alias("value_per_customer"),
    )
