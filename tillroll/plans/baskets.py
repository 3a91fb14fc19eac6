"""Market-basket analysis over net orders.

A basket is an order's set of distinct product ids at its current message,
so status updates and producer retries never count an order twice.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.orders import current_orders
from tillroll.plans.events import classified_events
from tillroll.session import materialize

ITEMSET_SUPPORT = 0.005
RULE_MIN_CONFIDENCE = 0.2
PAIR_MIN_ORDERS = 3


def baskets_of(current: DataFrame) -> DataFrame:
    """order_id -> sorted array of distinct non-null product ids (empty allowed)."""
    ids = F.filter(F.transform("items", lambda it: it["product_id"]), lambda p: p.isNotNull())
    return current.select("order_id", F.array_sort(F.array_distinct(ids)).alias("items"))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets_of(current_orders(classified_events(spark, data_dir), "items"))


def stored_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baskets written once, for jobs that count them and then mine them."""
    return materialize(baskets(spark, data_dir), "baskets")


def basket_pair_counts_of(b: DataFrame, min_orders: int = PAIR_MIN_ORDERS) -> DataFrame:
    """Orders holding each unordered product pair, for pairs in at least ``min_orders`` orders."""
    # Baskets are sorted, so each product pairs with those after it.
    pairs = b.select("items", F.posexplode("items").alias("i", "product_a")).select(
        "product_a", F.explode(F.expr("slice(items, i + 2, size(items))")).alias("product_b")
    )
    counted = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    return counted.where(F.col("orders") >= min_orders)


def basket_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many net orders contain each product pair (pairs in at least three orders)."""
    return basket_pair_counts_of(baskets(spark, data_dir))


def _min_support_for(total: int, support: float) -> float:
    """A support fraction whose ceil(fraction x total) is the exact count threshold."""
    threshold = max(1, -(-int(round(support * 1_000_000)) * total // 1_000_000))
    return (threshold - 0.5) / total


def frequent_itemsets_of(b: DataFrame, support: float = ITEMSET_SUPPORT) -> DataFrame:
    """Every product set in at least ``support`` of all baskets, by parallel FP-growth."""
    total = b.count()
    if total == 0:
        return b.sparkSession.createDataFrame([], "items array<string>, size int, baskets bigint")
    model = FPGrowth(itemsCol="items", minSupport=_min_support_for(total, support)).fit(b.select("items"))
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").alias("baskets"),
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_itemsets_of(stored_baskets(spark, data_dir))


def association_rules_of(itemsets: DataFrame, total: int, min_confidence: float = RULE_MIN_CONFIDENCE) -> DataFrame:
    """Rules S minus c -> c for every frequent S of size >= 2, with confidence and lift."""
    big = itemsets.where(F.col("size") >= 2)
    cand = big.select(
        "items", F.col("baskets").alias("n_s"), F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("n_a"))
    cons = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("baskets").alias("n_c")
    )
    rules = cand.join(ante, "antecedent").join(cons, "consequent")
    b = F.lit(float(total))
    out = rules.select(
        "antecedent", "consequent",
        (F.col("n_s") / b).alias("support"),
        (F.col("n_s") / F.col("n_a")).alias("confidence"),
        ((F.col("n_s") / F.col("n_a")) / (F.col("n_c") / b)).alias("lift"),
    )
    return out.where(F.col("confidence") >= min_confidence)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules 'customers who buy these also buy that' from the frequent itemsets."""
    b = stored_baskets(spark, data_dir)
    total = b.count()
    # The rules join the itemsets with themselves twice; stored, they are mined once.
    return association_rules_of(materialize(frequent_itemsets_of(b), "itemsets"), total)
