"""Row numbers within groups that may be very large.

A plain ``row_number`` window sorts each group inside one task, so a single
hot group (a crawler's endless session) would land on one executor. Here each
group is split into buckets of a time column: the window runs per
(group, bucket), and a small per-bucket count table, summed cumulatively per
group, supplies the offset of each bucket. Rows equal in the ordering columns
always share a bucket, so the numbering equals a whole-group row_number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def row_number_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    bucket: Column,
    out: str = "row_number",
) -> DataFrame:
    """Adds ``out``: 1..n within each group in ``order_cols`` order.

    ``bucket`` must be monotone in the first ordering column (for example the
    minute of a timestamp ordered first). Null group values form their own
    groups, matched null-safely.
    """
    b = "__bucket"
    keys = [*group_cols, b]
    # The input feeds both the numbering and the bucket counts; write it once
    # so a costly input (such as parsed events) is computed a single time.
    keyed = materialize(df.withColumn(b, bucket), "numbering_input")
    counts = keyed.groupBy(*keys).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    local = Window.partitionBy(*keys).orderBy(*order_cols)
    numbered = keyed.withColumn("__local", F.row_number().over(local))
    cond = [numbered[k].eqNullSafe(offsets[k]) for k in keys]
    joined = numbered.join(offsets, cond, "inner")
    result = joined.select(
        *[numbered[c] for c in df.columns],
        (offsets["__offset"] + numbered["__local"]).cast("int").alias(out),
    )
    return result


def nearest_rank_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
    bucket: Column,
    weight_col: str | None = None,
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value_col`` per group, one column per name in ``probs``.

    The p-th percentile is the smallest value whose cumulative share of the
    group is at least p (rank ceil(p * n), at least 1). No group is held in
    one task: values are first counted per distinct value (partial
    aggregation), the counts are summed per ``bucket`` (a function of the
    value that is monotone, such as its floor) and cumulated over the buckets
    of each group, and only the one bucket holding a wanted rank is sorted
    value by value. Null values are ignored; groups of nulls only are absent.
    When ``weight_col`` is given, ``df`` is already one row per (group, value)
    and the column holds each value's count; it is read twice, so it should
    be stored (not recomputed) data.
    """
    g = list(group_cols)
    present = df.where(F.col(value_col).isNotNull())
    if weight_col is None:
        # The counts are read twice below; write them once.
        counted = materialize(present.groupBy(*g, value_col).agg(F.count("*").alias("__n")), "value_counts")
    else:
        counted = present.select(*g, value_col, F.col(weight_col).alias("__n"))
    values = counted.withColumn("__b", bucket)
    per_bucket = values.groupBy(*g, "__b").agg(F.sum("__n").alias("__bn"))
    upto = Window.partitionBy(*g).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*g)
    cumulated = per_bucket.select(
        *g, "__b", "__bn",
        F.sum("__bn").over(upto).alias("__upto"),
        F.sum("__bn").over(whole).alias("__total"),
    )
    wanted = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(float(p)).alias("p")) for k, p in probs.items()])
    ranks = cumulated.select("*", F.explode(wanted).alias("__w")).select(
        *g, "__b", "__upto", "__bn",
        F.col("__w.name").alias("__name"),
        F.greatest(F.ceil(F.col("__w.p") * F.col("__total")), F.lit(1)).alias("__rank"),
    )
    targets = ranks.where((F.col("__upto") - F.col("__bn") < F.col("__rank")) & (F.col("__rank") <= F.col("__upto")))
    keys = [*g, "__b"]
    v, t = values.alias("v"), targets.alias("t")
    cond = [F.col(f"v.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    inside = v.join(t, cond, "inner").select(
        *[F.col(f"v.{k}").alias(k) for k in keys], F.col(f"v.{value_col}").alias(value_col), F.col("v.__n"),
        F.col("t.__name"), F.col("t.__rank"), (F.col("t.__upto") - F.col("t.__bn")).alias("__before"),
    )
    within = Window.partitionBy(*keys, "__name").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reached = inside.withColumn("__cum", F.col("__before") + F.sum("__n").over(within))
    hits = reached.where((F.col("__cum") >= F.col("__rank")) & (F.col("__cum") - F.col("__n") < F.col("__rank")))
    return hits.groupBy(*g).agg(
        *[F.max(F.when(F.col("__name") == k, F.col(value_col))).alias(k) for k in probs]
    )
