"""Weighted rendezvous sharding of a document table.

Every (key, shard) pair has a score that depends on nothing else, and a row
goes to the shard with its highest score. When a shard is added, only the rows
for which the new shard scores highest move, and they all move into it; no
other row changes place. A shard of weight 2 takes twice the rows of one of
weight 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The index of the shard that scores highest for ``key``.

    The score is ``-weight / ln(u)`` with ``u`` in (0, 1) hashed from key and
    shard. Null keys are one key like any other. Equal scores go to the higher
    index. Weights must be positive.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    # The upper 52 bits plus a half lie strictly between 0 and 2^52.
    unit = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(2**52))
    scores = [F.struct((F.lit(-float(w)) / F.ln(unit(i))).alias("score"), F.lit(i).alias("shard"))
              for i, w in enumerate(weights)]
    return F.array_max(F.array(*scores))["shard"]


def with_slots(df: DataFrame, shard: str, order: Sequence[str], slot: str = "slot", per_cell: int = 100_000) -> DataFrame:
    """Numbers the rows of each shard from 0 without gaps, in a column ``slot``.

    A shard may hold far more rows than one task can sort, so each shard is cut
    into cells by a hash of the whole row; rows are numbered per cell and
    shifted by the rows of the shard's earlier cells. Fully equal rows are
    interchangeable; they share a cell. ``order`` fixes the order in a cell.
    """
    stored = materialize(df, "shard_rows")
    cells = max(1, -(-stored.count() // per_cell))
    cell = F.pmod(F.xxhash64(*[stored[c] for c in df.columns]), F.lit(cells))
    keyed = stored.select(F.struct("*").alias("row"), F.col(shard).alias("shard"), cell.alias("cell"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "cell").orderBy(*[F.col(f"row.{c}") for c in order])
    return keyed.withColumn("at", F.row_number().over(inside)).join(starts, ["shard", "cell"]).select(
        "row.*", (F.col("start") + F.col("at") - 1).alias(slot))


def write_shards(docs: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Writes ``docs`` as Parquet with one folder ``shard=N`` for each shard."""
    sharded = docs.withColumn("shard", rendezvous_shard(F.col(key), weights))
    sharded.write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Where each document goes: its shard, its slot there, and its shard if there were one more.

    Sizes are the UTF-8 bytes of the text (none for null) plus 16.
    """
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    placed = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.length(raw) + 16).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(placed, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
