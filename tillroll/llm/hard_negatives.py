"""Mines hard negatives: rows of another label that score close to an anchor's own positives.

All rows are laid along a Hilbert curve and cut into blocks, each with the
least and greatest value per dimension. From these a bound follows for the
score of any row in the block, so that a block is read only for the anchors
that may find something in it. What an anchor finds in its own block first
narrows what is worth looking for elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.vectors import matrix, sound_vectors
from tillroll.session import materialize

#: Rows in a block, rows of neighbouring blocks that are searched together, and windows searched at once.
BLOCK = 1024
SLICE = 16 * BLOCK
WINDOWS = 4096
#: Bits of each dimension that place a row on the curve.
CURVE_BITS = 4

_POINT = "vec_id long, label long, anchor boolean, point array<long>"
_WINDOW = ("anchor_id long, positive_id long, positive_score long, label long, same boolean, low long, high long, "
           "point array<long>, home long, near long")


def curve_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places on the Hilbert curve, as byte strings, for rows of cell numbers below 2**bits.

    Each pass undoes the turns and mirrorings that one bit level imposes on the levels below.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            mirrored = (axis >> level & 1).astype(bool)
            swap = np.where(mirrored, 0, (x[0] ^ axis) & below)
            axis ^= swap
            x[0] ^= np.where(mirrored, below, swap)
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    digits = np.stack([x >> level & 1 for level in range(bits - 1, -1, -1)])
    return np.packbits(digits.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)


def _place(least: int, most: int):
    """Adds each row's place on the curve; all dimensions share one scale."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = (matrix(batch.column("point")) - least) * ((1 << CURVE_BITS) / (most - least + 1))
                yield batch.append_column("key", pa.array([k.tobytes() for k in curve_keys(cells)], pa.binary()))
    return place


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks as one row each: their rows as lists, and the bounds of each dimension."""
    part, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(start, BLOCK)
            points = matrix(rows.column("point"))
            ends = pa.array([0, rows.num_rows], pa.int32())
            yield pa.RecordBatch.from_pydict({
                "near": pa.array([part], pa.int64()), "block": pa.array([(part << 32) + number], pa.int64()),
                "least": pa.array([points.min(0).astype(np.int64)]), "most": pa.array([points.max(0).astype(np.int64)]),
                **{c: pa.ListArray.from_arrays(ends, pa.concat_arrays([rows.column(c)])) for c in ("vec_id", "label", "anchor", "point")}})
            number += 1


def curve_blocks(points: DataFrame) -> DataFrame:
    """Writes ``points`` (vec_id, label, anchor, point) in blocks along the curve."""
    n, least, most = points.agg(F.count("*"), F.min(F.array_min("point")), F.max(F.array_max("point"))).first()
    placed = points.mapInArrow(_place(least or 0, most or 0), f"{_POINT}, key binary")
    # The id splits a crowd of equal vectors over several tasks.
    ordered = placed.repartitionByRange(max(1, -(-n // SLICE)), "key", "vec_id").sortWithinPartitions("key", "vec_id").drop("key")
    return materialize(ordered.mapInArrow(
        _cut, "near long, block long, least array<long>, most array<long>, vec_id array<long>, label array<long>, "
              "anchor array<boolean>, point array<array<long>>"), "curve_blocks")


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integers: doubles hold them up to 2**53, beyond that slower whole numbers do."""
    if a.size and b.size and a.shape[1] * np.abs(a).max() * np.abs(b).max() >= 2**53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


def _reachable(windows: pa.Table, zones: pa.Table) -> np.ndarray:
    """For each window and block whether a row within the block's bounds can score within the window."""
    points, least, most = matrix(windows["point"]), matrix(zones["least"]), matrix(zones["most"])
    up, down = np.maximum(points, 0), np.minimum(points, 0)
    highest, lowest = (_products(up, x) + _products(down, y) for x, y in ((most, least), (least, most)))
    return (highest >= windows["low"].to_numpy()[:, None]) & (lowest <= windows["high"].to_numpy()[:, None])


def _first(window: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of each window's ``k`` highest scores, equal ones by id."""
    order = np.lexsort([vec_id, -score, window])
    of = window[order]
    rank = np.arange(len(of)) - np.searchsorted(of, of)
    return order[rank < k]


def _best(windows: pa.Table, blocks: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, score, vec_id) of the ``k`` best rows of all blocks in each window."""
    points, label = matrix(windows["point"]), windows["label"].to_numpy()
    same, anchor = windows["same"].to_numpy(), windows["anchor_id"].to_numpy()
    low, high = windows["low"].to_numpy().copy(), windows["high"].to_numpy()
    best = (np.empty(0, np.int64),) * 3
    for i, wanted in enumerate(_reachable(windows, blocks).T):
        vec_id, labels = (blocks[c][i].values.to_numpy() for c in ("vec_id", "label"))
        at = np.flatnonzero(wanted & (low <= high))
        if not len(at):
            continue
        scores = _products(points[at], matrix(blocks["point"][i].values))
        fits = (scores >= low[at, None]) & (scores <= high[at, None]) & (
            (labels == label[at, None]) == same[at, None]) & (vec_id != anchor[at, None])
        row, column = np.nonzero(fits)
        joined = [np.concatenate(x) for x in zip(best, (at[row], scores[row, column], vec_id[column]))]
        keep = _first(*joined, k)
        best = tuple(x[keep] for x in joined)
        # With k rows found, only scores as high as the last of them matter.
        full, count = np.unique(best[0], return_counts=True)
        last = np.cumsum(count) - 1
        low[full[count == k]] = best[1][last[count == k]]
    return best


def _search(windows: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, rank, vec_id, score): the ``k`` best rows in each window."""
    def narrow(own: pa.Table, block: pa.Table) -> pa.Table:
        if not own.num_rows or not block.num_rows:
            return own
        window, score, _ = _best(own, block, k)
        low = own["low"].to_numpy().copy()
        full, count = np.unique(window, return_counts=True)
        low[full[count == k]] = score[np.cumsum(count)[count == k] - 1]
        return own.set_column(own.column_names.index("low"), "low", pa.array(low))

    def choose(_key, some: pa.Table, zones: pa.Table) -> pa.Table:
        needed = _reachable(some, zones).any(0) if some.num_rows and zones.num_rows else np.zeros(zones.num_rows, bool)
        return zones.select(["part", "near", "block"]).filter(pa.array(needed))

    def read(some: pa.Table, chosen: pa.Table) -> pa.Table:
        window, score, vec_id = _best(some, chosen, k) if some.num_rows and chosen.num_rows else (np.empty(0, np.int64),) * 3
        found = some.select(["anchor_id", "positive_id", "positive_score"]).take(pa.array(window))
        return found.append_column("vec_id", pa.array(vec_id)).append_column("score", pa.array(score))

    # Written first, since windows are themselves rows of the blocks that they meet here.
    narrowed = materialize(materialize(windows, "windows").groupBy("home").cogroup(blocks.groupBy("block")).applyInArrow(narrow, _WINDOW), "narrowed_windows")
    n, slices = narrowed.count(), blocks.agg(F.coalesce(F.max("near"), F.lit(0)) + 1).first()[0]
    parts = max(1, -(-n // WINDOWS))
    # Windows from the same stretch of the curve go together, since they need the same blocks.
    part = F.floor(F.col("near") * parts / slices)
    dealt = narrowed.withColumn("part", part).withColumn("near", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1))))
    zones = blocks.select("near", "block", "least", "most").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    chosen = materialize(dealt.groupBy("part", "near").cogroup(zones.groupBy("part", "near")).applyInArrow(
        choose, "part long, near long, block long"), "chosen_blocks")
    found = dealt.groupBy("part", "near").cogroup(chosen.join(blocks.drop("near", "anchor"), "block").groupBy("part", "near")).applyInArrow(
        read, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Negatives (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) per anchor and positive.

    ``vectors`` has (vec_id, label, embedding); ``anchor`` says which rows are
    anchors. Components count in steps of 1/256, rounded down, and a score is
    the inner product. Positives are the best rows with the anchor's label,
    negatives the best with another that score from ``low_percent`` to
    ``high_percent`` of the positive; equal scores go by vec_id. Rows without
    id, label or sound vector take no part. Of several rows under one vec_id
    the least counts. Without rows or anchors the result is empty.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(anchor, F.lit(False)).alias("anchor"), "embedding")
    point = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("long"))
    sound = sound_vectors(rows.dropna(subset=["vec_id", "label"]), "embedding").select("vec_id", "label", "anchor", point.alias("point"))
    once = sound.groupBy("vec_id").agg(F.min(F.struct("label", "anchor", "point")).alias("row")).select("vec_id", "row.*")
    blocks = curve_blocks(once)
    none = F.lit(None).cast("long")
    anchors = blocks.select("near", F.col("block").alias("home"), F.inline(F.arrays_zip("vec_id", "label", "anchor", "point"))).where("anchor")
    own = anchors.select(
        F.col("vec_id").alias("anchor_id"), none.alias("positive_id"), none.alias("positive_score"), "label", F.lit(True).alias("same"),
        F.lit(-2**63).cast("long").alias("low"), F.lit(2**63 - 1).alias("high"), "point", "home", "near")
    best = materialize(_search(own, blocks, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    others = own.drop("positive_id", "positive_score").join(best.where(score >= 0), "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", "label", F.lit(False).alias("same"),
        F.ceil(score * low_percent / F.lit(100).cast("decimal(3,0)")).cast("long").alias("low"),
        F.floor(score * high_percent / F.lit(100).cast("decimal(3,0)")).cast("long").alias("high"), "point", "home", "near")
    return _search(others, blocks, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def negatives_for_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; each seventh row has its label moved on by one first."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
