"""Near-duplicate groups by b-bit MinHash, confirmed on full shingle sets.

1. Each document gets 120 minima of its hashed shingles. Groups of five minima
   are its bands; of every minimum the low four bits are kept as its signature.
2. Documents with equal sets are one class from here on, so copies cost nothing.
3. Classes that share a band meet. Their signatures are compared by counting
   equal positions, corrected for the one in sixteen that agree by chance.
   Only links that join parts not yet connected are passed on.
4. Classes connected this way meet once more, now with their full sets, and
   exact links decide.

Wherever a band or a group is too large for one task, it is dealt in blocks,
and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.llm.hashing import LOWER_BYTES, mix, read_words, small_parts, whole_groups, window_hashes
from tillroll.llm.sides import counted_side
from tillroll.llm.windows import window_rows
from tillroll.session import materialize

BANDS, ROWS, BITS = 24, 5, 4
#: Signatures that one task compares with each other, and shingles of full sets.
SIGNATURES_AT_ONCE, SHINGLES_AT_ONCE = 20_000, 4_000_000
#: Estimates may fall short of the true similarity by so much: four standard deviations at 0.8.
SLACK = 0.15


class Rule(NamedTuple):
    """Words per shingle, and the similarity in percent from which documents are linked."""

    shingle: int = 5
    percent: int = 80


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of all texts, sorted within each, and where each text's start.

    A-Z count as a-z. A text with fewer words than a shingle has one shingle of all of them.
    """
    words = read_words(texts, LOWER_BYTES)
    inside = np.flatnonzero(window_rows(words.first, size, len(words.codes)))
    row = np.searchsorted(words.first, inside, "right") - 1
    hashes = window_hashes(words.codes, size)[inside]
    n = np.diff(words.first)
    short = np.flatnonzero((n > 0) & (n < size))
    alone = [window_hashes(words.codes[words.first[i]:words.first[i + 1]], int(n[i]))[0] for i in short]
    row, hashes = np.concatenate([row, short]), np.concatenate([hashes, np.array(alone, np.uint64)])
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _signatures(size: int):
    keys = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in small_parts(batches):
            hashes, first = shingle_sets(texts, size)
            n = np.diff(first)
            full = np.flatnonzero(n)
            minima = np.empty((len(full), BANDS * ROWS), np.uint64)
            for k, key in enumerate(keys):
                x = hashes * key
                minima[:, k] = np.minimum.reduceat(x ^ (x >> np.uint64(32)), first[full]) if len(full) else 0
            minima = mix(minima)
            bands = [mix(sum((minima[:, b * ROWS + r] * keys[r] for r in range(ROWS)), np.uint64(b)))
                     for b in range(BANDS)]
            low = (minima & np.uint64(2**BITS - 1)).astype(np.uint8)
            packed = low[:, ::2] | low[:, 1::2] << BITS
            every = np.zeros((len(texts), BANDS), np.int64)
            every[full] = np.stack(bands, 1).view(np.int64)
            bits = [None] * len(texts)
            for i, signature in zip(full.tolist(), packed):
                bits[i] = signature.tobytes()
            sums = [np.concatenate([[0], np.cumsum(h, dtype=np.uint64)]) for h in (mix(hashes), mix(hashes * keys[0]))]
            both = np.stack([s[first[1:]] - s[first[:-1]] for s in sums], 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array([b.tobytes() for b in both], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(every.ravel())),
                 pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "signature"])
    return sign


def meet(members: DataFrame, group: str, node: str, weight: str, most: int) -> DataFrame:
    """Adds ``tile`` so that every two members of a group share one, each of about ``most`` weight.

    Groups of one member are dropped. Members of small groups appear once.
    """
    sizes = materialize(members.groupBy(F.col(group).alias("of")).agg(
        F.count("*").alias("members"), F.ceil(F.sum(weight) * 2 / most).alias("blocks")).where("members > 1"), "group_sizes")
    blocks = F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks"))
    dealt = members.join(counted_side(sizes), F.col(group) == F.col("of")).withColumn("blocks", blocks).withColumn(
        "own", F.pmod(F.xxhash64(node), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.withColumn("tile", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))).drop(
        "of", "members", "blocks", "own", "other")


def _forest(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected by ``alike``, one less than members for each part."""
    left = np.arange(n)
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            one = queue.pop()
            near = alike(one, left)
            found = left[near].tolist()
            left = left[~near]
            queue += found
            yield from ((one, x) for x in found)


def _link(compare: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            tiles = table.column("tile").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1], [True]]))
            pairs = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if b - a > 1:
                    pairs += [(a + x, a + y) for x, y in _forest(b - a, compare(table.slice(a, b - a)))]
            x, y = (pa.array(side, pa.int64()) for side in (zip(*pairs) if pairs else ((), ())))
            node = table.column("node").combine_chunks()
            yield pa.RecordBatch.from_arrays([node.take(x), node.take(y)], ["x", "y"])
    return link


def _by_signature(percent: int):
    chance = 1 / 2**BITS

    def compare(table: pa.Table):
        codes = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(table.num_rows, -1)
        codes = np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))).view(np.uint64)
        sizes = table.column("n_shingles").to_numpy()

        def alike(one: int, others: np.ndarray) -> np.ndarray:
            differ = codes[others] ^ codes[one]
            differ |= differ >> np.uint64(2)
            differ |= differ >> np.uint64(1)
            equal = BANDS * ROWS - np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(1)
            similarity = (equal / (BANDS * ROWS) - chance) / (1 - chance)
            fits = np.minimum(sizes[others], sizes[one]) * 100 >= percent * np.maximum(sizes[others], sizes[one])
            return fits & (similarity >= percent / 100 - SLACK)
        return alike
    return compare


def _by_sets(rule: Rule):
    def compare(table: pa.Table):
        texts = [t or b"" for t in table.column("text").cast(pa.binary()).to_pylist()]
        hashes, first = shingle_sets(texts, rule.shingle)
        _, codes = np.unique(hashes, return_inverse=True)
        sizes, row = np.diff(first), np.repeat(np.arange(len(texts)), np.diff(first))
        state = {"rows": np.arange(len(texts)), "row": row, "codes": codes}
        has = np.zeros(len(codes) + 1, bool)

        def alike(one: int, others: np.ndarray) -> np.ndarray:
            if 2 * len(others) < len(state["rows"]):  # forget the sets of members that are placed
                stays = np.isin(state["row"], others)
                state.update(rows=others, row=state["row"][stays], codes=state["codes"][stays])
            own = codes[first[one]:first[one + 1]]
            has[own] = True
            common = np.bincount(state["row"][has[state["codes"]]], minlength=len(texts))[others]
            has[own] = False
            return (common > 0) & (100 * common >= rule.percent * (sizes[others] + sizes[one] - common))
        return alike
    return compare


def near_duplicate_groups(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    The component is the smallest doc_id reachable over links. Texts without
    words are linked with nothing. Rows that share a doc_id are one document
    with several texts; rows without one are never linked.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    signed = materialize(docs.select("doc_id", "text").mapInArrow(
        _signatures(rule.shingle), f"doc_id {id_type}, n_shingles long, set_key binary, bands array<long>, signature binary"),
        "signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(linkable.groupBy("set_key").agg(
        F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "signature")]), "set_classes")
    edge = f"x {id_type}, y {id_type}"

    def linked(tiles: DataFrame, compare) -> DataFrame:
        return tiles.repartition(tasks, "tile").sortWithinPartitions("tile", "node").mapInArrow(_link(compare), edge)

    bands = classes.select("node", "n_shingles", "signature", F.explode("bands").alias("band"), F.lit(1).alias("weight"))
    likely = linked(meet(bands, "band", "node", "weight", SIGNATURES_AT_ONCE).select("tile", "node", "n_shingles", "signature"),
                    _by_signature(rule.percent))
    groups = materialize(connected_components(likely, "x", "y").join(classes.select("node", "n_shingles"), "node"), "likely_groups")
    tiles = materialize(meet(groups, "component", "node", "n_shingles", SHINGLES_AT_ONCE).select("tile", "node"), "group_tiles")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(counted_side(tiles), F.col("node") == F.col("id")).select(
        "tile", "node", "text")
    links = connected_components(linked(texts, _by_sets(rule)), "x", "y")
    placed = materialize(classes.select("set_key", "node").join(links, "node", "left").select(
        F.col("set_key").alias("key"), F.coalesce("component", "node").alias("component")), "set_components")
    return signed.join(placed, F.col("doc_id").isNotNull() & (F.col("set_key") == F.col("key")), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``docs`` without those that a near duplicate with a smaller doc_id stands for.

    Repeated rows of a kept document stay; so do rows without a doc_id.
    """
    dropped = materialize(near_duplicate_groups(docs, rule).where("component_id < doc_id").select(
        F.col("doc_id").alias("__id")).distinct(), "near_duplicates")
    return docs.join(dropped, docs["doc_id"] == dropped["__id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups all documents whose three-word shingles agree to at least 85 percent."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs, Rule(shingle=3, percent=85)).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
