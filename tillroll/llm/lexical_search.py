"""Ranks all documents for each item of a query set by the words they share.

Documents are indexed in slices of a few thousand: for every word that some
item uses, the documents holding it and how often. A slice scores an item word
by word, the rarest first. A document gets an accumulator when a word finds it,
until the words left can't lift a new document to the slice's k-th partial
score; from then on only the documents held so far are updated, exactly. The
best of all slices are the answer, so no word's documents ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.hashing import read_words, small_parts
from tillroll.session import materialize

#: Documents in a slice, and words after which a slice ends early.
SLICE_DOCS = 8192
SLICE_WORDS = 4_000_000
#: Items scored together.
ITEMS_AT_ONCE = 1000
#: Words outside the items' vocabulary are passed over by a filter of this many bits (1 MB).
FILTER_BITS = 1 << 23
_BUCKET = 1 << 15

#: A-Z become a-z; ASCII characters other than letters and digits separate words.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def _lists(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    """One row that holds each column as a list."""
    return pa.RecordBatch.from_pydict(
        {k: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for k, v in columns.items()})


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in small_parts(batches):
        words = read_words([t.translate(LETTERS) for t in texts])
        row = np.repeat(np.arange(len(texts)), np.diff(words.first))
        yield pa.RecordBatch.from_arrays(
            [batch.column("item").take(pa.array(row)), pa.array(words.codes.view(np.int64))], ["item", "word"])


def _word_filter(words: DataFrame) -> np.ndarray:
    """For each value of a word's low bits whether an item has such a word."""
    low = F.col("word").bitwiseAND(FILTER_BITS - 1)
    parts = words.groupBy(F.floor(low / _BUCKET).alias("part")).agg(F.bitmap_construct_agg(low % _BUCKET).alias("bits")).collect()
    known = np.zeros((FILTER_BITS // _BUCKET, _BUCKET), bool)
    for part, bits in parts:
        known[part] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return known.ravel()


def _slice(ids: list[pa.Array], lengths: list[np.ndarray], docs: list[np.ndarray], words: list[np.ndarray]) -> pa.RecordBatch:
    """A slice as one row; its documents are in the order of their ids, null first."""
    doc_id = pa.concat_arrays(ids)
    order = pc.sort_indices(doc_id, null_placement="at_start").to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    doc, word = place[np.concatenate(docs)], np.concatenate(words)
    by = np.lexsort([doc, word])
    doc, word = doc[by], word[by]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (word[1:] != word[:-1])])[:len(doc)])
    kinds, first = np.unique(word[new], return_index=True)
    return _lists({"doc_id": doc_id.take(pa.array(order)), "n": np.concatenate(lengths)[order], "word": kinds,
                   "holders": np.diff(first, append=len(new)), "doc": doc[new].astype(np.int32),
                   "times": np.diff(new, append=len(doc)).astype(np.int32)})


def _index(known: np.ndarray):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_docs, n_words = [], 0, 0
        for batch, texts in small_parts(batches):
            found = read_words([t.translate(LETTERS) for t in texts])
            hit = np.flatnonzero(known[found.codes & np.uint64(FILTER_BITS - 1)])
            held.append((batch.column("doc_id"), np.diff(found.first),
                         np.searchsorted(found.first, hit, "right") - 1 + n_docs, found.codes[hit].view(np.int64)))
            n_docs, n_words = n_docs + len(texts), n_words + len(hit)
            if n_docs >= SLICE_DOCS or n_words >= SLICE_WORDS:
                yield _slice(*zip(*held))
                held, n_docs, n_words = [], 0, 0
        if held:
            yield _slice(*zip(*held))
    return index


def best_documents(parts: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums, ties by position, and their sums.

    ``parts`` has (documents, scores above 0) for each word, the rarest first.
    """
    left = np.cumsum([0, *(s.max() for _, s in reversed(parts))])[::-1].tolist()
    total = np.zeros(n_docs, np.int64)
    held = np.empty(0, np.int64)
    growing = True
    for (docs, scores), most in zip(parts, left):
        if growing and len(held) >= k:
            # A new document that could only just reach the k-th might still win by its position.
            growing = most >= np.partition(total[held], -k)[-k]
        if growing:
            held = np.concatenate([held, docs[total[docs] == 0]])
            total[docs] += scores
        else:
            at = np.minimum(np.searchsorted(docs, held), len(docs) - 1)
            same = docs[at] == held
            total[held[same]] += scores[at[same]]
    best = held[np.lexsort([held, -total[held]])[:k]]
    return best, total[best]


def _rank(n_docs: int, n_words: int, k: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].values
                n, kinds, docs, times = (get(c).to_numpy() for c in ("n", "word", "doc", "times"))
                cut = np.concatenate([[0], np.cumsum(get("holders").to_numpy())])
                # Long documents hold more words by chance, so their counts weigh less.
                damping = 75 + 25 * n * n_docs // max(n_words, 1)
                times = times.astype(np.int64)
                share = 1_000_000_000 * times // (1000 * times + 12 * damping[docs])
                items, out = get("items"), []
                for i in range(len(items)):
                    words, weights = (items.field(c)[i].values.to_numpy() for c in ("words", "weights"))
                    at = np.searchsorted(kinds, words)
                    parts = [(docs[cut[a]:cut[a + 1]], w * share[cut[a]:cut[a + 1]]) for a, word, w in zip(
                        at.tolist(), words.tolist(), weights.tolist()) if w > 0 and a < len(kinds) and kinds[a] == word]
                    out.append(best_documents(parts, len(n), k))
                docs, scores = (np.concatenate(x) if x else np.empty(0, np.int64) for x in zip(*out)) if out else ([], [])
                of = np.repeat(np.arange(len(out)), [len(d) for d, _ in out])
                yield pa.RecordBatch.from_arrays(
                    [items.field("item").take(pa.array(of)), get("doc_id").take(pa.array(docs, pa.int64())),
                     pa.array(scores, pa.int64())], ["item", "doc_id", "score"])
    return rank


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (item_id, rank, doc_id, score) for each item.

    ``docs`` has (doc_id, text) and ``items`` (item_id, text); further columns
    are ignored. Words are runs of letters, digits and non-ASCII characters.
    A word that few documents hold weighs more, and more of it counts less and
    less. Equal scores go by doc_id, null first. Null and empty texts have no
    words: such items get no rows and such documents are never found. Equal
    rows of ``items`` count once; two texts under one item_id are ranked apart.
    Equal rows of ``docs`` are documents of their own.
    """
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    item = F.struct("item_id", F.xxhash64("text").alias("mark"))
    item_id = f"struct<item_id:{item_type},mark:long>"
    words = materialize(items.select(item.alias("item"), "text").distinct().mapInArrow(_item_words, f"item {item_id}, word long"), "item_words")
    index = materialize(docs.select("doc_id", "text").mapInArrow(
        _index(_word_filter(words)), f"doc_id array<{id_type}>, n array<long>, word array<long>, holders array<long>, "
                                     "doc array<int>, times array<int>"), "word_index")
    n_docs, n_words = index.select(
        F.size(F.filter("n", lambda n: n > 0)).alias("docs"), F.aggregate("n", F.lit(0).cast("long"), lambda a, n: a + n).alias("words")
    ).agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    holders = index.select(F.inline(F.arrays_zip("word", "holders"))).groupBy("word").agg(F.sum("holders").alias("holders"))
    rarity = F.floor(1000 * F.log((2.0 * F.lit(n_docs) + 2) / (2 * F.col("holders") + 1)))
    weighed = words.groupBy("item", "word").agg(F.count("*").alias("times")).join(holders, "word").groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("holders", "word", (rarity * F.col("times")).alias("weight")))).alias("w")).select(
        F.struct("item", F.col("w.word").alias("words"), F.col("w.weight").alias("weights")).alias("item"))
    blocks = -(-words.select("item").distinct().count() // ITEMS_AT_ONCE)
    if not blocks:
        return docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id {id_type}, score long")
    sets = materialize(weighed.groupBy(F.pmod(F.xxhash64("item.item"), F.lit(blocks)).alias("block")).agg(
        F.collect_list("item").alias("items")), "weighed_items")
    found = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1)))).join(sets, "block").drop(
        "block").mapInArrow(_rank(n_docs, n_words, k), f"item {item_id}, doc_id {id_type}, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item.item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents closest in wording to each benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
