"""Finds every window of a corpus that occurs more than once.

A window's minimiser is the least hash among its short seeds, so equal windows
have equal minimisers. Consecutive windows around the same minimiser travel
together as one packed string to the bucket of that minimiser. Seeds are
counted first: a window whose minimiser occurs once can't be repeated and
stays at home.

A very common passage fills its bucket with equal strings. Each text names them
once with all their places; one is sorted, and its copies follow from it. Where a bucket still holds too many
different strings, they are cut into parts whose windows have the minimiser at
similar places. What all windows of such a part have in common names its new,
smaller bucket, so a string that merely touches the passage soon stands alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import BYTES, Words, mix, read_words, small_parts, whole_groups, window_hashes
from tillroll.llm.sides import counted_side
from tillroll.session import materialize


def read_bytes(texts: list[bytes]) -> Words:
    """Every byte as a unit of its own."""
    data = b"".join(texts)
    codes, at = BYTES[np.frombuffer(data, np.uint8)], np.arange(len(data))
    return Words(codes, at, at + 1, np.cumsum([0, *map(len, texts)]), data)


class Unit(NamedTuple):
    """What windows are made of: words or bytes."""

    read: Callable[[list[bytes]], Words]
    window: int
    seed: int
    #: Bytes between two units of a packed string.
    gap: bytes
    #: Buckets with more different strings than this are dealt into smaller ones. A string holds fewer than two
    #: windows' units, so this bounds what a task sorts at once.
    bucket: int


def window_rows(first: np.ndarray, size: int, total: int) -> np.ndarray:
    """For each window start whether the window lies within one text."""
    edge = np.zeros(total + 1, np.int64)
    fits = np.diff(first) >= size
    edge[first[:-1][fits]] += 1
    edge[first[1:][fits] - size + 1] -= 1
    return np.cumsum(edge)[:max(total - size + 1, 0)] > 0


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs(units: Words, unit: Unit) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(minimiser, its place, first window, number of windows) of each run of windows that share one."""
    inside = window_rows(units.first, unit.window, len(units.codes))
    if not inside.any():
        return (np.empty(0, np.int64),) * 4
    seeds = window_hashes(units.codes, unit.seed)
    # The low bits give way to the position: of equal seeds the leftmost counts, so a run ends where
    # the text repeats itself, and two equal windows never share a run.
    bits = np.uint64(len(seeds).bit_length())
    at = np.arange(len(seeds), dtype=np.uint64)
    least = _least((seeds >> bits << bits) | at, unit.window - unit.seed + 1)
    start = np.concatenate([[0], np.flatnonzero((least[1:] != least[:-1]) | (inside[1:] != inside[:-1])) + 1])
    count = np.diff(start, append=len(least))
    own = inside[start]
    start, count = start[own], count[own]
    where = (least[start] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    return seeds[where].view(np.int64), where, start, count


def _count_minimisers(unit: Unit):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in small_parts(batches):
            keys, n = np.unique(runs(unit.read(texts), unit)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["minimiser", "n"])
    return count


def _pack(unit: Unit):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in small_parts(batches):
            units = unit.read(texts)
            keys, where, start, count = runs(units, unit)
            row = np.searchsorted(units.first, start, "right") - 1
            last = start + count + unit.window - 2
            if unit.gap:
                # One separator after each unit, whatever white space the text had.
                data = unit.gap.join([units.data[a:b] for a, b in zip(units.begin.tolist(), units.end.tolist())])
                ends = np.cumsum(units.end - units.begin + 1) - 1
                begins = ends - (units.end - units.begin)
            else:
                data, begins, ends = units.data, units.begin, units.end
            bodies = [data[a:b] for a, b in zip(begins[start].tolist(), ends[last].tolist())]
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column("doc_id").take(take), batch.column("mark").take(take),
                 pa.array(start - units.first[row]), pa.array(last + 1 - start), pa.array(where - start), pa.array(bodies, pa.binary())],
                ["minimiser", "doc_id", "mark", "start", "size", "at", "body"])
    return pack


def _once(table: pa.Table) -> pa.Table:
    """Drops rows at the same place of the same document as the row before."""
    same = np.ones(max(table.num_rows - 1, 0), bool)
    for name in ("doc_id", "mark", "start"):
        codes = table.column(name).combine_chunks().dictionary_encode("encode").indices.to_numpy()
        same &= codes[1:] == codes[:-1]
    return table.filter(pa.array(np.concatenate([[True], ~same])))


def _sort_buckets(unit: Unit, repeated: Callable[[Words, np.ndarray, np.ndarray, np.ndarray], np.ndarray]):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "minimiser"):
            table = _once(table)
            units = unit.read(table.column("body").to_pylist())
            inside = window_rows(units.first, unit.window, len(units.codes))
            gone = inside & repeated(units, inside, window_hashes(units.codes, unit.window),
                                     table.column("minimiser").to_numpy())
            edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).view(np.int8)))
            low, high = edge[::2], edge[1::2]
            row = np.searchsorted(units.first, low, "right") - 1
            shift = table.column("start").to_numpy()[row] - units.first[row]
            take = pa.array(row)
            yield from pa.table({
                "doc_id": table.column("doc_id").take(take), "mark": table.column("mark").take(take),
                "low": pa.array(low + shift), "high": pa.array(high + shift + unit.window - 1)}).combine_chunks().to_batches()
    return judge


def _parts(unit: Unit, width: int):
    """Cuts strings so that the minimiser's place differs by less than ``width`` between the windows of a part.

    All windows that could belong to a part share the units around the minimiser; their hash is the part's new
    minimiser. Equal windows therefore meet again.
    """
    common = unit.window - width + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bodies in small_parts(batches, "body"):
            units = unit.read(bodies)
            at, windows = batch.column("at").to_numpy(), np.diff(units.first) - unit.window + 1
            least = (at - windows + 1) // width
            n = at // width - least + 1
            row = np.repeat(np.arange(len(n)), n)
            band = least[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            shared = at[row] - band * width
            low, high = np.maximum(shared - width + 1, 0), np.minimum(shared + 1, windows[row])
            begin = units.first[row]
            keys = mix(window_hashes(units.codes, common)[begin + shared] + band.astype(np.uint64))
            cuts = zip(units.begin[begin + low].tolist(), units.end[begin + high + unit.window - 2].tolist())
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column("doc_id").take(take), batch.column("mark").take(take),
                 pa.array(batch.column("start").to_numpy()[row] + low), pa.array(high - low + unit.window - 1), pa.array(at[row] - low),
                 pa.array([units.data[a:b] for a, b in cuts], pa.binary())],
                ["minimiser", "doc_id", "mark", "start", "size", "at", "body"])
    return cut


def repeated_spans(docs: DataFrame, unit: Unit, repeated: Callable[[Words, np.ndarray, np.ndarray, np.ndarray], np.ndarray],
                   keep_first: bool) -> DataFrame:
    """Spans of units that lie in repeated windows: doc_id, mark and ``spans``, an array of (low, high).

    ``docs`` has (doc_id, mark, text), where ``mark`` is a hash of the text.
    ``repeated`` gets the strings of whole buckets in the order of doc_id, mark
    and start, which window starts are valid, the windows' hashes and each
    string's minimiser; it picks the repeated windows. With ``keep_first`` the earliest of equal
    windows is no repetition. Fully repeated rows count as one document.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = materialize(
        docs.select("text").mapInArrow(_count_minimisers(unit), "minimiser long, n long")
        .groupBy("minimiser").agg(F.sum("n").alias("n")).where("n > 1"), "repeated_minimisers")
    string = f"minimiser long, doc_id {id_type}, mark long, start long, size long, at long, body binary"
    strings = docs.select("doc_id", "mark", "text").mapInArrow(_pack(unit), string).join(counted_side(counted), "minimiser")
    packed, place = ["minimiser", "doc_id", "mark", "start", "body"], lambda start: F.struct("doc_id", "mark", start.alias("start"))
    sortable, copies, width = strings.where(F.col("n") <= unit.bucket).select(packed), [], unit.window - unit.seed + 1
    while (counted.agg(F.max("n")).first()[0] or 0) > unit.bucket:
        # A text that repeats a string over and over has one row for it.
        common = materialize(strings.where(F.col("n") > unit.bucket).groupBy("minimiser", F.xxhash64("body").alias("string"), "doc_id", "mark").agg(
            F.sort_array(F.collect_set("start")).alias("starts"), *[F.first(c).alias(c) for c in ("size", "at", "body")]), "common_strings")
        kinds = materialize(common.groupBy("minimiser", "string").agg(
            F.min(place(F.element_at("starts", 1))).alias("first"), F.max(place(F.element_at("starts", -1))).alias("last"),
            F.first("at").alias("at"), F.first("body").alias("body")).select(
            "minimiser", "string", "first.*", (~F.col("first").eqNullSafe(F.col("last"))).alias("copied"), "at", "body"), "distinct_strings")
        again = common.join(kinds.where("copied").select("minimiser", "string", place(F.col("start")).alias("first")), ["minimiser", "string"])
        starts = F.col("starts")
        if keep_first:
            earliest = place(F.element_at("starts", 1)).eqNullSafe(F.col("first"))
            starts = F.when(earliest, F.slice("starts", 2, F.size("starts"))).otherwise(starts)
        copies.append(again.select("doc_id", "mark", F.transform(
            starts, lambda low: F.struct(low.alias("low"), (low + F.col("size")).alias("high"))).alias("spans")))
        crowded = materialize(kinds.groupBy("minimiser").agg(F.count("*").alias("kinds")).where(F.col("kinds") > unit.bucket),
                              "crowded_minimisers").select("minimiser")
        sortable = sortable.union(kinds.join(counted_side(crowded), "minimiser", "left_anti").select(packed))
        if crowded.isEmpty():
            break
        width = max(1, width // 6)
        parts = materialize(kinds.join(counted_side(crowded), "minimiser", "left_semi").select(*packed[:-1], "at", "body").mapInArrow(
            _parts(unit, width), string), "string_parts")
        counted = materialize(parts.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1"), "repeated_parts")
        strings = parts.join(counted_side(counted), "minimiser")
        sortable = sortable.union(strings.where(F.col("n") <= unit.bucket).select(packed))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = sortable.repartition(tasks, "minimiser").sortWithinPartitions("minimiser", "doc_id", "mark", "start").mapInArrow(
        _sort_buckets(unit, repeated), f"doc_id {id_type}, mark long, low long, high long")
    return reduce(DataFrame.union, copies, found.select("doc_id", "mark", F.array(F.struct("low", "high")).alias("spans")))


def cut_spans(docs: DataFrame, spans: DataFrame, unit: Unit) -> DataFrame:
    """Each row's doc_id with what is left of its text without the spans.

    Adds ``n_units``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (binary; units joined by the unit's gap).
    """
    per_doc = spans.groupBy("doc_id", "mark").agg(F.flatten(F.collect_list("spans")).alias("spans")).select(
        F.col("doc_id").alias("id"), F.col("mark").alias("its_mark"), "spans")
    joined = docs.join(per_doc, docs["doc_id"].eqNullSafe(F.col("id")) & (docs["mark"] == F.col("its_mark")), "left").select(
        docs["doc_id"], "text", F.col("spans.low").alias("low"), F.col("spans.high").alias("high"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in small_parts(batches):
            out = []
            for data, low, high in zip(texts, batch.column("low"), batch.column("high")):
                units = data.split() if unit.gap else data
                edge = np.zeros(len(units) + 1, np.int64)
                if low.is_valid:
                    np.add.at(edge, low.values.to_numpy(), 1)
                    np.subtract.at(edge, high.values.to_numpy(), 1)
                gone = np.cumsum(edge)[:-1] > 0
                if not gone.any():
                    kept = unit.gap.join(units) if unit.gap else data
                elif unit.gap:
                    kept = unit.gap.join([units[i] for i in np.flatnonzero(~gone).tolist()])
                else:
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                out.append((len(units), int(gone.sum()), n_spans, kept))
            n, removed, n_spans, kept = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n, removed, n_spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_units", "n_removed", "n_spans", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_units long, n_removed long, n_spans long, kept binary")
