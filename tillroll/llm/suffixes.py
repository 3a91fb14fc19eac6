"""Removes long byte strings that occur more than once, found in suffix arrays.

Strings that may repeat meet in buckets (see ``windows``). There a difference
cover puts all suffixes in order: those at two of every three positions are
sorted by their first three symbols and named, the names are sorted the same
way until all differ, and the remaining suffixes are merged in. Repeated
strings are then prefixes of neighbouring suffixes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.hashing import Words
from tillroll.llm.windows import Unit, cut_spans, read_bytes, repeated_spans

#: 400 consecutive bytes; 32-byte seeds choose the bucket. Sorting takes up to 200 bytes of memory for each of a string's
#: bytes, at most 768, so a full bucket needs about 300 MB.
STRINGS = Unit(read_bytes, window=400, seed=32, gap=b"", bucket=2000)


def _names(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, int]:
    """Dense names from 1 in the order of the symbol triples, and the number of names."""
    width = int(max(first.max(), second.max(), third.max())) + 1
    pairs = first * width + second
    if width >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    found, names = np.unique(pairs * width + third, return_inverse=True)
    return names + 1, len(found)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``symbols`` (positive numbers) in sorted order."""
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate([symbols.astype(np.int64), np.zeros(4, np.int64)])
    # With one position past the end, every suffix at a multiple of three has a sampled neighbour.
    one, two = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    sample = np.concatenate([one, two])
    names, kinds = _names(s[sample], s[sample + 1], s[sample + 2])
    if kinds < len(sample):
        # The break keeps suffixes of the first half from running on into the second.
        joined = np.concatenate([names[:len(one)] + 1, [1], names[len(one):] + 1])
        order = suffix_array(joined)
        order = order[order != len(one)]
        order = order - (order > len(one))
    else:
        order = np.argsort(names)
    sampled = sample[order]
    sampled = sampled[sampled < n]
    rank = np.zeros(n + 4, np.int64)
    rank[sampled] = np.arange(1, len(sampled) + 1)
    # A suffix is its first symbol and the next suffix, so the others follow from the sampled order.
    follow = lambda at, ranks: s[at] * (n + 1) + ranks[at + 1]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(follow(rest, rank))]
    ones, twos = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    own, others = follow(rest, rank), follow(ones, rank)
    before = np.searchsorted(others, own)
    # Ranks among the suffixes at 0 and 1 modulo 3 suffice to compare those at 0 and 2.
    both = np.zeros(n + 4, np.int64)
    both[rest] = before + np.arange(1, len(rest) + 1)
    both[ones] = np.searchsorted(own, others) + np.arange(1, len(ones) + 1)
    return np.insert(sampled, before + np.searchsorted(follow(twos, both), follow(rest, both)), rest)


def _equal_strings(data: np.ndarray, size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes from each position in ``one`` and ``other`` are equal."""
    strings = np.lib.stride_tricks.sliding_window_view(data, size)
    equal = np.empty(len(one), bool)
    for start in range(0, len(one), 4096):
        part = slice(start, start + 4096)
        equal[part] = (strings[one[part]] == strings[other[part]]).all(1)
    return equal


def _repeated(units: Words, inside: np.ndarray, hashes: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Windows whose string starts at least twice.

    Equal packed strings are repeated as a whole and enter the suffix array
    once; where a bucket holds no other string, not at all.
    """
    data = np.frombuffer(units.data, np.uint8)
    bodies = [units.data[a:b] for a, b in zip(units.first[:-1].tolist(), units.first[1:].tolist())]
    seen: dict[bytes, int] = {}
    kind = np.array([seen.setdefault(b, len(seen)) for b in bodies], np.int64)
    copies = np.bincount(kind)
    first = np.unique(kind, return_index=True)[1]
    _, bucket, kinds = np.unique(buckets[first], return_inverse=True, return_counts=True)
    twice = np.zeros(len(data) + 1, bool)
    if mixed := first[kinds[bucket] > 1].tolist():
        # Each string ends in the least symbol, so that none runs on into the next.
        text = np.concatenate([np.append(data[units.first[i]:units.first[i + 1]].astype(np.int64) + 2, 1) for i in mixed])
        back = np.concatenate([np.append(np.arange(units.first[i], units.first[i + 1]), -1) for i in mixed])
        usable = np.append(inside, np.zeros(len(data) + 1 - len(inside), bool))
        order = back[suffix_array(text)]
        order = order[usable[order]]
        same = hashes[order[1:]] == hashes[order[:-1]]
        same[same] = _equal_strings(data, len(data) - len(hashes) + 1, order[1:][same], order[:-1][same])
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
    # Every copy takes the verdict of its first; all windows of a copied string are repeated.
    window = np.flatnonzero(inside)
    row = np.searchsorted(units.first, window, "right") - 1
    twice[window] = (copies[kind[row]] > 1) | twice[window - units.first[row] + units.first[first[kind[row]]]]
    return twice[:len(inside)]


def remove_repeated_strings(docs: DataFrame, unit: Unit = STRINGS) -> DataFrame:
    """``docs`` (doc_id, text) without bytes of 400-byte strings that also start anywhere else.

    All occurrences go, the first included, in the same text or another;
    overlaps count. Strings are judged on the texts as given and never cross
    them. One row per input row: doc_id, n_units (bytes), n_removed, n_spans
    and kept. Null texts are empty; fully repeated rows count as one document.
    """
    marked = docs.select("doc_id", F.xxhash64("text").alias("mark"), "text")
    return cut_spans(marked, repeated_spans(marked, unit, _repeated, keep_first=False), unit)


def string_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes repeated strings from all documents; the remaining bytes are given by their hash."""
    return remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
