"""Passage and string removal against brute force, with short windows over made-up texts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import substrings, suffixes, windows
from tillroll.session import materialize

COLUMNS = "doc_id long, text string, source string, mark string"


either_bucket = pytest.mark.parametrize("bucket", [20_000, 3], ids=["sorted buckets", "large buckets"])


def made_up_texts(letters, gap, seed=5):
    rng = random.Random(seed)
    parts = [gap.join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(12)]
    texts = [gap.join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(60)]
    rows = [(i, t, "s", None) for i, t in enumerate(texts)]
    return [*rows, rows[3], (100, None, None, "x"), (101, "", "s", "x"), (None, texts[1], "s", None), (102, "é ß\n\tü ", None, None),
            (103, letters[0] + gap + gap.join([letters[1]] * 90), "s", "x")]


def expected(rows, window, split, join, keep_first):
    docs = sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0))
    units = {r[0]: split((r[1] or "").encode()) for r in docs}
    places = {}
    for r in docs:
        for i in range(len(units[r[0]]) - window + 1):
            places.setdefault(tuple(units[r[0]][i:i + window]), []).append((r[0], i))
    gone = {i: [False] * len(u) for i, u in units.items()}
    for found in places.values():
        for doc, at in found[1:] if keep_first else found * (len(found) > 1):
            gone[doc][at:at + window] = [True] * window
    return sorted(((r[0], len(units[r[0]]), sum(gone[r[0]]), join(u for u, g in zip(units[r[0]], gone[r[0]]) if not g))
                   for r in rows), key=repr)


def results(df):
    return sorted(((r.doc_id, r.n_units, r.n_removed, bytes(r.kept)) for r in df.collect()), key=repr)


@either_bucket
def test_later_passages_go(spark, bucket):
    rows = made_up_texts(["tin", "oak", "elm", "ash", "fir"], " ")
    unit = substrings.WORDS._replace(window=6, seed=3, bucket=bucket)
    got = results(substrings.remove_repeated_passages(spark.createDataFrame(rows, COLUMNS), unit))
    assert got == expected(rows, 6, bytes.split, b" ".join, keep_first=True)


@either_bucket
def test_all_repeated_strings_go(spark, bucket):
    rows = made_up_texts(list("abé"), "")
    unit = suffixes.STRINGS._replace(window=12, seed=4, bucket=bucket)
    got = results(suffixes.remove_repeated_strings(spark.createDataFrame(rows, COLUMNS), unit))
    assert got == expected(rows, 12, list, bytes, keep_first=False)


@pytest.mark.parametrize("remove, unit, split, join, keep_first", [
    (substrings.remove_repeated_passages, substrings.WORDS._replace(window=6, seed=3, bucket=3), bytes.split, b" ".join, True),
    (suffixes.remove_repeated_strings, suffixes.STRINGS._replace(window=12, seed=4, bucket=3), list, bytes, False)], ids=["passages", "strings"])
def test_a_text_names_a_string_that_it_repeats_once(spark, monkeypatch, remove, unit, split, join, keep_first):
    stored = []
    monkeypatch.setattr(windows, "materialize", lambda df, purpose: stored.append((purpose, materialize(df, purpose))) or stored[-1][1])
    # Made-up texts that say one line over and over.
    rows = [(i, f"{i} " + "oak elm ash fir tin yew bay box " * 30 + f"{i}", "s", None) for i in range(5)]
    got = results(remove(spark.createDataFrame(rows, COLUMNS), unit))
    assert got == expected(rows, unit.window, split, join, keep_first)
    common = [df.groupBy("minimiser", "string", "doc_id").count().agg({"count": "max"}).first()[0] for purpose, df in stored if purpose == "common_strings"]
    assert common[0] == 1 and set(common) <= {1, None}


def test_empty_table(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert substrings.remove_repeated_passages(empty).count() == 0
    assert suffixes.remove_repeated_strings(empty).count() == 0


def test_a_full_bucket_fits_in_memory():
    unit = suffixes.STRINGS
    rng = np.random.default_rng(3)
    shared = rng.integers(97, 123, 600, np.uint8).tobytes()
    bodies = [rng.integers(97, 123, 168, np.uint8).tobytes() + shared for _ in range(unit.bucket)]
    rows = pa.RecordBatch.from_pydict({"minimiser": [1] * len(bodies), "doc_id": list(range(len(bodies))), "mark": [0] * len(bodies),
                                       "start": [0] * len(bodies), "body": bodies})
    tracemalloc.start()
    spans = pa.Table.from_batches(windows._sort_buckets(unit, suffixes._repeated)(iter([rows])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # A few letters before the shared part agree by chance.
    assert all(160 < low <= 168 for low in spans["low"].to_pylist()) and spans["high"].to_pylist() == [768] * len(bodies)
    assert peak < 350e6


def test_strings_around_a_common_passage_are_cut_into_few_parts():
    unit = suffixes.STRINGS
    rng = np.random.default_rng(4)
    letters = lambda n: rng.integers(97, 123, n, np.uint8).tobytes()
    passage = letters(500)
    # Made-up texts that all hold one passage, each between letters of its own.
    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "mark": [0] * 40, "text": [letters(500) + passage + letters(500) for _ in range(40)]})
    strings = pa.Table.from_batches(windows._pack(unit)(iter([texts]))).combine_chunks()
    width = (unit.window - unit.seed + 1) // 6
    parts = pa.Table.from_batches(windows._parts(unit, width)(iter(strings.to_batches())))
    held = lambda rows: sorted((d, s + i) for d, s, n in zip(*(rows[c].to_pylist() for c in ("doc_id", "start", "size"))) for i in range(n - unit.window + 1))
    assert held(parts) == held(strings) and parts.num_rows < 8 * strings.num_rows
    meets = {}
    for key, doc, start in zip(*(parts[c].to_pylist() for c in ("minimiser", "doc_id", "start"))):
        meets.setdefault(key, set()).add(doc)
    # Only parts whose windows can all reach into the passage meet others.
    assert {len(d) for d in meets.values()} == {1, 40}


def test_suffix_array_is_the_sorted_order():
    rng = np.random.default_rng(1)
    for _ in range(500):
        symbols = rng.integers(1, rng.integers(2, 5), rng.integers(1, 40))
        order = sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())
        assert suffixes.suffix_array(symbols).tolist() == order
