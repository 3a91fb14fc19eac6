"""Near-duplicate groups and benchmark leaks against brute force over made-up texts."""

import itertools
import random

import pytest

from tillroll.llm import near_duplicates
from tillroll.llm.near_duplicates import Rule

COLUMNS = "doc_id long, text string, __id string, tile string"


def made_up_docs():
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([2, 30, 120]))]
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text))
    rng.shuffle(rows)
    docs = [(i, t, None, "x") for i, t in enumerate(rows)]
    return [*docs, (900, docs[4][1].upper() + "\n", "x", None), (901, None, None, None), (902, " \t", None, None),
            (903, "", None, None), docs[2], (None, docs[1][1], None, None), (904, "one two", None, None), (905, "ONE  Two", None, None)]


def brute_components(rows, rule):
    def shingles(text):
        words = (text or "").lower().split()
        n = min(rule.shingle, len(words))
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if common and group[i] != group[j] and 100 * common >= rule.percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted(((r[0], len(shingles(r[1])), group.get(r[0])) for r in rows), key=repr)


@pytest.mark.parametrize("rule", [Rule(), Rule(shingle=3, percent=85)])
@pytest.mark.parametrize("at_once", [20_000, 12])
def test_groups_equal_brute_force(spark, monkeypatch, rule, at_once):
    monkeypatch.setattr(near_duplicates, "SIGNATURES_AT_ONCE", at_once)
    monkeypatch.setattr(near_duplicates, "SHINGLES_AT_ONCE", 100 * at_once)
    rows = made_up_docs()
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, COLUMNS), rule).collect()
    assert sorted(map(tuple, got), key=repr) == brute_components(rows, rule)


def test_one_of_each_group_stays(spark):
    rows = made_up_docs()
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, COLUMNS))
    assert kept.columns == ["doc_id", "text", "__id", "tile"]
    want = [r for r, (i, _, c) in zip(sorted(rows, key=lambda r: repr(r[0])), sorted(
        brute_components(rows, Rule()), key=lambda r: repr(r[0]))) if i == c]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)


def test_no_documents(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], COLUMNS)).count() == 0
