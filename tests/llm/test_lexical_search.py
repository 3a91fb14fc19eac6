"""The best documents per item against a plain scorer over all documents, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import lexical_search
from tillroll.llm.lexical_search import best_documents, rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    bags = [(i, Counter(words(t))) for i, t in docs]
    full = sum(1 for _, b in bags if b)
    total = sum(b.total() for _, b in bags)
    holders = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in set(items):
        scored = []
        for i, bag in bags:
            m = 75 + (25 * bag.total() * full) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * full + 2) / (2 * holders[w] + 1))) * (
                1_000_000_000 * bag[w] // (1000 * bag[w] + 12 * m)) for w in words(text) if w in bag)
            if score > 0:
                scored.append((-score, i is not None, i, score))
        out += [(item, rank, i, score) for rank, (_, _, i, score) in enumerate(sorted(scored, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1)]
    return sorted(out, key=repr)


def made_up_texts(n, seed):
    rng = random.Random(seed)
    letters = "aAbBcé9"
    lexicon = ["".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(len(lexicon))]
    return [rng.choice([" ", ", ", "\n", "_"]).join(rng.choices(lexicon, weights, k=rng.choice([1, 8, 60]))) for _ in range(n)]


@pytest.mark.parametrize("slice_docs, at_once, k", [(8192, 1000, 20), (40, 7, 3)])
def test_ranking_equals_a_plain_scorer(spark, monkeypatch, slice_docs, at_once, k):
    monkeypatch.setattr(lexical_search, "SLICE_DOCS", slice_docs)
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    texts = made_up_texts(250, 1)
    docs = [*enumerate(texts), *((300 + i, texts[7]) for i in range(60)), (400, None), (401, ""), (402, " .,"), (5, texts[5]), (None, texts[7]),
            (403, "é" * 70_000 + " " + texts[9])]
    items = [*enumerate(made_up_texts(25, 2)), (30, texts[7]), (30, texts[7]), (31, None), (32, "?"), (33, "unheard"), (None, texts[3])]
    got = rank_documents(spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item string, block int"),
                         spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, word int"), k)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_ranking(docs, items, k)


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert rank_documents(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], items)).count() == 0
    assert rank_documents(spark.createDataFrame([(1, "a")], docs), spark.createDataFrame([], items)).count() == 0


def test_late_words_only_update_documents_already_held():
    rare = (np.array([3]), np.array([1000]))
    common = (np.arange(10), np.full(10, 5))
    docs, scores = best_documents([rare, common], 10, 1)
    assert docs.tolist() == [3] and scores.tolist() == [1005]
    docs, scores = best_documents([rare, common], 10, 3)
    assert docs.tolist() == [3, 0, 1] and scores.tolist() == [1005, 5, 5]
