"""Near-duplicate vectors against all pairs, on vectors made up for the tests."""

import numpy as np
import pytest

from tillroll.llm import embedding_duplicates as dup
from tillroll.llm.vector_graph import build, search

SCHEMA = "vec_id long, embedding array<float>, label int, shard string, ball string"


def all_pairs(rows, size):
    good = [k for k, (i, v, *_) in enumerate(rows) if i is not None and v is not None and len(v) == size
            and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    m = np.array([rows[k][1] for k in good], np.float32).astype(float)
    m /= np.linalg.norm(m, axis=1)[:, None]
    linked = m @ m.T >= 0.95
    ids = np.array([rows[k][0] for k in good])
    linked_or_same = linked | (ids[:, None] == ids)
    group = ids.copy()
    while True:
        least = np.where(linked_or_same, group, np.iinfo(int).max).min(1)
        if (least == group).all():
            break
        group = least
    out = [(i, 0, i, True) for k, (i, *_) in enumerate(rows) if k not in set(good)]
    return sorted([*out, *((int(i), int(n) - 1, int(g), bool(i == g)) for i, n, g in zip(ids, linked.sum(1), group))], key=repr)


def made_up_vectors(n, size, noise, seed):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, size))
    crowd = base[0] + noise * rng.normal(size=(n // 3, size))
    chain = base[1] * np.cos(np.linspace(0, 2, 12))[:, None] + base[2] * np.sin(np.linspace(0, 2, 12))[:, None]
    return [[float(np.float32(x)) for x in v] for v in np.concatenate([base, crowd, chain, base[3:6] * 7, base[3:4]])]


@pytest.mark.parametrize("shard, noise", [(65_536, 0.1), (150, 0.1), (150, 0.25)])
def test_groups_equal_all_pairs(spark, monkeypatch, shard, noise):
    monkeypatch.setattr(dup, "SHARD", shard)
    monkeypatch.setattr(dup, "SEARCHING", 200)
    vectors = made_up_vectors(400, 16, noise, 4)
    order = np.random.default_rng(1).permutation(len(vectors)).tolist()
    rows = [(i, vectors[k], i % 3, "s", None) for i, k in enumerate(order)]
    rows += [(9000, None, 1, None, None), (9001, [0.0] * 16, 1, None, None), (9002, [1.0] * 15 + [None], 1, None, None), (9003, [], 1, None, None),
             (9004, [1.0] * 15 + [float("inf")], 1, None, None), (None, vectors[0], 1, None, None), rows[5], rows[5], (7, vectors[200], 1, None, None)]
    got = dup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == all_pairs(rows, 16)


def test_empty_table(spark):
    assert dup.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_to_a_ball_equal_single_comparisons():
    rng = np.random.default_rng(2)
    unit = lambda m: m / np.linalg.norm(m, axis=1)[:, None]
    centre = rng.normal(size=12)
    members, queries = (unit(centre + s * rng.normal(size=(n, 12))) for s, n in ((0.2, 3000), (0.3, 1500)))
    assert (dup.count_links(queries, members, 0.95) == (queries @ members.T >= 0.95).sum(1)).all()


def test_searches_find_planted_neighbours():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(5000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    graph, at, _ = build(vectors, 0.95)
    copies = vectors[at[::10]] + 0.02 * rng.normal(size=(len(at[::10]), 32))
    copies /= np.linalg.norm(copies, axis=1)[:, None]
    ids, _ = search(graph, copies.astype(np.float32), dup.audited_width(graph, 0.95))
    assert (ids == np.arange(0, len(at), 10)[:, None]).any(1).mean() >= 0.9
