"""Hard negatives against a plain search over all rows, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, home string, block long"


def plain_search(rows):
    sound = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and len(vector) == 6 and all(x is not None and np.isfinite(x) for x in vector):
            point = [int(np.floor(256 * float(np.float32(x)))) for x in vector]
            sound[i] = min(sound.get(i, (label, point)), (label, point))
    out = []
    for a, (label, point) in sound.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(point, p)), i, other) for i, (other, p) in sound.items() if i != a)
        for s, positive, _ in [r for r in scored if r[2] == label][:5]:
            near = [r for r in scored if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s]
            out += [(a, positive, rank, i, -s, -n) for rank, (n, i, _) in enumerate(near[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, windows", [(1024, 4096), (16, 20)])
def test_negatives_equal_a_plain_search(spark, monkeypatch, block, windows):
    monkeypatch.setattr(mining, "BLOCK", block)
    monkeypatch.setattr(mining, "SLICE", 3 * block)
    monkeypatch.setattr(mining, "WINDOWS", windows)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 6))
    rows = [(i, int(rng.integers(4)), [float(x) for x in centres[i % 8] + 0.3 * rng.normal(size=6)], "h", 1) for i in range(300)]
    crowd = [(1000 + i, i % 3, rows[10][2], None, None) for i in range(80)]
    odd = [(20, None, rows[1][2], "h", 1), (None, 1, rows[1][2], "h", 1), (2000, 1, None, "h", 1), (2010, 1, [1.0] * 5 + [None], "h", 1),
           (2020, 1, [1.0] * 5 + [float("nan")], "h", 1), (2030, 2, [], "h", 1), (2040, 2, [0.0] * 6, "h", 1), rows[7], rows[30],
           (30, 0, rows[31][2], "h", 1)]
    table = [*rows, *crowd, *odd]
    got = mining.hard_negatives(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_search(table)


def test_empty_table_and_no_anchor(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mining.hard_negatives(spark.createDataFrame([(1, 1, [1.0], "", 1)], SCHEMA), F.lit(None).cast("boolean")).count() == 0


def test_curve_visits_every_cell_and_moves_one_step_at_a_time():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    keys = [k.tobytes() for k in mining.curve_keys(cells, 3)]
    assert len(set(keys)) == len(cells)
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_bounds_exclude_no_score():
    import pyarrow as pa

    rng = np.random.default_rng(5)
    points, rows = rng.integers(-50, 50, (20, 4)), rng.integers(-50, 50, (30, 4))
    scores = points @ rows.T
    zones = pa.table({"least": [rows.min(0)], "most": [rows.max(0)]})
    for low, high in ((scores.max(1), scores.max(1)), (scores.min(1), scores.min(1))):
        windows = pa.table({"point": list(points), "low": low, "high": high})
        assert mining._reachable(windows, zones).all()
