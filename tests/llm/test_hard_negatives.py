"""Hard negatives against a plain search through all vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import hard_negatives
from skyledger.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string, slot int"


def plain(rows, is_anchor, positives=5, negatives=10):
    whole = lambda v: [math.floor(256 * x) for x in v]
    rows = [(i, whole(v), y) for i, v, y in rows if None not in (i, v, y) and None not in v and all(map(math.isfinite, v))]
    out = []
    for i, v, y in rows:
        if is_anchor(i):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, w, z in rows if j != i)
            for p, j, _ in [x for x in scored if x[2] == y][:positives]:
                fits = [(n, k) for n, k, z in scored if z != y and -30 * p <= -100 * n <= -90 * p][:negatives]
                out += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fits, 1)]
    return sorted(out)


def mined(spark, rows, **more):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **more)
    return sorted(tuple(r) for r in found.collect())


def made_rows(n, scale=1.0):
    """Invented vectors: a third are equal, many scores tie, some rows lack a part."""
    rng = random.Random(n)
    vector = lambda: [rng.choice([-1.0, 0.25, 0.5, 1.0, rng.random()]) * scale for _ in range(4)]
    rows = [(i, [scale, scale / 2, 0.0, scale] if i % 3 == 0 else vector(), rng.randrange(3)) for i in range(n)]
    odd = [None, [], [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf"), 1.0, 1.0, 1.0], [0.0] * 4, [1.0, 2.0]]
    return rows + [(n + k, v, 1) for k, v in enumerate(odd)] + [(n + 10, vector(), None), (None, vector(), 1), (-20, vector(), 7)]


@pytest.mark.parametrize("cells", [False, True])
def test_equals_a_plain_search(spark, monkeypatch, cells):
    if cells:  # many small cells, tiles and slots
        monkeypatch.setattr(hard_negatives, "ROWS_IN_CELL", 40)
        monkeypatch.setattr(hard_negatives, "ANCHORS_IN_CELL", 7)
        monkeypatch.setattr(hard_negatives, "TILE", 50)
    rows = made_rows(250)
    found = mined(spark, rows)
    assert found == plain(rows, lambda i: i % 10 == 0) and len(found) > 500


def test_large_components_stay_exact(spark):
    rows = made_rows(60, scale=3e6)
    assert mined(spark, rows) == plain(rows, lambda i: i % 10 == 0)


def test_no_rows_and_repeated_rows(spark):
    assert mined(spark, []) == []
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2), (2, [0.5], 2)]
    assert [r[:4] for r in mined(spark, rows)] == [(0, 1, 1, 2), (0, 1, 2, 2)]
