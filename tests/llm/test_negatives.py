import math

import numpy as np
from pyspark.sql import functions as F

from revlens.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor_id string"


def expected(rows, is_anchor):
    rows = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows]
    out = set()
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i and len(w) == len(v))
        for p, like, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(s, j) for s, j, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out |= {(i, like, n, j, -p, -s) for n, (s, j) in enumerate(fit, 1)}
    return out


def test_negatives_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    rows = [(i, int(draw.integers(0, 4)), (centres[i % 6] + draw.normal(size=8) * 0.2).tolist()) for i in range(400)]
    # Many copies of one vector tie; a few are far larger or shorter than the others.
    rows += [(i, i % 3, rows[5][2]) for i in range(400, 480)]
    rows += [(i, i % 2, (draw.uniform(-1e6, 1e6, size=8)).tolist()) for i in range(480, 500)] + [(i, i % 2, [0.5, 0.25]) for i in range(500, 520)]
    unusable = [(None, 1, [1.0] * 8), (601, None, [1.0] * 8), (602, 1, None), (603, 1, [1.0] * 7 + [None]), (605, 1, [float("nan")] * 8),
                (610, 2, [float("inf")] * 8), (615, 1, []), (620, 1, [3e30] * 8)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + rows[:50] + unusable], SCHEMA)
    want = expected(rows, lambda i: i % 5 == 0)
    assert len(want) > 500
    for size in (20_000, 90):
        monkeypatch.setattr(negatives, "ROWS_A_BLOCK", size)
        monkeypatch.setattr(negatives, "ANCHORS_A_BLOCK", size)
        found = negatives.mine(frame, F.col("vec_id") % 5 == 0).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_no_rows_or_anchors(spark):
    frame = spark.createDataFrame([(1, 1, [1.0], "x"), (2, 2, [1.0], "x")], SCHEMA)
    assert negatives.mine(frame.limit(0), F.col("vec_id") == 1).collect() == []
    assert negatives.mine(frame, F.col("vec_id") == 7).collect() == []
    assert negatives.mine(frame, F.col("vec_id") == 1).collect() == []


def test_first_looks_only_at_the_given_places():
    scores, ids = np.array([9, 5, 7, 7, 7, -2]), np.array([1, 2, 30, 10, 20, 3])
    first = lambda places, k: negatives._first(np.array(places, dtype=int), scores, ids, k).tolist()
    assert first([1, 2, 3, 4, 5], 2) == [3, 4]
    assert first([5, 1], 3) == [1, 5]
    assert first([], 3) == []
