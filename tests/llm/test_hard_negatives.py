"""Hard negatives against all pairs, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score double, rank string"


def by_hand(rows):
    ready = [(i, [math.floor(256 * x) for x in e], y) for i, e, y, *_ in rows if None not in (i, e, y) and all(x is not None and math.isfinite(x) for x in e)]
    out = []
    for a, (anchor, vector, label) in enumerate(ready):
        if anchor % 10:
            continue
        scored = sorted((-sum(p * q for p, q in zip(vector, e, strict=False)), i, y, b) for b, (i, e, y) in enumerate(ready))
        for score, positive, _, _ in [s for s in scored if s[2] == label and s[3] != a][:5]:
            fitting = [(-s, i) for s, i, y, _ in scored if y != label and 30 * -score <= 100 * -s <= 90 * -score]
            out += [(anchor, positive, k + 1, i, -score, s) for k, (s, i) in enumerate(fitting[:10])]
    return sorted(out)


def clustered(seed, count, spread):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 6))
    return [(i, (centres[i % 4] + spread * rng.normal(size=6)).tolist(), int(rng.integers(0, 4)), 0.5, None) for i in range(count)]


@pytest.mark.parametrize("spread", [0.01, 1.0])
@pytest.mark.parametrize("block", [hard_negatives.BLOCK, 5])
def test_equal_to_all_pairs(spark, monkeypatch, spread, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "STEP", 37)
    rows = clustered(3, 300, spread)
    odd = [(None, [1.0] * 6, 1), (400, None, 1), (410, [1.0] * 6, None), (420, [1.0, None], 1), (430, [math.nan] * 6, 1), (440, [math.inf] * 6, 1), (450, [], 1), (460, [0.5, 1.5], 2), (470, [0.0] * 6, 3), (3, [9.0] * 6, 0)]
    rows += [(*r, 0.1, "x") for r in odd] + rows[:25] + rows[:1]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == by_hand(rows)
    assert len(got) > 300


def test_tree_reaches_each_anchor_after_its_parent():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * rng.normal(size=(60, 4)))
    vectors[7] = vectors[9]
    seen = {-1}
    for at, parent, edge, done in hard_negatives.spanning_tree(vectors):
        assert parent in seen and at not in seen
        assert parent < 0 or edge == pytest.approx(np.linalg.norm(vectors[at] - vectors[parent]))
        seen = (seen | {at}) - set(done)
    assert seen == {-1}
    assert [s.anchor for s in hard_negatives.spanning_tree(vectors[:1])] == [0] and not hard_negatives.spanning_tree(vectors[:0])


def test_bounds_spare_far_candidates():
    """Along short edges most candidates are never scored."""
    rng = np.random.default_rng(2)
    points = np.floor(256 * (np.array([8.0, 0, 0]) + 0.01 * rng.normal(size=(20, 3))))
    anchors = hard_negatives.Anchors(np.arange(20), np.arange(20), np.zeros(20, int), points, hard_negatives.spanning_tree(points))
    others = np.floor(256 * np.c_[np.linspace(-8, 8, 1000), rng.normal(size=(1000, 2))])
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ other

    windows = np.tile([2.0**21, 2.0**21 * 1.2], (20, 1, 1))
    hard_negatives.first_in_windows(anchors, windows, 10, False, [(np.arange(100, 1100), np.arange(100, 1100), np.ones(1000, int), others.view(Counted))])
    assert sum(scored) < 0.2 * 20 * 1000


def test_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(spark.createDataFrame([(10, [1.0], 1, 0.0, "")], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
