"""District names one edit apart against all pairs. Names are made up for the test."""

import random
from itertools import combinations

from paylens.plans.spelling import merge_misspelt


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_groups_equal_all_pairs(spark, tmp_path):
    rng = random.Random(3)
    names = ["", "a", "b", "ab", "ba", "é", "éa", "😀b", *("".join(rng.choice("abé") for _ in range(rng.randrange(3, 9))) for _ in range(60))]
    rows = [(rng.choice(["x", "y", None]), rng.choice(names), rng.choice([None, 1.0, 2.5])) for _ in range(300)] + [("x", None, 9.0)]
    expected = set()
    for state in ("x", "y", None):
        own = sorted({n for s, n, _ in rows if s == state and n is not None})
        root = {n: n for n in own}
        for a, b in combinations(own, 2):
            if one_edit(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
        for r in set(root.values()):
            group = [n for n in own if root[n] == r]
            held = [(n, v) for s, n, v in rows if s == state and n in group]
            if len(group) > 1:
                best = min(group, key=lambda n: (-sum(m == n for m, _ in held), n.encode()))
                values = [v for _, v in held if v is not None]
                expected.add((state, best, len(group), len(held), sum(values) if values else None))
    frame = spark.createDataFrame(rows, "state string, district string, amount double")
    assert set(map(tuple, merge_misspelt(frame, str(tmp_path)).collect())) == expected
    corrections = spark.read.parquet(str(tmp_path / "corrections")).collect()
    assert len(corrections) == sum(e[2] - 1 for e in expected)
