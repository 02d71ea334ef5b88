"""Label propagation of linked rows: links cut from round to round, and against the best split."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import sharding, tables


def cut_links(shards_and_groups):
    """Links between rows of one group in different shards."""
    inside = Counter(shards_and_groups)
    groups = Counter(g for _, g in shards_and_groups)
    return sum(n * n for n in groups.values()) // 2 - sum(n * n for n in inside.values()) // 2


def test_cut_links_never_rise_and_quotas_hold(spark):
    rng, shards = Random(5), 6
    members = [(unit, shard, rng.randrange(1, 4)) for unit in range(900) for shard in range(shards) if rng.random() < 0.4]
    parts = spark.createDataFrame(members, "unit long, shard int, members long")
    held = Counter()
    for _, shard, n in members:
        held[shard] += n
    room = [held[s] + 20 for s in range(shards)]  # nearly full, so rows can only change places

    def cut(rows):
        totals = Counter()
        for r in rows:
            totals[r.unit] += r.members
        return sum(n * n for n in totals.values()) - sum(r.members**2 for r in rows)

    cuts = [cut(parts.collect())]
    for _ in range(4):
        parts = sharding.propagate(parts, room, rounds=1)
        cuts.append(cut(parts.collect()))
        load = {r.shard: r.n for r in parts.groupBy("shard").agg(F.sum("members").alias("n")).collect()}
        assert all(load[s] < 1.1 * room[s] for s in range(shards))
    assert cuts == sorted(cuts, reverse=True)
    assert cuts[-1] < cuts[0] / 10
    assert parts.agg(F.sum("members")).first()[0] == sum(held.values())


def test_moves_allowed_keep_shards_within_their_room():
    rng = np.random.default_rng(1)
    for _ in range(50):
        wished = rng.integers(0, 100, (5, 5))
        room = wished.sum(axis=1) + rng.integers(0, 30, 5)
        share = sharding.allowed(wished, list(room))
        assert ((share >= 0) & (share <= 1)).all()
        moves = wished * share
        np.fill_diagonal(moves, 0)
        assert (wished.sum(axis=1) + moves.sum(axis=0) - moves.sum(axis=1) <= room + 1).all()
    # Full shards exchange rows although none has room.
    assert sharding.allowed(np.array([[5, 5], [5, 5]]), [10, 10])[0, 1] == 1


@pytest.mark.parametrize("sizes, alone", [([2, 2, 2], 3), ([3, 2], 4), ([4, 2], 3), ([2, 2, 2, 2], 1), ([3, 3, 3], 0)])
@pytest.mark.parametrize("large", [sharding.LARGE, 10])
def test_small_tables_are_cut_as_little_as_possible(spark, monkeypatch, sizes, alone, large):
    monkeypatch.setattr(sharding, "LARGE", large)
    groups = [g for g, n in enumerate(sizes) for _ in range(n)] + [None] * alone
    labels = [g if g is not None else -1 - i for i, g in enumerate(groups)]
    best = min(
        cut_links(list(zip(split, labels, strict=True)))
        for split in product(range(3), repeat=len(groups))
        if max(map(split.count, range(3))) - min(map(split.count, range(3))) <= 1
    )
    rows = spark.createDataFrame(list(enumerate(groups)), "row long, same long")
    placed = sorted(sharding.balanced_shards(tables.cut(rows), "same", 3).collect(), key=lambda r: r.row)
    counts = Counter(r.shard for r in placed)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert cut_links([(r.shard, labels[r.row]) for r in placed]) == best
