"""SimHash near duplicates against all pairs, on texts made up for the test."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from paylens.llm import simhash

ODD = [None, "", " \n", "one", "ONE", "one two", "one two three", "É é", "x" * 5000, "a b " * 3000, "\0", "😀 日本語 。"]


def bits_by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components_by_hand(ids, prints):
    root = {i: i for i in ids}
    for a, b in combinations(ids, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


@pytest.mark.parametrize("crowd", [simhash.CROWD, 4])
def test_components_equal_all_pairs(docs_of, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(1)
    base = [" ".join(f"w{rng.randrange(900)}" for _ in range(150)) for _ in range(12)]
    near = []
    for text in base[:4] * 15:
        words = text.split()
        words[rng.randrange(len(words))] = f"new{rng.random()}"
        near.append(" ".join(words))
    texts = ODD + base + near + base[:2] * 5
    prints = [bits_by_hand(t) for t in texts]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs_of(texts)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert {i: r.component_id for i, r in got.items()} == components_by_hand(range(len(texts)), prints)
    assert len({r.component_id for r in got.values()}) < len(texts) - 30


def test_every_close_pair_shares_a_block():
    masks = simhash.block_masks()
    assert len(masks) == 20
    for flipped in combinations(range(0, 64, 3), 3):
        assert any(all(not mask >> bit & 1 for bit in flipped) for mask in masks)


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 1 << 14, 700))
    a, b = simhash.links_within(prints)
    assert len(a) < len(prints)
    assert all((int(x) ^ int(y)).bit_count() <= 3 for x, y in zip(a, b, strict=True))
    root = components_by_hand(range(len(prints)), prints.tolist())
    assert len(prints) - len(a) == len(set(root.values()))


def test_repeated_ids_null_ids_and_no_rows(spark, docs_of):
    text = "the same words in both of these rows"
    rows = spark.createDataFrame([(5, text), (5, "quite another text stands in this row"), (None, text), (3, text)], "doc_id long, text string")
    got = {(r.doc_id, r.fingerprint == f"{bits_by_hand(text):016x}"): r.component_id for r in simhash.near_duplicates(rows).collect()}
    assert got == {(5, True): 3, (5, False): 5, (None, True): None, (3, True): 3}
    assert simhash.near_duplicates(docs_of([])).count() == 0
