"""Near duplicates by SimHash fingerprints, found through blocks of equal bits.

1. A fingerprint has the 64 majority bits of the hashes of a text's 3-word shingles,
   repeats included.
2. Each distinct fingerprint is cut into ``BLOCKS`` blocks. Two of them that differ in
   ``DISTANCE`` bits differ in as many blocks at most, so they agree in all the others:
   fingerprints meet under each choice of ``BLOCKS - DISTANCE`` blocks. With half of
   all bits in a key, unrelated ones rarely meet.
3. Those that meet are compared bit by bit. Each key gives links from every member to one
   that it reaches, not all pairs, and the links are joined to components.

Equal fingerprints are one row from step 2 on, however many texts share them. A key
with more than ``CROWD`` members is compared part against part, in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import tables
from paylens.llm.components import components

WIDTH, SEED = 3, 42
BLOCKS, DISTANCE = 6, 3
#: Members of one key that one task compares with each other, and rows that one task takes.
CROWD, ROWS = 20_000, 200_000
#: Shingles whose bits are counted at once.
STEP = 1 << 16


def fingerprint(text: bytes) -> int:
    """The SimHash of a text, as a signed 64-bit number.

    A-Z are lower-cased; words end at spaces and ``\\t\\n\\v\\f\\r``. A text of fewer than
    ``WIDTH`` words is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(min(WIDTH, len(words)))], strict=False))
    count = max(1, len(words) - WIDTH + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    ones = sum(np.unpackbits(hashes[at : at + STEP].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64) for at in range(0, count, STEP))
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch["text"].cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])


def block_masks(blocks: int = BLOCKS, distance: int = DISTANCE) -> list[int]:
    """For each choice of blocks on which two close fingerprints can agree, its bits."""
    ends = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def links_within(prints: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links between close ones of distinct ``prints``, so that all that can reach each other stay connected."""
    left, a, b = prints, [], []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= distance
            if near.any():
                found, left = left[near], left[~near]
                a.append(np.full(len(found), at))
                b.append(found)
                queue += list(found)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _links(part: pd.DataFrame) -> pd.DataFrame:
    part = part.sort_values("key", kind="stable")
    keys, prints = part["key"].to_numpy(), part["fingerprint"].to_numpy()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.r_[starts[1:], len(keys)]
    met = ends - starts > 1
    links = [links_within(prints[i:j]) for i, j in zip(starts[met], ends[met], strict=True)]
    a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*links, strict=True) if links else ((), ())))
    return pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """``a, b``: links between ``prints`` (distinct ``fingerprint``) that connect all within ``DISTANCE`` bits."""
    own = [F.struct(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64)))).alias("key")) for i, mask in enumerate(block_masks())]
    keyed = prints.select("fingerprint", F.inline(F.array(*own)))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    tasks = prints.count() * len(own) // ROWS + 1

    parts = F.ceil(F.col("members") / CROWD).cast("int")
    mine, other = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = keyed.join(sizes, "key").withColumn("parts", parts).select("fingerprint", "key", "parts", mine.alias("mine"), other.alias("other"))
    # Keys of usual size share a task with others; a crowded one has a task for each pair of its parts.
    task = F.when(F.col("parts") == 1, F.pmod("key", F.lit(tasks))).otherwise(F.col("key"))
    placed = placed.select("fingerprint", "key", task.alias("task"), F.col("parts") > 1, F.least("mine", "other").alias("x"), F.greatest("mine", "other").alias("y"))
    return placed.groupBy("task", "(parts > 1)", "x", "y").applyInPandas(_links, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest ``doc_id``
    that links of ``DISTANCE`` or fewer differing bits reach, the row's own included.
    Null, empty and blank texts have fingerprint zero and are linked like any other. A
    null ``doc_id`` gets a null component. Rows that repeat a ``doc_id`` are linked by
    their texts alone. Other columns of ``docs`` are ignored.
    """
    found = tables.cut(docs.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"))
    prints = tables.cut(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    roots = components(close_fingerprints(prints.select("fingerprint")), "a", "b")
    linked = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    linked = tables.cut(linked)
    named = linked.join(linked.groupBy("root").agg(F.min("first").alias("component")), "root").select("fingerprint", "copies", "component")
    rows = tables.look_up(found, named, "fingerprint", "copies")
    return rows.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash and near-duplicate component of every document."""
    return near_duplicates(tables.read(spark, data_dir, "documents"))
