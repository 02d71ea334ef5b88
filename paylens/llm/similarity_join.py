"""Exact near-duplicate join of documents by the Jaccard similarity of their word shingles.

A token-group matrix keeps the join from comparing everything with everything:

1. Every text becomes its set of 5-word shingles (64-bit hashes). Documents with
   equal sets are one class; only one document of a class goes on.
2. Each class is sketched by its ``SKETCH`` smallest hashes. Classes gather in
   groups under the sketch token that most classes hold, so near copies meet.
3. The matrix holds, per group, the union of its members' sketch tokens. A class
   linked with a member must share at least ``NEEDED`` tokens with that union.
4. Only groups that reach this bound are opened: the class joins them with its whole
   set, and each group compares whole sets exactly.

Two sets at the threshold of 0.8 share fewer than ``NEEDED`` of the ``SKETCH``
smallest hashes of their union with a chance under 1e-11; sets smaller than the
sketch are in it whole. Whatever passes is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import hashing, tables
from paylens.llm.components import components

SKETCH, NEEDED = 32, 8
PERCENT = 80
BLOCK = 2000


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for _, *chunk in hashing.text_chunks(batch["text"]) for s in hashing.shingle_sets(*chunk)]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "class_id": pa.array([int((hashing.mix(s + hashing.BASE).sum() ^ s.sum()).view(np.int64)) if len(s) else None for s in sets], pa.int64()),
            "tokens": pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
        })


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for _, *chunk in hashing.text_chunks(batch["text"]) for s in hashing.shingle_sets(*chunk)]
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "places": batch["places"], "shingles": pa.array(sets, pa.binary())})


def linked_within(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the first set that it reaches by links of at least ``percent`` similarity.

    With the shingles of each set in order from rare to common, linked sets share one of
    the first few, so sets that only have a common passage in common are never compared.
    Sets already reached leave the index: a group of near copies costs little more than one pass.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(held), np.int64)
    rank[np.argsort(held, kind="stable")] = np.arange(len(held))
    owner = np.repeat(np.arange(len(sets)), sizes)
    ids = rank[ids]
    ids = ids[np.lexsort((ids, owner))]
    starts = np.cumsum(sizes) - sizes
    leading = np.arange(len(ids)) - starts[owner] <= sizes[owner] - -(-percent * sizes[owner] // 100)
    order = np.flatnonzero(leading)[np.argsort(ids[leading], kind="stable")]
    key, holder = ids[order], owner[order]
    leads = np.bincount(owner[leading], minlength=len(sets))
    root, mark, indexed = np.full(len(sets), -1), np.zeros(len(held), bool), len(sets)
    left = len(sets)
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first], queue, left = first, [first], left - 1
        while queue and left:
            if 2 * left < indexed:
                live = root[holder] < 0
                key, holder, indexed = key[live], holder[live], left
            at = queue.pop()
            own = ids[starts[at] : starts[at] + sizes[at]]
            met = np.zeros(len(sets), bool)
            met[holder[_ranges(*(np.searchsorted(key, own[: leads[at]], side) for side in ("left", "right")))]] = True
            near = np.flatnonzero(met & (root < 0))
            near = near[100 * np.minimum(sizes[near], sizes[at]) >= percent * np.maximum(sizes[near], sizes[at])]
            if not len(near):
                continue
            mark[own] = True
            common = np.add.reduceat(mark[ids[_ranges(starts[near], starts[near] + sizes[near])]], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            mark[own] = False
            near = near[100 * common >= percent * (sizes[at] + sizes[near] - common)]
            root[near] = first
            queue += near.tolist()
            left -= len(near)
    return root


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    lengths = ends - starts
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _links(group: pa.Table) -> pa.Table:
    ids, sets = group["doc_id"].combine_chunks(), group["shingles"].to_pylist()
    order = pc.sort_indices(ids).to_numpy()
    root = linked_within([np.frombuffer(sets[i], np.uint64) for i in order])
    far = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"a": ids.take(pa.array(order[far])), "b": ids.take(pa.array(order[root[far]]))})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable by links. A null or
    blank text has no shingles and is linked with nothing. A null ``doc_id``
    gets a null component. Rows that repeat a ``doc_id`` count as linked.
    """
    docs = docs.select("doc_id", "text")
    sketches = tables.cut(docs.mapInArrow(_sketches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, class_id long, tokens array<long>"))
    classes = sketches.where("class_id is not null and doc_id is not null").groupBy("class_id").agg(F.min("doc_id").alias("doc_id"), F.any_value("tokens").alias("tokens"), F.any_value("n_shingles").alias("n"))

    needed = F.least(F.lit(NEEDED), F.ceil(F.col("n") * PERCENT / 100))
    held = classes.select("doc_id", "n", needed.alias("needed"), F.explode("tokens").alias("token"))
    common = held.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    held = held.join(common, "token")
    grouped = held.groupBy("doc_id").agg(F.count("*").alias("shared"), F.max_by("token", F.struct("holders", "token")).alias("own"), F.any_value("needed").alias("needed"), F.any_value("n").alias("n")).where("shared >= needed")
    held = tables.cut(held.select("doc_id", "token").join(grouped.drop("shared"), "doc_id"))

    matrix = held.select("token", F.col("own").alias("group")).distinct()
    opened = held.join(matrix, "token").groupBy("doc_id", "group").agg(F.count("*").alias("overlap"), F.any_value("needed").alias("needed"), F.any_value("n").alias("n")).where("overlap >= needed").select("doc_id", "group", "n")
    opened = tables.cut(opened)
    # Linked sets differ in size by a quarter at most: in a group above BLOCK members each meets those of its band of sizes and the next.
    band = F.floor(F.log("n") / math.log(1.26)).cast("int")
    members = opened.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    opened = opened.join(members, "group").select("doc_id", "group", F.explode(F.when(F.col("members") > BLOCK, F.array(band, band + 1)).otherwise(F.array(F.lit(0)))).alias("band"))
    # A band above BLOCK members is compared block by block, so that no task holds all of it.
    blocks = opened.groupBy("group", "band").agg(F.count("*").alias("members")).where("members > 1").select("group", "band", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    places = opened.join(blocks, ["group", "band"]).select("doc_id", "group", "band", block.alias("block"), other.alias("other"))
    places = places.groupBy("doc_id").agg(F.collect_set(F.struct("group", "band", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))).alias("places"))

    wanted = docs.join(places, "doc_id")
    sets = wanted.mapInArrow(_whole_sets, wanted.select("doc_id", "places", F.lit(b"").alias("shingles")).schema)
    links = sets.select("doc_id", "shingles", F.inline("places")).groupBy("group", "band", "x", "y").applyInArrow(_links, docs.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).schema)
    roots = components(links, "a", "b")
    named = classes.select("class_id", F.col("doc_id").alias("node")).join(roots, "node", "left").select("class_id", F.coalesce("root", "node").alias("component"))
    return sketches.join(named, "class_id", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(tables.read(spark, data_dir, "documents"))
