"""Hard negatives for contrastive training, searched along a spanning tree of the anchors.

An anchor's positives are the rows of its label that score highest with it. Its hard negatives have
another label and score close to a positive, but not so close that they may be mislabelled:
within a window of shares of the positive's score.

The anchors of a block form a minimum spanning tree. A candidate's score at an anchor differs from its
score at the parent anchor by at most the length of the edge times the candidate's norm. So
along the tree each anchor gets bounds for all candidates, and only candidates whose bounds meet
its windows, above the ones already found there, are scored.

Anchors grow with the data, so they are taken in blocks of bounded size, each of which is broadcast and
meets every row once. Tasks keep the first few candidates of each window and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm import tables
from paylens.session import run_folder

#: Components are rounded down to multiples of 1 / SCALE, so scores are whole numbers.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: Percent of a positive's score that its negatives have.
LOWEST, HIGHEST = 30, 90
#: Anchors of a block, and candidates that a task scores at once.
BLOCK, STEP = 4096, 4096
#: Scores are exact below this number and limited to it.
MOST = 2.0**53
NO_ID = np.iinfo(np.int64).max


class Step(NamedTuple):
    """One anchor on the way through the tree, and the anchors whose bounds nobody needs after it."""

    anchor: int
    parent: int
    edge: float
    done: list[int]


def spanning_tree(vectors: np.ndarray) -> list[Step]:
    """The anchors of a minimum spanning tree, parents before their children."""
    count = len(vectors)
    nearest, parents, children = np.full(count, np.inf), np.full(count, -1), [[] for _ in range(count)]
    norms, left, at = (vectors**2).sum(1), np.ones(count, bool), 0
    for _ in range(count - 1):
        left[at] = False
        squares = norms + norms[at] - 2 * (vectors @ vectors[at])
        closer = left & (squares < nearest)
        nearest[closer], parents[closer] = squares[closer], at
        at = int(np.argmin(np.where(left, nearest, np.inf)))
        # Where all distances overflow, any anchor left will do.
        at = at if left[at] else int(np.argmax(left))
        parents[at] = max(parents[at], 0)
        children[parents[at]].append(at)
    steps, stack = [], [0] if count else []
    while stack:
        at = stack.pop()
        stack += children[at]
        parent = int(parents[at])
        last = parent >= 0 and children[parent][0] == at
        edge = float(np.linalg.norm(vectors[at] - vectors[parent])) if parent >= 0 else 0.0
        steps.append(Step(at, parent, edge, ([parent] if last else []) + ([] if children[at] else [at])))
    return steps


class Anchors(NamedTuple):
    rows: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    steps: list[Step]


def _vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Whole-numbered components; missing ones at the end count as zero."""
    column, out = batch["embedding"], np.zeros((len(batch), width))
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(batch)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


def first_in_windows(anchors: Anchors, windows: np.ndarray, count: int, same_label: bool, chunks: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the first ``count`` candidates in each window of each anchor, by falling
    score and rising id.

    ``windows`` has the lowest and highest score by anchor and window. ``chunks`` gives
    rows, ids, labels and vectors. Candidates have the anchor's label or, without ``same_label``, another one.
    """
    shape = *windows.shape[:2], count
    best, best_ids = np.full(shape, -np.inf), np.full(shape, NO_ID)
    for rows, ids, labels, vectors in chunks:
        norms = np.linalg.norm(vectors, axis=1) * (1 + 1e-9)
        bounds = {-1: (np.full(len(ids), -np.inf), np.full(len(ids), np.inf))}
        for at, parent, edge, done in anchors.steps:
            low, high = bounds[parent]
            low, high = low - (edge * norms + 1), high + (edge * norms + 1)
            least, most = np.maximum(windows[at, :, 0], best[at, :, -1]).min(), windows[at, :, 1].max()
            suits = ((labels == anchors.labels[at]) == same_label) & (rows != anchors.rows[at])
            open_ = np.flatnonzero(suits & (high >= least) & (low <= most))
            if 2 * len(open_) > len(ids):
                low = high = np.clip(vectors @ anchors.vectors[at], -MOST, MOST)
            elif len(open_):
                low[open_] = high[open_] = np.clip(vectors[open_] @ anchors.vectors[at], -MOST, MOST)
            scores = high[open_]
            for k, (lowest, highest) in enumerate(windows[at]):
                inside = np.flatnonzero((scores >= max(lowest, best[at, k, -1])) & (scores <= highest))
                if len(inside) > count:
                    inside = inside[scores[inside] >= np.partition(scores[inside], -count)[-count]]
                if len(inside):
                    both, both_ids = np.r_[best[at, k], scores[inside]], np.r_[best_ids[at, k], ids[open_[inside]]]
                    first = np.lexsort((both_ids, -both))[:count]
                    best[at, k], best_ids[at, k] = both[first], both_ids[first]
            bounds[at] = low, high
            for gone in done:
                del bounds[gone]
    return best, best_ids


def _search(shared, width: int, count: int, same_label: bool) -> Callable:
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = batch.slice(at, STEP)
                yield *(part[c].to_numpy() for c in ("row", "vec_id", "label")), _vectors(part, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = shared.value
        best, ids = first_in_windows(anchors, windows, count, same_label, chunks(batches))
        found = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_pydict({"anchor": found[0], "number": found[1], "score": best[found].astype(np.int64), "found_id": ids[found]})

    return run


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` candidates of each window, out of those that the tasks found."""
    order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of ``vectors``
    (``vec_id``, ``embedding``, ``label``): for each row with ``is_anchor`` and each of its
    ``positives`` best rows of the same label, the first ``negatives`` rows of other labels whose score is
    ``LOWEST`` to ``HIGHEST`` percent of the positive's.

    Scores are inner products of components in units of 1 / ``SCALE``. Ties go to the smaller id.
    Rows without an id, label or vector, or with a component that is null or not finite, take no part.
    A shorter vector counts as if it ended in zeros. Repeated rows are rows of their own: a copy of an anchor can be
    its positive. Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = F.coalesce(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
    ready = vectors.where(whole & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    ready = ready.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.monotonically_increasing_id().alias("row"))
    ready = tables.cut(ready)
    count, width = ready.agg(F.count_if("is_anchor"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    rows, folder = ready.select("row", "vec_id", "label", "embedding"), run_folder(spark, "negatives")
    found_columns = "anchor long, number long, score long, found_id long"

    blocks = -(-count // BLOCK) or 1
    for block in range(blocks):
        own = rows.where(ready["is_anchor"] & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == block)).toArrow().combine_chunks()
        own = (own.to_batches() or [pa.RecordBatch.from_pylist([], own.schema)])[0]
        points = _vectors(own, width)
        anchors = Anchors(*(own[c].to_numpy() for c in ("row", "vec_id", "label")), points, spanning_tree(points))

        everything = np.tile([-np.inf, np.inf], (len(points), 1, 1))
        shared = spark.sparkContext.broadcast((anchors, everything))
        best = _ranked(rows.mapInArrow(_search(shared, width, positives, True), found_columns), positives).toPandas()
        shared.unpersist()

        # A window for each positive; those of missing positives are empty.
        windows = np.tile([np.inf, -np.inf], (len(points), positives, 1))
        windows[best["anchor"], best["rank"] - 1] = np.stack([-(-LOWEST * best["score"] // 100), HIGHEST * best["score"] // 100], axis=1)
        shared = spark.sparkContext.broadcast((anchors, windows))
        targets = pd.DataFrame({"anchor": best["anchor"], "number": best["rank"] - 1, "anchor_id": anchors.ids[best["anchor"]], "positive_id": best["found_id"], "positive_score": best["score"]})
        targets = spark.createDataFrame(targets.astype("int64"), "anchor long, number long, anchor_id long, positive_id long, positive_score long")
        found = _ranked(rows.mapInArrow(_search(shared, width, negatives, False), found_columns), negatives)
        found = found.join(F.broadcast(targets), ["anchor", "number"])
        found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/block={block}")
        shared.unpersist()
    return spark.read.parquet(folder).drop("block")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding. Every seventh label is moved on by one, as label
    noise that the upper end of the windows must cope with."""
    rows = tables.read(spark, data_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", noisy), F.col("vec_id") % 100 == 0)
