"""Documents that contain benchmark passages, also with some words replaced.

Spaced seeds find them: each fixed mask hashes only some positions of a run of
words, so a replaced word under a hole of the mask does not hide the passage. Document
and benchmark hashes are joined; around each hit the aligned words are compared.
A document is contaminated where, within ``STRETCH`` aligned words (the whole passage if it
is shorter), at least 80 % agree. Passages of five or six words have masks of their own,
which documents are only searched with where the benchmark has such passages.

Words are runs without white space or ASCII punctuation, A-Z in lower case. A bitmap
of fixed size over the benchmark's hashes keeps hopeless positions out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import hashing, tables

MASKS = ("11111", "1110011", "110111", "111011", "1101011", "11011001")
#: For passages of SHORT words, where one replaced word leaves no room for MASKS.
SHORT_MASKS = ("1111", "10111", "11011", "11101")
SHORT = (5, 6)
STRETCH = 15
PERCENT = 80
BITMAP_BITS = 22
SPAN = max(map(len, MASKS))
WIDTH = 2 * STRETCH - 1

WORD_BREAKS = hashing.IS_BLANK | np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(256)])


def seeds(words: np.ndarray, first: np.ndarray, masks: tuple[str, ...] = MASKS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per mask: the word positions it fits at within one text, and their hashes."""
    text_end = np.repeat(first[1:], np.diff(first))
    for number, mask in enumerate(masks):
        count = len(words) - len(mask) + 1
        if count <= 0:
            continue
        at = np.flatnonzero(np.arange(count) + len(mask) <= text_end[:count])
        out = np.full(len(at), number + 1, np.uint64)
        for i, used in enumerate(mask):
            if used == "1":
                out = out * hashing.BASE + words[at + i]
        yield at, hashing.mix(out)


def _seed_rows(wanted: np.ndarray | None, outside: int, short: bool):
    """Rows ``id, seed, at, around``: a seed, its word position and the words
    around it, with ``outside`` for places beyond the text. ``short``: with SHORT_MASKS too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = np.arange(WIDTH) - (STRETCH - 1)
        for batch in batches:
            for row, data, offsets in hashing.text_chunks(batch["text"]):
                words, first = hashing.word_hashes(data, offsets, WORD_BREAKS)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                found = ((brief, *seed) for brief in (False, True)[: 1 + short] for seed in seeds(words, first, SHORT_MASKS if brief else MASKS))
                for brief, at, hashes in found:
                    if wanted is not None:
                        hit = wanted[(hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)]
                        at, hashes = at[hit], hashes[hit]
                    elif brief:
                        hit = np.isin(np.diff(first)[owner[at]], SHORT)
                        at, hashes = at[hit], hashes[hit]
                    own = owner[at]
                    place = at[:, None] + around
                    inside = (place >= first[own][:, None]) & (place < first[own + 1][:, None])
                    near = np.where(inside, words[np.clip(place, 0, len(words) - 1)], np.uint64(outside))
                    yield pa.RecordBatch.from_pydict({
                        "id": batch["id"].take(pa.array(own + row)),
                        "seed": hashes.view(np.int64),
                        "at": at - first[own],
                        "n_words": np.diff(first)[own],
                        "around": pa.array(list(near.view(np.int64)), pa.list_(pa.int64())),
                    })

    return run


def agreement(a: Column, b: Column) -> Column:
    """The most equal words within STRETCH places of two aligned arrays of WIDTH words."""
    equal = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    # Each step of the sliding sum has the place that enters and the one that leaves.
    steps = F.zip_with(equal, F.slice(F.concat(F.array_repeat(F.lit(0), STRETCH), equal), 1, WIDTH), lambda enters, leaves: enters - leaves)

    def slide(state: Column, step: Column) -> Column:
        total = state["sum"] + step
        return F.struct(total.alias("sum"), F.greatest(state["most"], total).alias("most"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("sum"), F.lit(0).alias("most")), slide, lambda state: state["most"])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start_word, equal_words, compared_words``: for each
    document of ``docs`` (``doc_id``, ``text``) and passage of ``benchmark`` (``item_id``,
    ``text``) found in it the best match; ``start_word`` is where the document's
    word aligned with the passage's first would be.

    Null and empty texts match nothing, nor do passages of fewer than five
    words. Repeated rows give one row.
    """

    def rows(df: DataFrame, name: str, wanted: np.ndarray | None, outside: int, short: bool) -> DataFrame:
        kind = df.schema[name].dataType.simpleString()
        return df.select(F.col(name).alias("id"), "text").mapInArrow(_seed_rows(wanted, outside, short), f"id {kind}, seed long, at long, n_words long, around array<long>")

    items = tables.cut(rows(benchmark, "item_id", None, 1, True))
    bits = items.select(F.shiftrightunsigned("seed", 64 - BITMAP_BITS).alias("bit"), F.col("n_words").isin(*SHORT).alias("short")).distinct().toPandas()
    wanted = np.zeros(1 << BITMAP_BITS, bool)
    wanted[bits.bit] = True
    hits = rows(docs, "doc_id", wanted, 0, bool(bits.short.any())).select(F.col("id").alias("doc_id"), "seed", F.col("at").alias("doc_at"), F.col("around").alias("doc_around"))
    items = items.select(F.col("id").alias("item_id"), "seed", "at", "around", F.least("n_words", F.lit(STRETCH)).cast("int").alias("compared_words"))
    found = hits.join(items, "seed").withColumn("equal_words", agreement(F.col("doc_around"), F.col("around"))).where(f"100 * equal_words >= {PERCENT} * compared_words")
    best = F.max(F.struct("equal_words", (F.col("at") - F.col("doc_at")).alias("back"), "compared_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best.back")).alias("start_word"), "best.equal_words", "best.compared_words")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return contaminated(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
