"""Removal of long strings that occurred before, by a family of suffix arrays.

A byte goes if a string of ``LENGTH`` bytes over it also starts earlier in the corpus.

1. Every such string has an anchor: of its 32-byte grams, the one with the smallest
   hash. Neighbouring strings with one anchor form a segment. Equal strings have equal
   anchors, so segments are spread by their anchor and still meet.
2. Of equal segments all but the first go. Most of the corpus ends here: the anchor
   of a segment is unique, or all segments with it are equal.
3. Segments that share an anchor but differ may repeat in part. Their suffixes go through an
   index family: each batch, in corpus order, becomes a sorted suffix array and is
   merge-scanned against the levels of earlier batches for matches of the full length; then
   levels of like size merge, so a string is merged a logarithmic number of times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import hashing, tables

LENGTH = 100
GRAM = 32
BUCKET_BYTES = 16 << 20
BATCH = 50_000


class SuffixLevels:
    """Sorted arrays of the distinct strings seen, each at most half as long as the one before."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Whether each string occurs earlier in this batch or in an earlier one."""
        array, first = np.unique(suffixes, return_index=True)
        new = np.ones(len(array), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, array), len(level) - 1)
            new &= level[at] != array
        seen = np.ones(len(suffixes), bool)
        seen[first[new]] = False
        if new.any():
            self.levels.append(array[new])
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self.levels[-2:] = [np.sort(np.concatenate(self.levels[-2:]), kind="stable")]
        return seen


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, number of strings, anchor hash and content hash of each segment."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hasher = hashing.SliceHasher(data)
    grams = hasher.windows(GRAM)
    bits = np.uint64(len(data).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width, step = LENGTH - GRAM + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    count = len(data) - LENGTH + 1
    least = np.minimum(least[:count], least[width - step :][:count])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    starts = np.flatnonzero(np.arange(count) + LENGTH <= offsets[1:][text])
    anchors = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    opens = np.flatnonzero(np.diff(anchors, prepend=-1))
    numbers = np.diff(opens, append=len(starts))
    begins = starts[opens]
    content = hasher.slices(begins, begins + numbers + LENGTH - 1)
    return text[begins], begins - offsets[text[begins]], numbers, (grams[anchors[opens]] >> np.uint64(1)).astype(np.int64), content.view(np.int64)


def merge_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of a document that overlap or touch."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    group = np.r_[0, np.cumsum(doc[1:] != doc[:-1])]
    shift = group * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + shift)
    opens = np.flatnonzero(np.r_[True, start[1:] + shift[1:] > reach[:-1]])
    closes = np.r_[opens[1:], len(doc)] - 1
    return doc[opens], start[opens], reach[closes] - shift[closes]


def split_repeats(doc, start, number, anchor, content) -> tuple[tuple, np.ndarray]:
    """The spans of segments that equal an earlier one, and the places of the first ones."""
    order = np.lexsort((start, doc, content, anchor))
    same = np.r_[False, (np.diff(anchor[order]) == 0) & (np.diff(content[order]) == 0)] if len(order) else np.zeros(0, bool)
    first = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))] if len(order) else order
    later = order[(doc[order] != doc[first]) | (start[order] != start[first])]
    return merge_spans(doc[later], start[later], start[later] + number[later] + LENGTH - 1), order[~same]


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(np.stack(columns).astype(np.int64).tobytes(), 1)


def _unpack(packed: list[bytes], columns: int) -> np.ndarray:
    return np.concatenate([np.frombuffer(zstandard.decompress(p), np.int64).reshape(columns, -1) for p in packed], axis=1)


def _segment_runs(buckets: int):
    """Per batch and bucket: its distinct segments, and the spans that repeat within the batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch["doc_id"].to_numpy(zero_copy_only=False), []
            for row, data, offsets in hashing.text_chunks(batch["text"]):
                text, *rest = segments(data, offsets)
                found.append((ids[text + row], *rest))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            gone, first = split_repeats(*columns)
            columns = [c[first] for c in columns]
            bucket = columns[3] % buckets
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            shares = np.linspace(0, len(gone[0]), buckets + 1).astype(int)
            runs = [_pack(*(c[order[a:b]] for c in columns)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            spans = [_pack(*(c[a:b] for c in gone)) for a, b in zip(shares[:-1], shares[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "segments": runs, "gone": spans})

    return run


def _compare_segments(bucket: pd.DataFrame) -> pd.DataFrame:
    doc, start, number, anchor, content = _unpack(list(bucket["segments"]), 5)
    gone, first = split_repeats(doc, start, number, anchor, content)
    spans = merge_spans(*np.concatenate([np.stack(gone), _unpack(list(bucket["gone"]), 3)], axis=1))
    own = anchor[first]
    next_same = np.r_[own[1:] == own[:-1], False] if len(own) else np.zeros(0, bool)
    unsure = first[next_same | np.r_[False, next_same[:-1]]] if len(own) else first
    return pd.DataFrame({"gone": [_pack(*spans)], "unsure": [_pack(doc[unsure], start[unsure], number[unsure], anchor[unsure])]})


def _expand(column: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch[column].to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in _unpack([packed], len(names))], names)

    return run


def _segment_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, places in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "places")), strict=True):
            raw = text.encode()
            rows += [(doc, p["start"], p["anchor"], raw[p["start"] : p["start"] + p["number"] + LENGTH - 1]) for p in places]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["doc_id", "start", "anchor", "content"])


def _scan_suffixes(bucket: pd.DataFrame) -> pd.DataFrame:
    bucket = bucket.sort_values(["doc_id", "start"], ignore_index=True)
    counts = bucket["content"].map(len).to_numpy() - LENGTH + 1
    levels, out, done = SuffixLevels(), [], np.r_[0, np.cumsum(counts)]
    at = 0
    while at < len(bucket):
        to = max(at + 1, int(np.searchsorted(done, done[at] + BATCH)))
        part, own = bucket.iloc[at:to], counts[at:to]
        data = np.frombuffer(b"".join(part["content"]), np.uint8)
        # Each string starts one byte after the one before; segments start after a whole string more.
        row = np.repeat(np.arange(len(own)), own)
        place = np.arange(len(row)) + row * (LENGTH - 1)
        suffixes = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[place].copy().view(f"S{LENGTH}").ravel()
        seen = np.flatnonzero(levels.add(suffixes))
        start = part["start"].to_numpy()[row[seen]] + seen - (np.cumsum(own) - own)[row[seen]]
        out.append(np.stack(merge_spans(part["doc_id"].to_numpy()[row[seen]], start, start + LENGTH)))
        at = to
    return pd.DataFrame(dict(zip(("doc_id", "start", "end"), np.concatenate(out, axis=1), strict=True)))


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            raw = (text or "").encode()
            start, end = (np.array([s[k] for s in spans or []], np.int64) for k in ("start", "end"))
            _, start, end = merge_spans(np.zeros(len(start), np.int64), start, end)
            kept = b"".join([raw[a:b] for a, b in zip([0, *end], [*start, len(raw)], strict=True)])
            rows.append((len(raw), len(raw) - len(kept), len(start), hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")))
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows, strict=True))], ["doc_id", *names])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text`` for each row of ``docs``.

    The corpus is in the order of the integer ``doc_id``; matches never cross documents.
    ``kept_text`` has a replacement mark where a cut splits a character; the hash is of the
    exact bytes. Null texts are empty. Rows that repeat a ``doc_id`` lie at one place, so none
    is earlier, and share their spans; rows without one keep their text and remove nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    placed = docs.where("doc_id is not null and text is not null")
    size = placed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    runs = placed.mapInArrow(_segment_runs(buckets), "bucket long, segments binary, gone binary")
    compared = tables.cut(runs.groupBy("bucket").applyInPandas(_compare_segments, "gone binary, unsure binary"))
    gone = compared.select("gone").mapInArrow(_expand("gone", ["doc_id", "start", "end"]), "doc_id long, start long, end long")
    unsure = compared.select("unsure").mapInArrow(_expand("unsure", ["doc_id", "start", "number", "anchor"]), "doc_id long, start long, number long, anchor long")
    places = unsure.groupBy("doc_id").agg(F.collect_list(F.struct("start", "number", "anchor")).alias("places"))
    content = placed.join(places, "doc_id").mapInArrow(_segment_bytes, "doc_id long, start long, anchor long, content binary")
    matched = content.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(4 * buckets))).applyInPandas(_scan_suffixes, "doc_id long, start long, end long")
    spans = gone.unionByName(matched).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.join(spans, "doc_id", "left").mapInArrow(_without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before."""
    return remove_repeats(tables.read(spark, data_dir, "documents")).drop("kept_text")
