"""Packing of tokenised documents into sequences of a fixed window.

A document is its token ids and an end id. Full windows of a long document are
sequences of their own; the remainders are packed by their lengths alone:

1. Shallow combinations of two or three lengths that fill the window are enumerated.
2. Non-negative least squares finds how often to repeat each one so that together
   they use up the histogram of lengths; the counts are rounded.
3. Lengths left over are packed greedily, the longest first.

The plan depends on the histogram, so its size is bounded by the window, not by the
corpus. Each piece finds its place in it by its number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import tables

WINDOW = 4096
END_ID = 2
TOKENIZER = "word_bpe_49k.json"
PARTNERS = 64
STEPS = 300
KNOWN_WORDS = 500_000
MARKS = b".,;:!?*#$%&"

_known: dict[bytes, bytes] = {}
_tokenizers: dict = {}


def _tokenizer(path: str):
    """The tokenizer, and whether each id ends a word."""
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        _tokenizers[path] = tokenizer, np.array([(tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(tokenizer.get_vocab_size())])
        _known.clear()
    return _tokenizers[path]


def _learn(words: list[bytes], path: str) -> None:
    """Remember the ids of new words."""
    tokenizer, ends_word = _tokenizer(path)
    plain, other = [], []
    for word in words:
        (plain if word.decode(errors="replace").isalpha() else other).append(word)
    for at in range(0, len(plain), 5000):
        # Words of letters alone end at the first id that ends a word, so many are encoded as one text.
        part = plain[at : at + 5000]
        ids = np.array(tokenizer.encode(b" ".join(part).decode(errors="replace"), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(ends_word[ids]) + 1
        if len(ends) != len(part):
            other += part
            continue
        raw, ends = ids.tobytes(), (4 * ends).tolist()
        _known.update(zip(part, [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))
    for word, found in zip(other, tokenizer.encode_batch_fast([w.decode(errors="replace") for w in other], add_special_tokens=False), strict=True):
        _known[word] = np.array(found.ids, "<u4").tobytes()


def token_bytes(texts: list[bytes], path: str) -> list[bytes]:
    """Each text's ids as little-endian 32-bit numbers.

    The tokenizer lower-cases and never joins across white space, so each distinct
    word is encoded once and remembered; the joined ids equal those of the whole
    text. A word with closing marks is its letters or digits, then the marks.
    Special markers such as ``<|endoftext|>`` are told by their case, so words with one keep it.
    """
    _tokenizer(path)
    if len(_known) > KNOWN_WORDS:
        _known.clear()
    words = [[w if b"<|" in w else w.lower() for w in t.split()] if b"<|" in t else t.lower().split() for t in texts]
    new = set().union(*words).difference(_known)
    parts = {}
    for word in new:
        head = word.rstrip(MARKS)
        if len(head) < len(word) and head[-1:].isalnum():
            parts[word] = head, word[len(head) :]
    _learn([w for w in new.difference(parts).union(*parts.values()) if w not in _known], path)
    for word, (head, marks) in parts.items():
        _known[word] = _known[head] + _known[marks]
    return [b"".join([_known[w] for w in ws]) for ws in words]


def _pieces(path: str, window: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                ids = token_bytes([t or b"" for t in part["text"].cast(pa.binary()).to_pylist()], path)
                rows = []
                for i, own in enumerate(ids):
                    own += end
                    rows += [(i, s // 4, len(p := own[s : s + 4 * window]) // 4, zlib.crc32(p), len(own) // 4) for s in range(0, len(own), 4 * window)]
                index, *columns = map(pa.array, zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(index), *columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return run


def fill_combinations(histogram: np.ndarray) -> np.ndarray:
    """Rows of three lengths (0: unused) that add up to the window, of lengths that
    occur; triples have one of the PARTNERS most frequent lengths in them."""
    window = len(histogram) - 1
    lengths = np.flatnonzero(histogram[:window])
    pairs = np.stack([lengths, window - lengths, np.zeros_like(lengths)], axis=1)
    partners = lengths[np.argsort(-histogram[lengths], kind="stable")[:PARTNERS]]
    a, b = (x.ravel() for x in np.meshgrid(lengths, partners))
    triples = np.stack([a, b, window - a - b], axis=1)
    both = np.sort(np.concatenate([pairs, triples[triples[:, 2] > 0]]), axis=1)
    both = both[((histogram[both] > 0) | (both == 0)).all(axis=1)]
    return np.unique(both, axis=0)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: repeats of each
    combination whose summed lengths come closest to the histogram."""
    goal = histogram.astype(float)
    goal[0] = 0
    repeats = np.full(len(combinations), 1e-3 + goal.sum() / (3 * len(combinations) + 1))
    wanted = goal[combinations].sum(axis=1)
    for _ in range(STEPS):
        used = np.bincount(combinations.ravel(), np.repeat(repeats, 3), len(goal))
        used[0] = 0
        repeats *= wanted / np.maximum(used[combinations].sum(axis=1), 1e-12)
    return repeats


def plan_packing(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Sequences as lists of lengths, each with its number of repeats; together
    they use every counted length (index of ``histogram``; index 0 is ignored)."""
    left, window, plan = histogram.astype(np.int64), len(histogram) - 1, []
    if left[window]:
        plan.append(([window], int(left[window])))
    left[window] = left[0] = 0
    combinations = fill_combinations(left)
    repeats = repeat_counts(combinations, left) if len(combinations) else np.zeros(0)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 0.5:
            break
        lengths, each = np.unique(combinations[i][combinations[i] > 0], return_counts=True)
        count = int(min(round(repeats[i]), (left[lengths] // each).min()))
        if count:
            left[lengths] -= count * each
            plan.append((np.repeat(lengths, each)[::-1].tolist(), count))
    rest = np.flatnonzero(left).tolist()
    while rest:
        space, chosen, taken = window, [], {}
        at = len(rest)
        while (at := min(at, bisect_right(rest, space))) > 0:
            length = rest[at - 1]
            if taken.get(length, 0) < left[length]:
                chosen.append(length)
                taken[length] = taken.get(length, 0) + 1
                space -= length
            else:
                at -= 1
        count = int(min(left[k] // n for k, n in taken.items()))
        for length, n in taken.items():
            left[length] -= count * n
            if not left[length]:
                rest.remove(length)
        plan.append((chosen, count))
    return plan


def slots(plan: list[tuple[list[int], int]]) -> pd.DataFrame:
    """The plan by length: pieces numbered from ``first`` on lie ``each`` to a
    sequence, from sequence ``sequence`` and offset ``offset`` on."""
    rows, sequence, used = [], 0, {}
    for lengths, count in plan:
        offset = 0
        for length, same in groupby(lengths):
            each = len(list(same))
            rows.append((length, used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + each * count
            offset += each * length
        sequence += count
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"], dtype="int64").sort_values(["length", "first"], ignore_index=True)


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` for each
    piece of each row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of a tokenizer file that every executor can open,
    of a tokenizer that splits at white space. Null and empty texts are their end id.
    Repeated rows are packed as often as they occur.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = tables.cut(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, window, end_id), f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"))
    counts = pieces.groupBy("length").count().toPandas()
    histogram = np.zeros(window + 1, np.int64)
    histogram[counts["length"]] = counts["count"]
    places = docs.sparkSession.sparkContext.broadcast(slots(plan_packing(histogram)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = places.value
        keys = (table["length"].to_numpy() << 48) + table["first"].to_numpy()
        for batch in batches:
            slot = table.iloc[np.searchsorted(keys, (batch["length"].to_numpy() << 48) + batch["number"].to_numpy(), "right") - 1]
            turn, at = np.divmod(batch["number"].to_numpy() - slot["first"].to_numpy(), slot["each"].to_numpy())
            yield batch.drop(columns="number").assign(sequence_id=slot["sequence"].to_numpy() + turn, offset=slot["offset"].to_numpy() + at * batch["length"].to_numpy())

    numbered = tables.numbered(pieces, ["length"], ["doc_id", "start", "ids_crc32"], "number").select(*pieces.columns, "number")
    return numbered.mapInPandas(place, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def tokenizer_path() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences."""
    return pack(tables.read(spark, data_dir, "documents"), tokenizer_path())
