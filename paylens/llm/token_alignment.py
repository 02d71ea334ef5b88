"""Alignment of two tokenizers over the same texts, by products of sparse incidence matrices.

Both token sequences of a text cut the same bytes. With ``A`` and ``B`` as incidence matrices
of tokens and bytes, ``A * transpose(B)`` counts the bytes that two tokens share: their overlap
links. Places where tokens of both end cut the text into groups; the product of the two
incidence matrices of tokens and groups links all tokens that share a group. The matrices are
compressed sparse rows, multiplied row by row (Gustavson).

Neither tokenizer joins across a single space or line break between words, so each distinct word
is aligned once, as part of a long run of new words, and remembered.

Of two tokens that end at the same byte, the shorter one is the end of the longer one. So the
vocabularies alone bound how many pairs of ids can be linked, by the summed lengths of
their tokens, and the corpus-wide counts of pairs are small enough to broadcast.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import tables
from paylens.session import run_folder

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
KNOWN_WORDS = 250_000
#: Texts are read and written in lots of this size, so that a batch of long ones is never held at once.
LOT = 100

#: A word with the space or line break before it. Other white space stays within the word around it.
WORD = re.compile(r"\s+\S*(?:(?![ \n]\S)\s+\S*)*")


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: row ``i`` has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def incidence(starts: np.ndarray, columns: np.ndarray, width: int) -> Rows:
    return Rows(starts, columns, np.ones(len(columns), np.int64), width)


def product(a: Rows, b: Rows) -> Rows:
    """The matrix product: each entry of a row of ``a`` adds that row of ``b``."""
    first, lengths = b.starts[a.columns], b.starts[a.columns + 1] - b.starts[a.columns]
    at = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    cells = np.repeat(a.row_numbers(), lengths) * b.width + b.columns[at]
    values = np.repeat(a.values, lengths) * b.values[at]
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    new = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]][: len(cells)])
    rows, columns = np.divmod(cells[new], b.width)
    return Rows(np.searchsorted(rows, np.arange(len(a.starts))), columns, np.add.reduceat(values[order], new) if len(new) else values, b.width)


class Alignment:
    """Tokens of two tokenizers over the same bytes, given by their lengths."""

    def __init__(self, a_lengths: np.ndarray, b_lengths: np.ndarray):
        self.a_ends, self.b_ends = np.cumsum(a_lengths), np.cumsum(b_lengths)
        size, a, b = int(a_lengths.sum()), len(a_lengths), len(b_lengths)
        a_bytes = incidence(np.r_[0, self.a_ends], np.arange(size), size)
        bytes_b = incidence(np.arange(size + 1), np.repeat(np.arange(b), b_lengths), b)
        #: Bytes that two tokens share.
        self.overlap = product(a_bytes, bytes_b)
        self.group_ends = np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)
        self.a_groups, self.b_groups = (np.searchsorted(self.group_ends, ends) for ends in (self.a_ends, self.b_ends))
        groups_b = incidence(np.searchsorted(self.b_groups, np.arange(len(self.group_ends) + 1)), np.arange(b), b)
        #: Tokens that share a group.
        self.shared = product(incidence(np.arange(a + 1), self.a_groups, len(self.group_ends)), groups_b)

    def ending_together(self) -> tuple[np.ndarray, np.ndarray]:
        """The overlap links of tokens that end at the same byte."""
        a, b = self.overlap.row_numbers(), self.overlap.columns
        same = self.a_ends[a] == self.b_ends[b]
        return a[same], b[same]


class Tokenizers:
    """A byte-level tokenizer of the ``tokenizers`` library and a ``sentencepiece`` one."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
        self._a.encode_special_tokens = True
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        # The byte-level alphabet: printable characters stand for themselves, other bytes for those from 256 on.
        letters = dict(zip(map(chr, [*plain, *range(256, 512 - len(plain))]), [*plain, *sorted(set(range(256)) - set(plain))], strict=True))
        self.a_bytes = [bytes(letters.get(c, 63) for c in self._a.id_to_token(i) or "") for i in range(self._a.get_vocab_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i in range(self._b.get_piece_size()) for p in [self._b.id_to_piece(i)]]
        if any(b" " in p.lstrip(b" ") or b"\n" in p[:-1] for p in self.b_bytes):
            raise ValueError(f"{pieces} has pieces that reach over several words")
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in own]) for own in (self.a_bytes, self.b_bytes))
        # An id as text, with the sign before it: ";" opens a group, "|" its second side, "," goes between ids.
        self._signed = [b"%c%d" % (sign, i) for sign in b";|," for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self._known: dict[str, tuple | None] = {}

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of ``text``, which starts with a space; None where the tokens do not give back its bytes."""
        a, b, raw = self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids, self._b.encode(text[1:]), text.encode()
        return (a, b) if b"".join([self.a_bytes[i] for i in a]) == raw == b"".join([self.b_bytes[i] for i in b]) else None

    def _learn(self, words: list[str]) -> None:
        """Align new words in one run. A plain word at the start, and one after each word that
        ends in white space, keep the others as they are in their texts."""
        run = [" ."]
        for word in words:
            run += [word, "\n."] if word[-1].isspace() else [word]
        ids = self.encode("".join(run))
        if ids is None:
            if len(words) == 1:
                self._known[words[0]] = None
            else:
                self._learn(words[: len(words) // 2])
                self._learn(words[len(words) // 2 :])
            return
        a, b = map(np.array, ids)
        found = Alignment(self.a_sizes[a], self.b_sizes[b])
        ends = np.cumsum([len(w.encode()) for w in run])
        a_cuts, b_cuts, group_cuts = (np.r_[0, np.searchsorted(own, ends, "right")] for own in (found.a_ends, found.b_ends, found.group_ends))

        # Ids in the order of the listing: in each group those of the first tokenizer, then those of the second.
        listed, kinds = np.empty(len(a) + len(b), np.int64), len(self._signed) // 3
        b_before = np.searchsorted(found.b_groups, np.arange(len(found.group_ends)))
        a_until = np.searchsorted(found.a_groups, np.arange(len(found.group_ends)), "right")
        listed[np.arange(len(a)) + b_before[found.a_groups]] = a + 2 * kinds * (np.diff(found.a_groups, prepend=-1) == 0)
        listed[np.arange(len(b)) + a_until[found.b_groups]] = b + kinds * (1 + (np.diff(found.b_groups, prepend=-1) == 0))
        texts = [self._signed[i] for i in listed.tolist()]

        first, second = found.ending_together()
        pairs, link_cuts = (a[first] * len(self.b_bytes) + b[second]).tobytes(), np.searchsorted(first, a_cuts)
        shared = found.shared.starts[a_cuts]
        cuts = np.stack([a_cuts, b_cuts, group_cuts, 8 * link_cuts, shared], axis=1)
        for word, (a0, b0, g0, l0, s0), (a1, b1, g1, l1, s1) in zip(run, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            self._known[word] = b"".join(texts[a0 + b0 : a1 + b1]), pairs[l0:l1], a1 - a0, b1 - b0, g1 - g0, s1 - s0

    def align(self, texts: list[str]) -> list[tuple | None]:
        """Per text its listed groups, the linked pairs of ids, and its numbers of tokens of
        both kinds, groups and links within groups; None for a text without tokens."""
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        words = [WORD.findall(" " + t) if t else [] for t in texts]
        new = list(set().union(*words).difference(self._known))
        if new:
            self._learn(new)
        out = []
        for own in words:
            found = [self._known[w] for w in own]
            if not found or None in found:
                out.append(None)
                continue
            listed, pairs, *numbers = zip(*found, strict=True)
            out.append((b"".join(listed)[1:], np.frombuffer(b"".join(pairs), np.int64), *map(sum, numbers)))
        return out


_loaded: dict[tuple[str, str], Tokenizers] = {}


def _tokenizers(paths: tuple[str, str]) -> Tokenizers:
    if paths not in _loaded:
        _loaded.clear()
        _loaded[paths] = Tokenizers(*paths)
    return _loaded[paths]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    for batch in batches:
        for at in range(0, len(batch), LOT):
            lot = batch.slice(at, LOT)
            yield lot["doc_id"], [(t or b"").decode(errors="replace") for t in lot["text"].cast(pa.large_binary()).to_pylist()]


def _aligned(paths: tuple[str, str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, none = _tokenizers(paths), np.zeros(0, np.int64)
        for ids, texts in _texts(batches):
            found = tokenizers.align(texts)
            pairs = [np.unique(f[1], return_counts=True) if f else (none, none) for f in found]
            numbers = np.array([f[2:] if f else (0, 0, 0, 0) for f in found]).T
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids,
                **dict(zip(("n_a", "n_b", "n_groups", "n_shared"), map(pa.array, numbers), strict=True)),
                "groups_sha256": [hashlib.sha256(f[0]).hexdigest() if f else "" for f in found],
                "pairs": pa.array([p for p, _ in pairs], pa.list_(pa.int64())),
                "times": pa.array([t for _, t in pairs], pa.list_(pa.int64())),
            })

    return run


def _scored(counts, width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, number, best = counts.value
        for batch in batches:
            own, times = batch["pairs"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            at = np.searchsorted(pairs, own)
            sums = [np.r_[0, np.cumsum(v)] for v in (times, times * (number[at] == best[own % width]), times * number[at])]
            ends = np.r_[0, np.cumsum(batch["pairs"].value_lengths().to_numpy(zero_copy_only=False))]
            links = [pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("doc_id", "n_a", "n_b", "n_groups")), *links, batch["groups_sha256"], batch["n_shared"]], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared"])

    return run


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers align in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, tokens of both kinds (``n_a``, ``n_b``), ``n_groups`` between places where both
    end, ``n_links`` of tokens that end together, ``n_best`` of these whose pair of ids is the most
    frequent one of the second id in all of ``docs``, ``count_sum`` of the pairs' frequencies,
    ``groups_sha256`` of the groups as ``a1,a2|b1;a3|b2,b3``, and ``n_shared`` links within groups.

    ``byte_level`` and ``pieces`` are tokenizer files that every executor can open. Texts are
    encoded after a space. A null or empty text, or one whose tokens do not give back its bytes,
    has no tokens: zeros and an empty ``groups_sha256``. Repeated rows count as often as they occur.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    folder = run_folder(spark, "alignment")
    numbers = "n_a long, n_b long, n_groups long"
    docs.select("doc_id", "text").mapInArrow(_aligned((byte_level, pieces)), f"doc_id {kind}, {numbers}, n_shared long, groups_sha256 string, pairs array<long>, times array<long>").write.parquet(folder)
    found = spark.read.parquet(folder)
    counted = found.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("n")).toPandas().sort_values("pairs")
    width = len(_tokenizers((byte_level, pieces)).b_bytes)
    pairs, number, best = counted["pairs"].to_numpy(np.int64), counted["n"].to_numpy(np.int64), np.zeros(width, np.int64)
    np.maximum.at(best, pairs % width, number)
    counts = spark.sparkContext.broadcast((pairs, number, best))
    return found.mapInArrow(_scored(counts, width), f"doc_id {kind}, {numbers}, n_links long, n_best long, count_sum long, groups_sha256 string, n_shared long")


def token_links(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """``doc_id, a, b, a_id, b_id, overlap, together``: every two tokens that share a group, by their
    numbers in the text and their ids, with the bytes they share and whether they end together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers((byte_level, pieces))
        for ids, texts in _texts(batches):
            for i, text in enumerate(texts):
                own = tokenizers.encode(" " + text) if text else None
                if own is None:
                    continue
                a_ids, b_ids = map(np.array, own)
                found = Alignment(tokenizers.a_sizes[a_ids], tokenizers.b_sizes[b_ids])
                a, b = found.shared.row_numbers(), found.shared.columns
                overlap = np.zeros(len(a), np.int64)
                overlap[np.searchsorted(a * len(b_ids) + b, found.overlap.row_numbers() * len(b_ids) + found.overlap.columns)] = found.overlap.values
                columns = a, b, a_ids[a], b_ids[b], overlap, found.a_ends[a] == found.b_ends[b]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.full(len(a), i))), *map(pa.array, columns)], ["doc_id", "a", "b", "a_id", "b_id", "overlap", "together"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, a long, b long, a_id long, b_id long, overlap long, together boolean")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a byte-level and a piece tokenizer cut it, their files taken from ``TOKENIZER_DIR``."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    return align_documents(tables.read(spark, data_dir, "documents"), str(folder / BYTE_BPE), str(folder / PIECE_BPE))
