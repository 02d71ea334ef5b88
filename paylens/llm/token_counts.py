"""Token counts of the sections of documents, from one encoding of each whole document.

A byte-level vocabulary gives each id a fixed number of bytes, so the running sum of
these lengths maps every token to its place in the text. The sorted places are joined
with the sections' bounds. A token across a bound is allocated by ``rule``:

* ``start``: to the section of its first byte;
* ``end``: to the section of its last byte;
* ``share``: to both, by their bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import tables

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict = {}


def encoding(path: str):
    """The vocabulary of a rank file, and each id's length in bytes."""
    if path not in _encodings:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(t) for t in ranks]
        _encodings[path] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), lengths
    return _encodings[path]


def allocate(token_ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section between neighbouring ``bounds``, which cover the text."""
    edges = np.r_[0, token_ends]
    if rule == "share":
        return np.diff(np.interp(bounds, edges, np.arange(len(edges))))
    places = edges[:-1] if rule == "start" else edges[1:] - 1
    return np.diff(np.searchsorted(places, bounds)).astype(float)


def _sections(path: str, fields: list[str], rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, lengths = encoding(path)
        for batch in batches:
            columns = [batch[f].to_pylist() for f in fields]
            owner, field, line, start, end, tokens = [], [], [], [], [], []
            for row, values in enumerate(zip(*columns, strict=True)):
                values = [v or "" for v in values]
                text = "\n".join(values)
                raw = np.frombuffer(text.encode(), np.uint8)
                ids = vocabulary.encode_to_numpy(text, allowed_special=set(), disallowed_special=())
                field_bounds = np.cumsum([len(v.encode()) + 1 for v in values])
                bounds = np.unique(np.r_[0, np.flatnonzero(raw == 10) + 1, field_bounds[:-1], len(raw)])
                chars = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)][bounds]
                if len(bounds) < 2:
                    continue
                own = np.searchsorted(field_bounds, bounds[:-1], "right")
                owner.append(np.full(len(own), row))
                field.append(own)
                line.append(np.arange(len(own)) - np.searchsorted(own, own))
                offset = np.r_[0, np.cumsum([len(v) + 1 for v in values])][own]
                start.append(chars[:-1] - offset)
                end.append(chars[1:] - offset)
                tokens.append(allocate(np.cumsum(lengths[ids]), bounds, rule))
            if owner:
                owner, field, line, start, end, tokens = map(np.concatenate, (owner, field, line, start, end, tokens))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(pa.array(owner)), "field": pa.array(fields).take(pa.array(field)), "section": line, "start": start, "end": end, "n_tokens": tokens})

    return run


def section_tokens(docs: DataFrame, vocabulary: str, fields: tuple[str, ...] = ("text",), rule: str = "start") -> DataFrame:
    """``doc_id, field, section, start, end, n_tokens`` for each line of each field.

    A document is its string ``fields`` joined by line breaks, encoded whole; the counts
    of its sections add up to its tokens. ``start`` and ``end`` are code points within
    the field, the closing line break included. Null fields are empty; an empty document has no
    sections. Repeated rows are counted each. ``vocabulary`` is the path of a rank
    file that every executor can open.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", *fields).mapInArrow(_sections(vocabulary, list(fields), rule), f"doc_id {kind}, field string, section long, start long, end long, n_tokens double")


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the source line and of each text line of every document."""
    path = str(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY)
    counts = section_tokens(tables.read(spark, data_dir, "documents"), path, ("source", "text"))
    return counts.withColumn("n_tokens", F.col("n_tokens").cast("long"))
