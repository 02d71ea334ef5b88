"""Exact duplicates of whole texts, with frequent texts split off before the shuffle.

Texts are equal when identical after lower-casing A-Z only. A Misra-Gries summary
of every partition finds the digests that may be frequent; one exact count
verifies them. At most ``counters`` winners remain, so their table is broadcast and
their copies are resolved where they lie. Every other digest has fewer than
rows / counters copies and goes through an ordinary shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm import tables

COUNTERS = 1000


@F.arrow_udf(T.BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of the UTF-8 text with A-Z in lower case; null counts as empty."""
    raw = texts.cast(pa.binary()).to_pylist()
    return pa.array([hashlib.sha256((t or b"").lower()).digest() for t in raw], pa.binary())


def keep_frequent(counts: pd.Series, counters: int) -> pd.Series:
    """Reduce summed counts to at most ``counters`` by taking the next largest from all."""
    if len(counts) <= counters:
        return counts
    counts = counts - counts.nlargest(counters + 1).iloc[-1]
    return counts[counts > 0]


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Up to ``counters`` digests, among them each with over rows / (counters + 1) copies."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = pd.Series(dtype="int64")
        for batch in batches:
            total = keep_frequent(total.add(batch.digest.value_counts(), fill_value=0), counters)
        yield pd.DataFrame({"digest": total.index, "n": total.to_numpy().astype("int64")})

    found = digests.select("digest").mapInPandas(summarise, "digest binary, n long")
    return found.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs`` (``doc_id``, ``text``).

    Of equal texts the row with the largest ``doc_id`` stays; of rows that repeat
    that id too, one. Null texts equal empty ones; a null ``doc_id`` is the smallest.
    """
    digests = tables.cut(docs.select("doc_id", text_digest("text").alias("digest"), F.monotonically_increasing_id().alias("row")))
    summary = [F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep")]
    rows = digests.count()
    winners = digests.join(F.broadcast(frequent_digests(digests, counters)), "digest").groupBy("digest").agg(*summary).where(F.col("group_size") * (counters + 1) > rows)
    winners = F.broadcast(tables.cut(winners))
    rest = digests.join(winners, "digest", "left_anti")
    resolved = digests.join(winners, "digest").unionByName(rest.join(rest.groupBy("digest").agg(*summary), "digest"))
    return resolved.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of every document text stays."""
    return exact_duplicates(tables.read(spark, data_dir, "documents"))
