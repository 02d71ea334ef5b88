"""Text quality by compression.

One zstandard dictionary is built from good texts and one from bad texts. A text like
the good ones compresses better with the first. The difference of its compressed
sizes, divided by its length, becomes a probability by a logistic curve that is fitted
on labelled texts which neither dictionary has seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import tables

PASSAGES = 4000
PASSAGE_CHARS = 2048
DICTIONARY_BYTES = 112 << 10
TEXTS_PER_LABEL = 4000
CHUNK_BYTES = 32 << 10
LEVEL = 3


def size_difference(texts: list[bytes], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """How many bytes per byte of text the good dictionary saves against the bad one."""
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        chunks = [text[a : a + CHUNK_BYTES] for a in range(0, len(text), CHUNK_BYTES)]
        out[i] = sum(len(bad.compress(c)) - len(good.compress(c)) for c in chunks) / max(1, len(text))
    return out


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Compresses with the dictionary; its raw content if it is no trained one."""
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)


def dictionary(passages: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, passages).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few texts to train on
        return b"".join(passages)[:DICTIONARY_BYTES]


def fit_curve(x: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve in which both labels weigh the same,
    by Newton steps with a slight ridge."""
    scale = x.std() or 1.0
    rows, weights = np.stack([x / scale, np.ones_like(x)], axis=1), np.zeros(2)
    share = np.where(good == 1, 0.5 / max(1, good.sum()), 0.5 / max(1, (1 - good).sum())) * len(x)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        pull = rows.T @ (share * (good - p)) - 1e-2 * weights
        weights += np.linalg.solve((rows * (share * p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), pull)
    return weights[0] / scale, weights[1]


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, quality`` of about TEXTS_PER_LABEL documents of each label, chosen
    by a hash of ``doc_id`` before any text is read; the choice is small enough to broadcast."""
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    counts = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    shares = [min(1.0, TEXTS_PER_LABEL / max(1, counts.get(label, 0))) for label in (0, 1)]
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    chosen = labels.where(place < F.when(F.col("quality") == 0, shares[0]).otherwise(shares[1]))
    return tables.cut(docs.select("doc_id", "text").where("text != ''").join(F.broadcast(chosen), "doc_id"))


def train(docs: DataFrame, labels: DataFrame) -> tuple[bytes, bytes, float, float]:
    """Both dictionaries and the curve, from ``docs`` whose ``doc_id`` has a ``quality`` in ``labels``.

    Half the sampled texts, by a hash of ``doc_id``, give up to PASSAGES passages per label
    for the dictionaries; the other half fits the curve.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    labelled = labelled_sample(docs, labels).select("text", "quality", half.alias("half"), F.xxhash64("doc_id", F.lit(7)).alias("turn"))
    passages = labelled.where("half = 0").select("quality", "turn", "text", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / PASSAGE_CHARS))).alias("at"))
    passages = passages.select("quality", F.xxhash64("turn", "at").alias("turn"), F.expr(f"substring(text, int(at * {PASSAGE_CHARS} + 1), {PASSAGE_CHARS})").alias("text"))
    found = {label: [r.text.encode() for r in passages.where(F.col("quality") == label).orderBy("turn").limit(PASSAGES).select("text").collect()] for label in (1, 0)}
    good, bad = (dictionary(found[label]) for label in (1, 0))

    difference = _difference(good, bad)
    sample = labelled.where("half = 1").select("quality", difference("text").alias("x")).toPandas()
    if sample.empty:
        return good, bad, 0.0, 0.0
    return good, bad, *fit_curve(sample.x.to_numpy(), sample.quality.to_numpy().astype(float))


def _difference(good: bytes, bad: bytes):
    @F.arrow_udf("double")
    def difference(texts: pa.Array) -> pa.Array:
        return pa.array(size_difference([t or b"" for t in texts.cast(pa.binary()).to_pylist()], compressor(good), compressor(bad)))

    return difference


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that its ``text`` is good, as
    ``labels`` (``doc_id``, ``quality`` of 0 or 1) teach it.

    Null and empty texts have no difference in size and get the curve's value there.
    Without labelled texts every score is 0.5.
    """
    good, bad, slope, intercept = train(docs, labels)
    return docs.withColumn("quality_score", 1 / (1 + F.exp(-(_difference(good, bad)("text") * slope + intercept))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of them is held out from training."""
    docs, held_out = tables.read(spark, data_dir, "documents").select("doc_id", "text"), tables.held_out(F.col("doc_id"), 5, 0)
    scored = quality_scores(docs, tables.read(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
