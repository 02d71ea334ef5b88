"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-grams of one to three characters are hashed into ``BUCKETS`` counts per language.
The matrix of log probabilities (buckets x languages) is broadcast, and numpy
scores whole batches of texts by adding up the rows of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import tables

BUCKETS = 1 << 16
UNDETERMINED = "und"
TRAINING_DOCUMENTS = 20_000
CHUNK_CHARS = 1 << 18


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or a blank if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n of 1 to 3: the bucket of the n-gram at each character of the joined
    texts (BUCKETS where it leaves its text or has no letter), and the texts' starts."""
    lengths = np.array([len(t) + 2 for t in texts])
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    codes = np.frombuffer("\0\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = codes == 0
    codes = _letters()[codes]
    blank = codes == 32
    hashed, out, empty = np.zeros(len(codes), np.uint32), ends, blank
    for n in range(1, 4):
        hashed = (hashed[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(0x9E3779B1)
        if n > 1:
            out, empty = out[:-1] | ends[n - 1 :], empty[:-1] & blank[n - 1 :]
        buckets = (hashed >> np.uint32(16)).astype(np.int32)
        buckets[out | empty] = BUCKETS
        yield buckets, starts


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts.to_pylist():
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    documents: dict[str, int] = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            total = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            documents[lang] = documents.get(lang, 0) + len(texts)
            for chunk in _chunks(texts):
                for buckets, _ in ngram_buckets(chunk):
                    total += np.bincount(buckets, minlength=BUCKETS + 1)
    for lang, total in totals.items():
        total[BUCKETS] = documents[lang]
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(full), "bucket": full, "n": total[full]})


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log probabilities (BUCKETS + 1 x languages) and log priors.

    Learns from rows with a ``lang`` and a ``text``: all of them, or about
    ``documents`` chosen by a hash of ``doc_id``.
    """
    labelled = labelled.where("lang is not null and text is not null")
    share = documents / max(1, labelled.count())
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))) if share < 1 else labelled
    counts = sample.select("lang", "text").mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts.lang.unique())
    matrix = np.zeros((BUCKETS + 1, len(languages)))
    matrix[counts.bucket, np.searchsorted(languages, counts.lang) if languages else []] = counts.n
    priors = np.log(matrix[BUCKETS] / max(1, matrix[BUCKETS].sum()))
    matrix = np.log((matrix + 0.5) / (matrix[:BUCKETS].sum(axis=0) + 0.5 * BUCKETS))
    matrix[BUCKETS] = 0
    return languages, matrix.astype(np.float32), priors


def predictor(spark: SparkSession, model: tuple[list[str], np.ndarray, np.ndarray]):
    """A column function from text to ``struct<lang_pred, score>``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, matrix, priors = shared.value
        named, scores = [], []
        for chunk in _chunks(texts):
            total, letters = np.tile(priors, (len(chunk), 1)), None
            for buckets, starts in ngram_buckets(chunk):
                if letters is None:
                    letters = np.add.reduceat(buckets < BUCKETS, starts, dtype=np.int64)
                if languages:
                    total += np.add.reduceat(matrix[buckets], starts, axis=0, dtype=np.float64)
            if not languages:
                named += [UNDETERMINED] * len(chunk)
                scores += [0.0] * len(chunk)
                continue
            best = total.argmax(axis=1)
            sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            named += [languages[b] if n else UNDETERMINED for b, n in zip(best, letters, strict=True)]
            scores += np.where(letters > 0, sure, 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(named, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` with a struct ``language`` of ``lang_pred`` and ``score``, its posterior probability.

    Learns from the rows of ``docs`` that ``held_out`` leaves. A text that is
    null or has no letter is ``und`` with a score of 0, as is every text if no
    row has a language. Ties go to the first language in order.
    """
    predict = predictor(docs.sparkSession, train(docs.where(~held_out)))
    return docs.withColumn("language", predict("text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training."""
    docs, held_out = tables.read(spark, data_dir, "documents"), tables.held_out(F.col("doc_id"), 3, 1)
    return identify(docs, held_out).select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")
