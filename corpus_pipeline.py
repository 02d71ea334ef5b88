"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, with the
columns of the documents; the last one returns the packed pieces. Its result is
written before the next stage reads it, so a failed stage repeats alone. Rows
without a ``doc_id`` are kept where a stage decides by ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import decontamination, exact_dedup, language_id, packing, similarity_join, tables
from paylens.session import run_folder


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text has no identifiable language."""
    predict = language_id.predictor(spark, language_id.train(docs))
    return docs.where(predict("text")["lang_pred"] != language_id.UNDETERMINED)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of equal texts, and one of rows that repeat it in full."""
    copies = tables.cut(exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("repeated")).distinct())
    kept = docs.join(copies.where("not repeated"), "doc_id", "left_anti")
    repeated = copies.where("repeated").select("doc_id")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate component."""
    copies = similarity_join.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    leaks = decontamination.contaminated(docs, tables.read(spark, data_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences."""
    return packing.pack(docs, packing.tokenizer_path())


STAGES = [
    ("language", in_known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs, folder = tables.read(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
