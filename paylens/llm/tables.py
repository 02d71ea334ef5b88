"""Helpers that the corpus operators share: reading, cutting lineage, numbering rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.session import shared_root


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder,
    so that a lost executor costs no recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str, size: str | None = None, rows_per_block: int = 100_000) -> DataFrame:
    """Number the rows of each key from 0 without gaps; with ``size``, a column of
    whole numbers, sum it up over the rows before instead.

    Rows are spread over blocks by a hash of ``order``, counted, and numbered
    within their block, so a key with most of the rows is no single task's work.
    ``order`` must tell rows apart for a repeatable numbering. ``df`` is read
    twice: pass a stored or checkpointed table.
    """
    blocks = df.count() // rows_per_block + 1
    at = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    amount = F.count("*") if size is None else F.sum(size)
    starts = at.groupBy(*keys, "_block").agg(amount.alias("_amount")).select(*keys, "_block", F.coalesce(F.sum("_amount").over(before), F.lit(0)).alias("_start"))
    rows = Window.partitionBy(*keys, "_block").orderBy(*order)
    within = F.row_number().over(rows) - 1 if size is None else F.sum(size).over(rows.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size)
    return at.withColumn("_at", within).join(starts, [*keys, "_block"]).withColumn(name, (F.col("_start") + F.col("_at")).cast("long")).drop("_block", "_at", "_start")


def look_up(df: DataFrame, values: DataFrame, key: str, rows: str, share: float = 0.001) -> DataFrame:
    """``df`` with the columns of ``values``, which has each ``key`` of ``df`` once and in
    ``rows`` how many rows of ``df`` have it.

    Keys with more than ``share`` of all rows, of which there are ``1 / share`` at most, are
    broadcast, so a frequent key is no single task's work; the others are joined by a shuffle.
    """
    least = df.count() * share
    frequent, others = F.broadcast(values.where(F.col(rows) > least).drop(rows)), values.where(F.col(rows) <= least).drop(rows)
    return df.join(frequent, key).unionByName(df.join(frequent.select(key), key, "left_anti").join(others, key))
