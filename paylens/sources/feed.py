"""The delivery log: one row per delivered file.

``feed_files(file_id, path, received_at, body)`` is an append-only log.  A
path can be delivered many times (restated figures, damaged copies), a log
line can repeat in full, and deliveries arrive late and out of period order.

The *current* file of a path is its delivery with the latest ``received_at``,
ties going to the largest ``file_id``.  It is resolved without moving bodies
through an aggregation:

1. ``(received_at, file_id)`` is packed into one sortable DECIMAL(38,0), so
   ``max`` over it runs in a hash aggregate with map-side partial
   aggregation; grouping first by ``(path, file_id)`` collapses copied log
   lines, picks one of them by its place in the log, ``log_row``, and gives the
   distinct delivery count.  A path delivered millions
   of times, or a line copied millions of times, is combined before the
   shuffle.  This step reads only the three key columns.
2. The winning deliveries are fetched by joining the log with the winners
   (one row per path) on path, key and ``log_row``; adaptive execution broadcasts the
   winners when their measured size is small and otherwise splits skewed
   partitions.

A log without ``log_row``, such as one built by hand, drops the copies of a winning
line after the join instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.feedpath import path_parts
from paylens.functions.jsonstrict import with_reject_reason
from paylens.schemas import DATASET_OF_TABLE


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery log table ``feed_files`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/feed_files.parquet").select(
        F.col("file_id").cast("bigint"),
        F.col("path").cast("string"),
        F.col("received_at").cast("timestamp"),
        F.col("body").cast("binary"),
        log_row(),
    )


def log_row() -> Column:
    """Where a line of a Parquet log is stored: tells copies of one line apart."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("log_row")


def document_deliveries(feed: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Deliveries whose path is a document of the registered datasets (or of
    the given tables), with the ``dataset`` folder taken from the path.  The
    prefix test on ``path`` is pushed into the Parquet scan."""
    if tables is not None:
        prefixes = [DATASET_OF_TABLE[t] + "/" for t in tables]
        cond = None
        for p in prefixes:
            c = F.col("path").startswith(p)
            cond = c if cond is None else (cond | c)
        feed = feed.where(cond)
    parts = path_parts("path")
    return feed.withColumn("dataset", parts["dataset"]).where(F.col("dataset").isNotNull())


def delivery_order(received_at: str = "received_at", file_id: str = "file_id") -> Column:
    """One DECIMAL(38,0) that orders deliveries by arrival, then file id."""
    micros = F.unix_micros(F.col(received_at)).cast("decimal(38,0)")
    fid = F.col(file_id).cast("decimal(38,0)") + F.expr("CAST('9223372036854775808' AS DECIMAL(38,0))")
    scale = F.expr("CAST('100000000000000000000' AS DECIMAL(38,0))")
    return (micros * scale + fid).cast("decimal(38,0)")


def resolve_current(deliveries: DataFrame) -> DataFrame:
    """Latest delivery per path: the delivery's columns plus ``deliveries``,
    the number of distinct file ids of the path."""
    placed = "log_row" in deliveries.columns
    keyed = deliveries.withColumn("__order", delivery_order())
    if not placed:
        keyed = keyed.withColumn("log_row", F.lit(0).cast("bigint"))
    per_delivery = keyed.groupBy("path", "file_id").agg(
        F.max("__order").alias("__order"), F.max_by("log_row", "__order").alias("log_row")
    )
    winners = per_delivery.groupBy("path").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max("__order").alias("__order"),
        F.max_by("log_row", "__order").alias("log_row"),
    )
    current = keyed.join(winners, ["path", "__order", "log_row"])
    if not placed:
        current = current.dropDuplicates(["path"])
    return current.drop("__order", "log_row")


def current_files(feed: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Current file of every document path, with its keys and validity.

    Columns: ``path, dataset, state, year, quarter, file_id, received_at,
    deliveries, reason, valid, body``.  ``reason`` is NULL for a body holding
    one strict JSON object, else why it is set aside.
    """
    cur = resolve_current(document_deliveries(feed, tables).drop("dataset"))
    parts = path_parts("path")
    keyed = cur.select(
        "path",
        parts["dataset"].alias("dataset"),
        parts["state"].alias("state"),
        parts["year"].alias("year"),
        parts["quarter"].alias("quarter"),
        "file_id",
        "received_at",
        "deliveries",
        "body",
    )
    checked = with_reject_reason(keyed)
    return checked.select(
        "path", "dataset", "state", "year", "quarter", "file_id", "received_at", "deliveries",
        "reason", F.col("reason").isNull().alias("valid"), "body",
    )


def valid_documents(current: DataFrame, table: str) -> DataFrame:
    """Current valid documents of one table's dataset, as text:
    ``path, state, year, quarter, file_id, received_at, text``."""
    return current.where(
        (F.col("dataset") == F.lit(DATASET_OF_TABLE[table])) & F.col("valid")
    ).select(
        "path",
        "state",
        "year",
        "quarter",
        "file_id",
        "received_at",
        F.col("body").cast("string").alias("text"),
    )
