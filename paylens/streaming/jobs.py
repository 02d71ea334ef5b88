"""Tables kept up to date from the delivery log by Structured Streaming.

Two steps, both plain file-to-file streams:

1. ``documents``: the log is read once, in file arrival order. Each delivery of a
   document is checked and stored with its keys, by dataset.
2. ``rows/<table>``: the documents of a dataset are flattened. Each delivery also
   leaves one record of itself, so a damaged or empty one replaces earlier rows too.

Both only append, so late files, restated files and repeated log lines need no state:
``maintained_table`` keeps the rows of each path's latest delivery when it reads. Spark's
checkpoints record progress, and its file sink shows a micro-batch whole or not at all. A
stopped run therefore leaves no part of a batch visible, and the next run goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.feedpath import path_parts
from paylens.functions.jsonstrict import with_reject_reason
from paylens.operators.dedup import dedup_rows
from paylens.operators.flatten import flatten_documents
from paylens.schemas import DATASET_OF_TABLE, FEED_SCHEMA, TABLE_SCHEMAS, TABLES
from paylens.session import hadoop_fs, path_exists, run_concurrently, run_folder
from paylens.sources.feed import delivery_order, document_deliveries

LOG_FILES_SCHEMA = "path string, size bigint"
DELIVERY = ["path", "file_id", "received_at"]
DELIVERY_SCHEMA = "path string, file_id bigint, received_at timestamp, valid boolean"
DOCUMENTS_SCHEMA = f"{DELIVERY_SCHEMA}, state string, year int, quarter string, text string, dataset string"
#: Stored document files that one micro-batch of a table takes.
DOCUMENT_FILES_PER_BATCH = 10_000


def _stream(spark: SparkSession, schema: T.StructType | str, max_files_per_batch: int | None):
    """A reader that takes files of any age, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files_per_batch) if max_files_per_batch else reader


def feed_stream(spark: SparkSession, log_dir: str, max_files_per_batch: int | None = None) -> DataFrame:
    """The delivery log of a folder as a stream, oldest files first.

    The log is ``<log_dir>/feed_files.parquet`` - a folder of part files that
    grows as deliveries are appended, or a single file - or, when that is
    absent, every ``feed_files*.parquet`` file directly in ``log_dir``.
    """
    reader = _stream(spark, FEED_SCHEMA, max_files_per_batch)
    log = f"{log_dir.rstrip('/')}/feed_files.parquet"
    fs, jlog = hadoop_fs(spark, log)
    if fs.exists(jlog) and fs.getFileStatus(jlog).isDirectory():
        return reader.parquet(log)
    return reader.parquet(f"{log_dir.rstrip('/')}/feed_files*.parquet")


def log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """``path, size`` of the files of the log, one row each."""
    log = f"{log_dir.rstrip('/')}/feed_files.parquet"
    fs, jlog = hadoop_fs(spark, log)
    if not fs.exists(jlog):
        _, jlog = hadoop_fs(spark, f"{log_dir.rstrip('/')}/feed_files*.parquet")
    found = [
        (part.getPath().toString(), part.getLen())
        for match in fs.globStatus(jlog) or []
        for part in fs.listStatus(match.getPath())
        if part.getPath().getName().endswith(".parquet")
    ]
    return spark.createDataFrame(found, LOG_FILES_SCHEMA)


def checked_documents(deliveries: DataFrame, tables: list[str]) -> DataFrame:
    """Deliveries of the tables' documents with their keys; ``text`` is NULL where
    the body is not one strict JSON object."""
    keys = path_parts("path")
    keyed = document_deliveries(deliveries, tables).select(*DELIVERY, "dataset", keys["state"].alias("state"), keys["year"].alias("year"), keys["quarter"].alias("quarter"), "body")
    valid = F.col("reason").isNull()
    return with_reject_reason(keyed).select(
        *DELIVERY, valid.alias("valid"), "state", "year", "quarter", F.when(valid, F.col("body").cast("string")).alias("text"), "dataset"
    )


def rows_and_deliveries(documents: DataFrame, table: str) -> DataFrame:
    """Flattened rows tagged with their delivery, and one record per delivery, which
    alone has ``valid``."""
    of_table = documents.where(F.col("dataset") == DATASET_OF_TABLE[table])
    rows = flatten_documents(of_table.where("valid"), table, extra=DELIVERY)
    return of_table.select(*DELIVERY, "valid", "state", "year", "quarter").unionByName(rows, allowMissingColumns=True)


def _append(df: DataFrame, folder: str, checkpoint: str, available_now: bool, *partitions: str):
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy(*partitions)
    if not available_now:
        return writer.start(folder)
    query = writer.trigger(availableNow=True).start(folder)
    query.awaitTermination()
    return query


def run_feed_stream(
    spark: SparkSession,
    log_dir: str,
    state_dir: str,
    tables: list[str],
    max_files_per_batch: int | None = None,
    available_now: bool = True,
) -> list:
    """Bring ``tables`` under ``state_dir`` up to date with the log; returns the streaming
    queries. With ``available_now`` they take what is there and end; otherwise
    they keep running until the caller stops them. A state folder belongs to one list of tables.

    A log file is read once.  If a file that an earlier run took has changed since,
    deliveries in it would be missed, so this raises ``ValueError``: append new
    part files, or load into a new state folder."""
    state = state_dir.rstrip("/")
    taken, documents = f"{state}/log_files", f"{state}/documents"
    found = log_files(spark, log_dir)
    if path_exists(spark, taken):
        earlier = spark.read.schema(LOG_FILES_SCHEMA).parquet(taken)
        if row := earlier.join(found, "path").where(earlier["size"] != found["size"]).first():
            raise ValueError(f"{row.path} was rewritten after its deliveries were taken")

    fs, folder = hadoop_fs(spark, documents)
    fs.mkdirs(folder)
    checked = checked_documents(feed_stream(spark, log_dir, max_files_per_batch), tables)
    landing = _append(checked, documents, f"{state}/checkpoints/documents", available_now, "dataset")

    def flatten(table: str):
        stored = _stream(spark, DOCUMENTS_SCHEMA, DOCUMENT_FILES_PER_BATCH).parquet(documents)
        return _append(rows_and_deliveries(stored, table), f"{state}/rows/{table}", f"{state}/checkpoints/{table}", available_now)

    queries = [landing, *run_concurrently(flatten, tables)]
    if available_now:
        found.write.mode("overwrite").parquet(taken)
    return queries


def _current(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """Rows and record of the latest delivery of each path.

    The latest deliveries are found from the records alone, one row per delivery."""
    schema = T.StructType(T.StructType.fromDDL(DELIVERY_SCHEMA).fields + TABLE_SCHEMAS[table].fields)
    stored = spark.read.schema(schema).parquet(f"{state_dir.rstrip('/')}/rows/{table}").withColumn("delivery", delivery_order())
    latest = stored.where("valid is not null").groupBy("path").agg(F.max("delivery").alias("delivery"))
    return stored.join(latest, ["path", "delivery"], "left_semi")


def maintained_table(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """``table`` as a full load of all deliveries taken so far gives it."""
    return dedup_rows(_current(spark, state_dir, table).where("valid is null").select(*TABLE_SCHEMAS[table].fieldNames()))


def maintained_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """National ``amount`` and ``count`` of agg_transaction, and its current valid
    ``files``, per (year, quarter) with rows."""
    rows = maintained_table(spark, state_dir, "agg_transaction")
    totals = rows.groupBy("year", "quarter").agg(F.sum("amount").alias("amount"), F.sum("count").cast("bigint").alias("count"))
    # A log line can repeat, so a path's record can too.
    current = _current(spark, state_dir, "agg_transaction").where("valid").select("path", "year", "quarter").distinct()
    files = current.groupBy(F.col("year").alias("file_year"), F.col("quarter").alias("file_quarter")).agg(F.count("*").alias("files"))
    same_period = F.col("year").eqNullSafe(F.col("file_year")) & F.col("quarter").eqNullSafe(F.col("file_quarter"))
    return totals.join(files, same_period).select("year", "quarter", "amount", "count", "files")


def stream_map_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain map_transaction from the log read as a stream; the result
    after the whole stream equals a full load of the table."""
    state = run_folder(spark, "stream-map")
    run_feed_stream(spark, data_dir, state, ["map_transaction"])
    return maintained_table(spark, state, "map_transaction")


def stream_quarterly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """National transaction totals per quarter, kept up to date as aggregated
    transaction files arrive on the log stream."""
    state = run_folder(spark, "stream-totals")
    run_feed_stream(spark, data_dir, state, ["agg_transaction"])
    return maintained_totals(spark, state)


def resume_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    max_files_per_batch: int = 16,
) -> DataFrame:
    """Incremental load of the nine tables that resumes from its checkpoint.

    Each run takes the log files not yet committed, at most
    ``max_files_per_batch`` to a commit, so a stopped run loses little; a run with
    nothing new changes nothing.  Returns ``table_name, rows_written`` of the tables as
    they stand after the run.
    """
    state = state_dir or run_folder(spark, "resume")
    run_feed_stream(spark, data_dir, state, TABLES, max_files_per_batch)
    rows = run_concurrently(lambda t: (t, maintained_table(spark, state, t).count()), TABLES)
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")
