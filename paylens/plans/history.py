"""The tables as a load on each past report date would have given them.

Report dates are the first days of the quarters, at midnight UTC. A delivery counts from the first
report date after its arrival until the next one by which a later delivery of its path has arrived.
So the log is resolved once for all dates: of the deliveries of a path that arrive before the same report date
only the latest is read, and its rows then hold for a range of dates. A damaged delivery holds its range
too, without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.feedpath import path_parts
from paylens.functions.jsonstrict import with_reject_reason
from paylens.operators.flatten import flatten_documents
from paylens.schemas import DATASET_OF_TABLE, TABLE_SCHEMAS, TABLES
from paylens.session import run_folder
from paylens.sinks import read_written
from paylens.sources.feed import delivery_order, document_deliveries, read_feed


def files_by_report_date(feed: DataFrame) -> DataFrame:
    """The files of ``feed`` that were current on some report date, with the first and last such date
    (``since``, ``until``), their keys, validity and body."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    dated = feed.withColumn("since", F.add_months(F.trunc(day, "quarter"), 3).cast("date"))
    last = dated.agg(F.max("since")).scalar()
    keyed = document_deliveries(dated).withColumn("order", delivery_order())
    latest = keyed.groupBy("path", "since").agg(F.max("order").alias("order"), F.max_by("log_row", "order").alias("log_row"))
    following = F.lead("since").over(Window.partitionBy("path").orderBy("since"))
    ranges = latest.withColumn("until", F.coalesce(F.add_months(following, -3), last))
    found = keyed.drop("since").join(ranges, ["path", "order", "log_row"])
    parts = path_parts("path")
    named = found.select("path", *(parts[c].alias(c) for c in ("dataset", "state", "year", "quarter")), "file_id", "received_at", "since", "until", "body")
    return with_reject_reason(named).withColumn("valid", F.col("reason").isNull())


def amounts_by_report_date(feed: DataFrame, folder: str) -> DataFrame:
    """``report_date, table_name, year, rows, amount`` of each load; the files of the log that
    count are written to ``folder`` by dataset, so each table reads its own."""
    spark, files = feed.sparkSession, files_by_report_date(feed)
    files.write.partitionBy("dataset").parquet(f"{folder}/files")
    stored = read_written(spark, f"{folder}/files", files.schema)
    parts = []
    for table in TABLES:
        documents = stored.where((F.col("dataset") == DATASET_OF_TABLE[table]) & F.col("valid")).withColumn("text", F.col("body").cast("string"))
        rows = flatten_documents(documents, table, extra=["since", "until"])
        dates = F.explode(F.sequence("since", "until", F.expr("INTERVAL 3 MONTHS"))).alias("report_date")
        columns = [f.name for f in TABLE_SCHEMAS[table].fields]
        each = rows.select(dates, *columns).distinct()
        amount = F.sum("amount") if "amount" in columns else F.lit(None)
        parts.append(each.groupBy("report_date", "year").agg(F.count(F.lit(1)).alias("rows"), amount.cast("double").alias("amount")).select("report_date", F.lit(table).alias("table_name"), "year", "rows", "amount"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def amounts_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and how far the figures of each year changed from one report date to the next."""
    return amounts_by_report_date(read_feed(spark, data_dir), run_folder(spark, "history"))
