"""From the delivery log to the nine flat tables.

A full load:

1. keeps only document paths of the nine datasets and resolves the current
   delivery of each path (latest ``received_at``, ties to the largest
   ``file_id``);
2. sets aside current bodies that are not one strict JSON object, with a
   reason, in a quarantine table;
3. flattens each valid document by its dataset's shape;
4. removes rows repeated in full, and writes each table as Parquet.

The resolved current files are written once, partitioned by dataset, and the
nine flatten jobs read their own partition of it: the lineage is cut at a
shared, durable table, so a lost executor only repeats its own tasks, and each
table job prunes to its dataset.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylens.operators.dedup import dedup_rows
from paylens.operators.flatten import flatten_documents
from paylens.schemas import DATASET_OF_TABLE, TABLES
from paylens.session import hadoop_fs, run_concurrently, run_folder
from paylens.sinks import read_written, switch_version, write_csv, write_parquet, write_version
from paylens.sources.feed import current_files, read_feed, valid_documents

log = logging.getLogger(__name__)


def stage_current_files(
    spark: SparkSession, feed: DataFrame, folder: str, tables: list[str] | None = None
) -> DataFrame:
    """Resolve current files, write them under ``folder`` partitioned by
    dataset, and return the written table."""
    path = f"{folder}/current_files"
    cur = current_files(feed, tables)
    cur.write.mode("overwrite").partitionBy("dataset").parquet(path)
    return read_written(spark, path, cur.schema)


def quarantine(current: DataFrame, folder: str) -> DataFrame:
    """Write rejected current bodies with path and reason; return the list."""
    rejected = current.where(~F.col("valid")).select(
        "path", "dataset", "file_id", "received_at", "reason", "body"
    )
    path = f"{folder}/quarantine"
    write_parquet(rejected, path)
    return read_written(rejected.sparkSession, path, rejected.schema)


def flatten_table(current: DataFrame, table: str) -> DataFrame:
    """Deduplicated rows of ``table`` from resolved current files."""
    return dedup_rows(flatten_documents(valid_documents(current, table), table))


def flatten_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Flatten one dataset of the log in ``data_dir`` into its table.

    Writes the table and the quarantined rejects of that dataset to a fresh run
    folder and returns the written table.
    """
    folder = run_folder(spark, f"flatten-{table}")
    current = stage_current_files(spark, read_feed(spark, data_dir), folder, [table])
    quarantine(current, folder)
    out = f"{folder}/{table}.parquet"
    rows = flatten_table(current, table)
    write_parquet(rows, out)
    return read_written(spark, out, rows.schema)


def flatten_agg_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_job(spark, data_dir, "agg_transaction")


def flatten_agg_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_job(spark, data_dir, "agg_user")


def flatten_agg_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_job(spark, data_dir, "agg_insurance")


def flatten_map_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_job(spark, data_dir, "map_transaction")


def flatten_map_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_job(spark, data_dir, "map_user")


def flatten_map_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_job(spark, data_dir, "map_insurance")


def flatten_top_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_job(spark, data_dir, "top_transaction")


def flatten_top_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_job(spark, data_dir, "top_user")


def flatten_top_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_job(spark, data_dir, "top_insurance")


def top_states_from_feed(
    spark: SparkSession, data_dir: str, k: int = 5, unit: float = 1e12
) -> DataFrame:
    """End to end: load the aggregated transaction documents of the log and
    rank the states by total amount (in ``unit``s, two places)."""
    from paylens.plans.analyses import top_states_by_amount_df

    return top_states_by_amount_df(flatten_agg_transaction(spark, data_dir), k=k, unit=unit)


def _load_one(
    spark: SparkSession, current: DataFrame, table: str, out_dir: str, export_csv: bool
) -> tuple[str, int, int]:
    """Flatten, deduplicate and write one table; returns (table, extracted,
    written).  The rows are written once, as the table's new version; the counts
    are observed in that write, and an empty version does not replace the table."""
    rows = flatten_documents(valid_documents(current, table), table)
    grouped = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))
    counts = Observation()
    observed = grouped.observe(
        counts,
        F.coalesce(F.sum("__n"), F.lit(0)).alias("extracted"),
        F.count(F.lit(1)).alias("written"),
    )
    final = f"{out_dir}/{table}.parquet"
    staged = write_version(observed.drop("__n"), final)
    extracted, written = counts.get["extracted"], counts.get["written"]
    if extracted > written:
        log.info("%s: dropped %d duplicate rows", table, extracted - written)
    if written == 0:
        log.warning("%s: no rows extracted; the stored table is left as it is", table)
        fs, empty = hadoop_fs(spark, staged)
        fs.delete(empty, True)
    else:
        switch_version(spark, staged, final)
        log.info("%s: %d rows written", table, written)
        if export_csv:
            write_csv(read_written(spark, final, rows.schema), f"{out_dir}/csv/{table}")
    return table, extracted, written


def load_tables(
    spark: SparkSession,
    feed: DataFrame,
    out_dir: str,
    export_csv: bool = True,
    tables: list[str] | None = None,
    parallel_tables: int = 4,
) -> DataFrame:
    """Full refresh of the flat tables from a delivery log.

    Writes ``<out_dir>/<table>.parquet`` for every table with rows (a table
    with no rows is not written, so an earlier copy survives), CSV exports in
    ``<out_dir>/csv/<table>``, rejected bodies in ``<out_dir>/quarantine`` and
    returns one row per table: ``table_name, files_read, files_rejected,
    rows_extracted, duplicates_dropped, rows_written``.

    The tables are independent Spark jobs over the same staged current
    files; up to ``parallel_tables`` of them are submitted at once so that
    small tables do not leave the cluster idle.
    """
    tables = tables or TABLES
    out_dir = out_dir.rstrip("/")
    work = f"{out_dir}/_work-{uuid.uuid4().hex[:12]}"
    current = stage_current_files(spark, feed, work, tables)
    quarantine(current, out_dir)
    results = run_concurrently(
        lambda t: _load_one(spark, current, t, out_dir, export_csv), tables, parallel_tables
    )
    fs, jwork = hadoop_fs(spark, work)
    files = (
        current.groupBy("dataset")
        .agg(
            F.count(F.lit(1)).alias("files_read"),
            F.count(F.when(~F.col("valid"), 1)).alias("files_rejected"),
        )
        .collect()
    )
    fs.delete(jwork, True)
    per_dataset = {r.dataset: (r.files_read, r.files_rejected) for r in files}
    report = [
        (t, *per_dataset.get(DATASET_OF_TABLE[t], (0, 0)), e, e - w, w) for t, e, w in results
    ]
    return spark.createDataFrame(
        report,
        "table_name string, files_read bigint, files_rejected bigint, rows_extracted bigint, "
        "duplicates_dropped bigint, rows_written bigint",
    )


def load_tree(spark: SparkSession, root: str, out_dir: str, export_csv: bool = True) -> DataFrame:
    """Full refresh of the nine tables from a folder tree of JSON documents
    (``<root>/<dataset>/country/<c>/state/<state>/<year>/<q>.json``)."""
    from paylens.sources.tree import read_json_tree

    return load_tables(spark, read_json_tree(spark, root), out_dir, export_csv)


def load_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh into a fresh run folder; one row per table with
    ``table_name, files_read, files_rejected, rows_written``."""
    out = run_folder(spark, "load")
    report = load_tables(spark, read_feed(spark, data_dir), out)
    return report.select("table_name", "files_read", "files_rejected", "rows_written")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows extracted from the current valid documents, exact
    duplicates dropped and rows written by a full load.

    The current files are resolved once and staged in a run folder; each
    table then reads only its dataset's partition of them."""
    current = stage_current_files(spark, read_feed(spark, data_dir), run_folder(spark, "audit"))
    parts = []
    for table in TABLES:
        rows = flatten_documents(valid_documents(current, table), table)
        counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            counted.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows_extracted"),
                F.count(F.lit(1)).cast("bigint").alias("rows_written"),
            ).select(F.lit(table).alias("table_name"), "rows_extracted", "rows_written")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "rows_extracted",
        (F.col("rows_extracted") - F.col("rows_written")).alias("duplicates_dropped"),
        "rows_written",
    )


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a full load writes across the nine tables, as one number."""
    return load_audit(spark, data_dir).agg(
        F.sum("rows_written").cast("bigint").alias("total_rows")
    )
