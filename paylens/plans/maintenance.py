"""Jobs that rewrite or export the stored flat tables.

Each job writes into a folder it is given (the job forms of the query
catalogue use a fresh run folder), reads its input from another, and reports
per table what it wrote.  Reports are computed from the written files, so
they describe what is actually stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.schemas import TABLES
from paylens.session import run_concurrently, run_folder
from paylens.sinks import replace_table, write_csv
from paylens.sources.tables import read_table, table_path

# Keeps files of wide tables near a few hundred megabytes, however few tasks write them.
ROWS_PER_FILE = 10_000_000

LAYOUT_TABLES = ["agg_transaction", "agg_user", "map_transaction", "top_transaction"]


def dedup_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each table's distinct rows to ``out_dir`` (which may be
    ``data_dir``: the tables are then replaced) and report ``table_name,
    rows_before, rows_after``.  Deduplicating again changes nothing."""

    def one(t: str) -> tuple[str, int, int]:
        df = read_table(spark, data_dir, t)
        before = df.count()
        after = replace_table(spark, df.dropDuplicates(), table_path(out_dir, t)).count()
        return t, before, after

    report = run_concurrently(one, TABLES)
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint")


def dedup_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_tables(spark, data_dir, run_folder(spark, "dedup"))


def export_csv(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """One CSV folder per table (header line, no index column, NULL as an
    empty field, quotes doubled, blanks kept), replacing an older export; a
    table with no rows is skipped.  Reports ``table_name, rows_exported``."""

    def one(t: str) -> tuple[str, int]:
        df = read_table(spark, data_dir, t)
        n = df.count()
        if n > 0:
            write_csv(df, f"{out_dir.rstrip('/')}/{t}")
        return t, n

    report = run_concurrently(one, TABLES)
    return spark.createDataFrame(report, "table_name string, rows_exported bigint")


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_csv(spark, data_dir, run_folder(spark, "csv"))


def write_layout(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store ``df`` with one folder per year and rows ordered by state.

    Range partitioning on (year, state, row hash) spreads even a state that
    holds a third of a year's rows over several tasks, and sorting inside
    each task orders every file by state.  Files of one year stay inside its
    year folder, so a year filter prunes folders and a state filter skips
    row groups by their min/max statistics.  The number of tasks grows with the table.
    """
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_FILE + 1)
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns])
    (
        df.repartitionByRange(n, "year", "state", tiebreak)
        .sortWithinPartitions("year", "state")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy("year")
        .parquet(path)
    )


def layout_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Rewrite the four most queried tables by year and state (in place when
    ``out_dir`` is ``data_dir``); report ``table_name, year, rows`` from the
    rewritten tables."""

    def one(t: str) -> DataFrame:
        written = replace_table(
            spark, read_table(spark, data_dir, t), table_path(out_dir, t), writer=write_layout
        )
        return (
            written.groupBy("year").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(t).alias("table_name"), F.col("year").cast("int"), "rows")
        )

    frames = run_concurrently(one, LAYOUT_TABLES)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_state_year_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout_tables(spark, data_dir, run_folder(spark, "layout"))


WRITE_STATE_YEAR_LAYOUT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, year, CAST(COUNT(*) AS BIGINT) AS rows FROM {t} GROUP BY year"
    for t in LAYOUT_TABLES
)

DEDUP_STORED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT COUNT(*) FROM {t}) AS BIGINT) AS rows_before, "
    f"CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS rows_after"
    for t in TABLES
)

EXPORT_TABLES_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_exported FROM {t}" for t in TABLES
)
