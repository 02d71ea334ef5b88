"""Loading the tables back from their CSV exports, checked against the stored tables.

Analyses that start from exported files are only as good as the export. The check
compares whole rows as multisets, so a lost repeat counts as well as a changed figure.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.schemas import TABLES
from paylens.session import path_exists
from paylens.sources.tables import read_csv_export, read_table

log = logging.getLogger(__name__)


def row_differences(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row ``rows_read, rows_missing, rows_extra``: the rows of ``loaded``, those that
    only ``stored`` has and those that only ``loaded`` has.

    NULL equals NULL and NaN equals NaN. Both sides are counted per distinct row in one
    aggregation, so a row repeated any number of times is combined before the shuffle."""
    both = stored.withColumn("_loaded", F.lit(0)).unionByName(loaded.withColumn("_loaded", F.lit(1)))
    counts = both.groupBy(*stored.columns).agg(F.sum("_loaded").alias("_read"), F.count("*").alias("_all"))
    surplus = 2 * F.col("_read") - F.col("_all")

    def total(rows):
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    return counts.select(F.col("_read").alias("read"), surplus.alias("surplus")).agg(
        total(F.col("read")).alias("rows_read"),
        total(F.greatest(-F.col("surplus"), F.lit(0))).alias("rows_missing"),
        total(F.greatest("surplus", F.lit(0))).alias("rows_extra"),
    )


def compare_exports(spark: SparkSession, export_dir: str, data_dir: str) -> DataFrame:
    """Load every table from its CSV folder in ``export_dir`` and report, per table,
    ``table_name, rows_read, rows_missing, rows_extra`` against the stored one.

    A table without an export is reported with a warning, no rows read and all rows missing."""

    def one(table: str) -> DataFrame:
        stored = read_table(spark, data_dir, table)
        if path_exists(spark, f"{export_dir.rstrip('/')}/{table}"):
            loaded = read_csv_export(spark, export_dir, table)
        else:
            log.warning("%s has no export in %s", table, export_dir)
            loaded = spark.createDataFrame([], stored.schema)
        return row_differences(stored, loaded).select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(one, TABLES))
