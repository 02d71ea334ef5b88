"""Writers for tables and CSV exports.

Tables are Parquet folders; a stored table is replaced by a complete new
version in one step.  Jobs that must not replace a table with an empty one (the
full load) write the new version and switch to it only if it holds rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paylens.schemas import TABLE_SCHEMAS, TABLES
from paylens.session import hadoop_fs, path_exists

# CSV dialect of the exports: header line, fields with a comma, quote or line
# break quoted with quotes doubled, NULL as an empty field, empty text as "",
# blanks kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a table this library wrote, with the schema it was written
    with; an empty result may have left no data file to infer it from."""
    return spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, path: str, writer=None) -> str:
    """Write a complete new version of the table at ``path`` next to it; returns its folder."""
    staged = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    (writer or write_parquet)(df, staged)
    return staged


def switch_version(spark: SparkSession, staged: str, path: str) -> None:
    """Rename the version that ``write_version`` wrote into the table's place.

    The old version is moved aside to ``<path>.replaced-<id>`` and stays there
    until the owner of the folder removes it."""
    path = path.rstrip("/")
    fs, target = hadoop_fs(spark, path)
    _, new = hadoop_fs(spark, staged)
    _, aside = hadoop_fs(spark, f"{path}.replaced-{uuid.uuid4().hex[:12]}")
    replaced = fs.exists(target)
    if replaced and not fs.rename(target, aside):
        raise OSError(f"cannot move the old version of {path} aside")
    if not fs.rename(new, target):
        if replaced:
            fs.rename(aside, target)
        raise OSError(f"cannot move the new version of {path} into place")


def replace_table(spark: SparkSession, df: DataFrame, path: str, writer=None) -> DataFrame:
    """Write ``df`` as the table at ``path``, also when ``df`` reads it.

    The new version is complete before it takes the old one's place, so a failed
    write leaves the old version as it was.  ``writer(df, path)`` customises the
    write (partitioning, ordering).  Returns the stored table.
    """
    switch_version(spark, write_version(df, path, writer), path)
    return read_written(spark, path, df.schema)


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV folder with a header line, replacing the old folder."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def declare_tables(spark: SparkSession, folder: str, tables: list[str] | None = None) -> list[str]:
    """Create every missing table of ``folder`` as an empty typed Parquet
    table; existing tables are left alone.  Returns the names created."""
    created = []
    for t in tables or list(TABLES):
        path = f"{folder.rstrip('/')}/{t}.parquet"
        if not path_exists(spark, path):
            spark.createDataFrame([], TABLE_SCHEMAS[t]).write.mode("errorifexists").parquet(path)
            created.append(t)
    return created
