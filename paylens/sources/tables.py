"""Reading the stored tables of a folder.

A folder of tables holds ``<name>.parquet`` for each table (a file or a folder
of parts).  Tables are read with their declared schema, columns in table
order, so the jobs never depend on inference.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table, with its declared column order and types.  A table
    folder holding no data file (an empty table) reads as no rows."""
    schema = TABLE_SCHEMAS.get(name)
    try:
        df = spark.read.parquet(table_path(folder, name))
    except AnalysisException as e:
        if schema is None or e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table exported as CSV: header line, quotes doubled, NULL as an empty
    field, empty text as ``""``, blanks kept.

    Whole numbers may end in ``.0``, as tools write them that hold a column with
    missing values as floating point.  Other content that does not fit its
    column's type is an error.

    Spark's reader turns a field equal to ``nullValue`` into NULL after
    unquoting, so with the default ``""`` an exported empty text would come
    back NULL.  Naming a NUL character as the null marker keeps the two
    apart: an unquoted empty field is still NULL, a quoted one is ``""``.
    """
    fields = TABLE_SCHEMAS[name].fields
    whole = {f.name for f in fields if isinstance(f.dataType, T.IntegralType)}
    as_written = T.StructType([T.StructField(f.name, T.StringType() if f.name in whole else f.dataType) for f in fields])
    rows = spark.read.csv(
        f"{folder.rstrip('/')}/{name}",
        schema=as_written,
        header=True,
        escape='"',
        quote='"',
        nullValue="\u0000",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=True,
        encoding="UTF-8",
        enforceSchema=False,
        mode="FAILFAST",
    )
    return rows.select(
        *[F.regexp_replace(f.name, r"\.0$", "").cast(f.dataType).alias(f.name) if f.name in whole else f.name for f in fields]
    )


def register_tables(spark: SparkSession, folder: str, tables: list[str] | None = None) -> list[str]:
    """Register the stored tables of a folder as temporary views under their
    own names, so SQL such as ``SELECT state, SUM(amount) FROM
    agg_transaction GROUP BY state`` runs through ``spark.sql``.  Tables
    missing from the folder are skipped; returns the names registered."""
    from paylens.schemas import TABLES
    from paylens.session import path_exists

    done = []
    for name in tables or TABLES:
        if path_exists(spark, table_path(folder, name)):
            read_table(spark, folder, name).createOrReplaceTempView(name)
            done.append(name)
    return done
