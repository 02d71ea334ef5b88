"""The nine stored tables as a star model: three shared dimensions and nine fact tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.text import canonical_district
from paylens.schemas import TABLE_SCHEMAS, TABLES
from paylens.session import run_concurrently, run_folder
from paylens.sinks import read_written, write_parquet
from paylens.sources.tables import read_table, table_path


def district_name(table: str) -> Column:
    """The plain district name of a row of ``table``; NULL where it names none."""
    columns = TABLE_SCHEMAS[table].names
    if "district" in columns:
        return canonical_district("district")
    if "entity" in columns:
        return F.when(F.col("level") == "district", canonical_district("entity"))
    return F.lit(None).cast("string")


def _dimension(values: list[DataFrame], key: str, path: str) -> DataFrame:
    """The distinct rows of ``values`` with a BIGINT ``key``. Keys are read back from
    the written table, so all facts see the same ones."""
    rows = reduce(DataFrame.unionByName, [v.distinct() for v in values]).distinct()
    keyed = rows.select(F.monotonically_increasing_id().alias(key), "*")
    write_parquet(keyed, path)
    return read_written(rows.sparkSession, path, keyed.schema)


def write_star_schema(spark: SparkSession, stored_dir: str, out_dir: str) -> DataFrame:
    """Write the model's twelve tables to ``out_dir``; report per table its rows and
    the distinct districts it refers to.

    Dimensions hold distinct values only, so adaptive execution can broadcast them
    where they are small; a fact table keeps every stored row and is written once.
    """
    named = {
        t: read_table(spark, stored_dir, t).withColumn("name", district_name(t)) for t in TABLES
    }
    tables = list(named.values())
    period = _dimension(
        [t.select("year", "quarter") for t in tables], "period_key", table_path(out_dir, "dim_period")
    )
    state = _dimension([t.select("state") for t in tables], "state_key", table_path(out_dir, "dim_state"))
    with_districts = [t for n, t in named.items() if {"district", "entity"} & set(TABLE_SCHEMAS[n].names)]
    district = _dimension(
        [t.where("name is not null").select("state", "name") for t in with_districts],
        "district_key",
        table_path(out_dir, "dim_district"),
    )

    def fact(table: str) -> DataFrame:
        rows = named[table].join(period, ["year", "quarter"]).join(state, "state")
        keys = ["period_key", "state_key"]
        if {"district", "entity"} & set(rows.columns):
            rows = rows.join(district, ["state", "name"], "left")
            keys.append("district_key")
        labels = [c for c in TABLE_SCHEMAS[table].names if c not in ("state", "year", "quarter", "district")]
        path, rows = table_path(out_dir, f"fact_{table}"), rows.select(*keys, *labels)
        write_parquet(rows, path)
        return read_written(spark, path, rows.schema)

    facts = run_concurrently(fact, TABLES)
    model = {"dim_period": period, "dim_state": state, "dim_district": district}
    model |= {f"fact_{t}": rows for t, rows in zip(TABLES, facts)}
    return reduce(DataFrame.unionByName, [_size(name, rows) for name, rows in model.items()])


def _size(name: str, rows: DataFrame) -> DataFrame:
    districts = F.count_distinct("district_key") if "district_key" in rows.columns else F.lit(0)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"), districts.cast("bigint").alias("districts")
    ).select(F.lit(name).alias("table_name"), "rows", "districts")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star model of the stored tables of ``data_dir``, written to a run folder."""
    return write_star_schema(spark, data_dir, run_folder(spark, "star"))
