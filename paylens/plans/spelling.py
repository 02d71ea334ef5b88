"""District names that are misspellings of each other, brought together under one name.

Two names of a state are linked if inserting, deleting or replacing one character turns
one into the other. No two names are compared for this:

* names of equal length that agree once the character at one place is left out differ by a
  replacement there, so each is linked with the first of them;
* a name that equals another one with a character left out differs by a deletion.

The work therefore grows with the summed lengths of the distinct names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.text import canonical_district
from paylens.operators.components import linked_groups
from paylens.session import run_folder, shared_root
from paylens.sources.tables import read_table


def close_names(names: DataFrame) -> DataFrame:
    """``a, b`` of distinct ``names`` (``state``, ``name``), as structs of both columns: links between
    names one edit apart, enough to connect all of them."""
    length = F.char_length("name")
    places = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
    node = F.struct("state", "name")
    shorter = names.select(node.alias("a"), "state", "name", F.explode(places).alias("place")).withColumn(
        "rest", F.concat(F.expr("substring(name, 1, place - 1)"), F.expr("substring(name, place + 1)"))
    )
    first = F.min("a").over(Window.partitionBy("state", "place", "rest"))
    replaced = shorter.select("a", first.alias("b")).where(F.col("a") != F.col("b"))
    deleted = shorter.select("a", F.struct("state", F.col("rest").alias("name")).alias("b")).join(names.select(node.alias("b")), "b", "left_semi")
    return replaced.unionByName(deleted)


def merge_misspelt(rows: DataFrame, folder: str, name: Column | None = None) -> DataFrame:
    """``state, district, names, rows, amount`` for each group of at least two names in ``rows``
    (``state``, ``district``, ``amount``) that links connect, under its most frequent name.

    ``name`` defaults to the normalised district; rows without one are left out. The list of corrections
    (``state, name, district``) is written to ``<folder>/corrections``.
    """
    spark = rows.sparkSession
    shared_root(spark)
    named = rows.select("state", (canonical_district("district") if name is None else name).alias("name"), "amount").where(F.col("name").isNotNull())
    names = named.groupBy("state", "name").agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")).checkpoint()
    roots = linked_groups(close_names(names))
    members = names.withColumn("node", F.struct("state", "name")).join(roots, "node")
    groups = members.groupBy("root").agg(
        F.min_by("name", F.struct(-F.col("rows"), "name")).alias("district"),
        F.count(F.lit(1)).alias("names"),
        F.sum("rows").alias("rows"),
        F.sum("amount").alias("amount"),
    ).checkpoint()
    corrections = members.select("state", "name", "root").join(groups.select("root", "district"), "root").where(F.col("name") != F.col("district"))
    corrections.select("state", "name", "district").write.mode("overwrite").parquet(f"{folder}/corrections")
    return groups.select("root.state", "district", "names", "rows", "amount")


def merge_misspelt_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts of the transaction table whose amount is split over several spellings."""
    return merge_misspelt(read_table(spark, data_dir, "map_transaction"), run_folder(spark, "spelling"))
