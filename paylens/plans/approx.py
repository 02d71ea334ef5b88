"""Sketch-based reports for very large district tables.

Quantiles use Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
sketch with map-side partial aggregation); distinct counts use HyperLogLog++.
Neither needs a sort or a shuffle of raw values, so both stay one pass over
the table at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import run_folder
from paylens.sinks import write_parquet
from paylens.sources.tables import read_table

# percentile_approx accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.005
# Stored sketches have 2**16 registers (64 KB): a standard error of 0.4 %, also when merged.
SKETCH_LG_K = 16


def approx_district_amount_quantiles_df(map_transaction: DataFrame) -> DataFrame:
    """Per year: the number of non-NULL amounts and their approximate median
    and 90th percentile."""
    amounts = map_transaction.where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return amounts.groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("__q")
    ).select("year", "rows", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def approx_district_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_district_amount_quantiles_df(read_table(spark, data_dir, "map_transaction"))


def approx_distinct_districts_by_year_df(map_transaction: DataFrame) -> DataFrame:
    """Per year, the approximate number of distinct (state, district) pairs;
    0 for a year without named districts."""
    pair = F.when(F.col("district").isNotNull(), F.struct("state", "district"))
    return map_transaction.groupBy("year").agg(
        F.approx_count_distinct(pair, DISTINCT_RSD)
        .cast("double")
        .alias("districts")
    )


def approx_distinct_districts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_districts_by_year_df(read_table(spark, data_dir, "map_transaction"))


def approx_top_districts_df(map_transaction: DataFrame, k: int = 10) -> DataFrame:
    """The k (state, district) pairs with the largest total amount.

    Totals are exact: a grouped sum combines map-side and the top-k keeps k
    rows per task, which is as cheap as a sketch here and never wrong."""
    per = (
        map_transaction.where(F.col("district").isNotNull())
        .groupBy("state", "district")
        .agg(F.sum("amount").alias("amount"))
    )
    return per.orderBy(F.col("amount").desc_nulls_last(), "state", "district").limit(k)


def approx_top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_districts_df(read_table(spark, data_dir, "map_transaction"))


def quarterly_district_sketches(map_transaction: DataFrame) -> DataFrame:
    """``year, quarter, districts``: a mergeable sketch of the (state, district) pairs
    of each quarter.

    Distinct counts of quarters cannot be added up, but their sketches can be merged. So
    any span of quarters is answered from one small row per quarter, and a new
    quarter needs no second look at older ones. Rows without a district, a year
    or a quarter from 1 to 4 take no part."""
    placed = map_transaction.where(F.col("district").isNotNull() & F.col("year").isNotNull() & F.col("quarter").isin(*"1234"))
    return placed.groupBy("year", "quarter").agg(F.hll_sketch_agg(F.xxhash64("state", "district"), SKETCH_LG_K).alias("districts"))


def active_districts_df(sketches: DataFrame, quarters: int = 4) -> DataFrame:
    """``year, quarter, in_quarter, in_span``: the approximate number of districts that reported
    in each quarter, and in the ``quarters`` that end with it."""
    number = F.col("year").cast("bigint") * 4 + F.col("quarter").cast("int")
    ends = sketches.select("year", "quarter", F.hll_sketch_estimate("districts").alias("in_quarter"), number.alias("end"))
    spans = sketches.select(F.explode(F.sequence(number, number + quarters - 1)).alias("end"), "districts")
    merged = spans.groupBy("end").agg(F.hll_sketch_estimate(F.hll_union_agg("districts")).alias("in_span"))
    return ends.join(merged, "end").drop("end")


def active_districts_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts that reported in each quarter and in the year up to it, from stored sketches."""
    path = f"{run_folder(spark, 'district-sketches')}/map_transaction_districts.parquet"
    sketches = quarterly_district_sketches(read_table(spark, data_dir, "map_transaction"))
    write_parquet(sketches, path)
    return active_districts_df(spark.read.schema(sketches.schema).parquet(path))
