"""Small hand-worked inputs, made up for the test, at the edges of the jobs' rules."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from paylens.functions.numeric import pct, pct_change
from paylens.functions.text import canonical_district
from paylens.plans.approx import approx_distinct_districts_by_year_df
from paylens.plans.quality import conflicting_district_rows
from paylens.schemas import TABLE_SCHEMAS
from paylens.sinks import replace_table
from paylens.streaming.jobs import resume_feed_ingest

FEED = "file_id long, path string, received_at timestamp, body binary"


def delivery(file_id, path, body, day=1):
    return file_id, path, dt.datetime(2024, 5, day), bytearray(body.encode())


def transactions(state, year, amount):
    path = f"aggregated/transaction/country/mainland/state/{state}/{year}/1.json"
    body = '{"data":{"transactionData":[{"name":"Bills","paymentInstruments":[{"count":1,"amount":%s}]}]}}'
    return path, body % amount


def test_percent_multiplies_before_it_divides(spark):
    row = spark.range(1).select(
        F.round(pct(F.lit(9), F.lit(2000)), 1).alias("share"),
        F.round(pct_change(F.lit(2009), F.lit(2000)), 1).alias("change"),
        pct(F.lit(1), F.lit(0)).alias("none"),
    ).first()
    assert (row.share, row.change, row.none) == (0.5, 0.5, None)


def test_district_names_lower_case_by_character(spark):
    df = spark.createDataFrame([("İzmir District",), ("ΟΔΟΣ",)], "n string")
    assert [r[0] for r in df.select(canonical_district("n")).collect()] == ["izmir", "οδοσ"]


def test_year_without_named_districts_counts_zero(spark):
    rows = [("a", 2020, "1", None, "TOTAL", 1, 1.0), ("a", 2021, "1", "x", "TOTAL", 1, 1.0)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["map_transaction"])
    assert dict(approx_distinct_districts_by_year_df(df).collect()) == {2020: 0.0, 2021: 1.0}


def test_failed_write_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/t.parquet"
    replace_table(spark, spark.range(3), path)
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        replace_table(spark, broken, path)
    assert spark.read.parquet(path).count() == 3
    assert replace_table(spark, spark.read.parquet(path).where("id > 0"), path).count() == 2


def test_resumed_load_takes_old_parts_and_refuses_rewritten_ones(spark, scratch):
    log, state = f"{scratch}/feed_files.parquet", f"{scratch}/state"

    def deliver(name, rows, age_days):
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.startswith("part-"))
        os.makedirs(log, exist_ok=True)
        shutil.copy(f"{scratch}/{name}/{part}", f"{log}/{name}.parquet")
        when = dt.datetime.now().timestamp() - 86400 * age_days
        os.utime(f"{log}/{name}.parquet", (when, when))

    def loaded():
        return dict(resume_feed_ingest(spark, scratch, state).collect())["agg_transaction"]

    deliver("new", [delivery(1, *transactions("a", 2020, 1.0))], 0)
    assert loaded() == 1
    deliver("old", [delivery(2, *transactions("b", 2020, 1.0))], 60)
    assert loaded() == 2
    deliver("more", [delivery(i, *transactions(f"s{i}", 2020, 1.0)) for i in range(3, 60)], 0)
    shutil.copy(f"{log}/more.parquet", f"{log}/new.parquet")
    with pytest.raises(ValueError, match="rewritten"):
        loaded()


def test_conflicting_figures_of_a_district(spark, scratch):
    rows = [("a", 2020, "1", "x", "TOTAL", 1, 1.0), ("a", 2020, "1", "x", "TOTAL", 2, 1.0), ("a", 2020, "1", "y", "TOTAL", 1, 1.0), ("a", 2020, "1", "y", "TOTAL", 1, 1.0)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["map_transaction"]).write.parquet(f"{scratch}/map_transaction.parquet")
    assert [r.district for r in conflicting_district_rows(spark, scratch).collect()] == ["x"]
