"""Merged quarterly sketches count districts of a span as the rows do."""

import pytest
from pyspark.sql import functions as F

from paylens.plans.approx import active_districts_df, active_districts_trailing_year, quarterly_district_sketches
from paylens.schemas import TABLE_SCHEMAS


def exact(rows, quarters=4):
    """``(year, quarter): (districts in it, districts in the span that ends with it)``."""
    seen = {}
    for r in rows:
        if r.district is not None and r.year is not None and r.quarter in ("1", "2", "3", "4"):
            seen.setdefault((r.year, r.quarter), set()).add((r.state, r.district))
    number = {k: k[0] * 4 + int(k[1]) for k in seen}
    return {k: (len(found), len(set().union(*(seen[o] for o in seen if 0 <= number[k] - number[o] < quarters)))) for k, found in seen.items()}


def test_spans_of_many_districts_are_within_two_percent(spark):
    # Each quarter has 20,000 districts, a quarter of them new; one quarter is missing.
    at = F.col("id") % 7 + F.when(F.col("id") % 7 > 3, 1).otherwise(0)
    rows = spark.range(140_000).select(
        F.lit("s").alias("state"), (F.lit(2020) + at / 4).cast("int").alias("year"), (at % 4 + 1).cast("string").alias("quarter"),
        (F.floor(F.col("id") / 7) + at * 5000).cast("string").alias("district"),
    )
    expected = exact(rows.collect())
    got = {(r.year, r.quarter): (r.in_quarter, r.in_span) for r in active_districts_df(quarterly_district_sketches(rows)).collect()}
    assert got.keys() == expected.keys() and len(got) == 7
    for period, counts in expected.items():
        assert got[period] == pytest.approx(counts, rel=0.02)


def test_odd_rows_and_stored_tables(spark, data_root):
    rows = [("a", 2020, "1", "x"), (None, 2020, "1", "x"), ("a", 2020, "1", None), ("a", None, "1", "y"), ("a", 2020, "5", "y"), ("a", 2021, "1", "z"), ("a", 2020, "2", "x")]
    table = spark.createDataFrame([(*r, "TOTAL", 1, 1.0) for r in rows], TABLE_SCHEMAS["map_transaction"])
    got = active_districts_df(quarterly_district_sketches(table)).collect()
    assert sorted(map(tuple, got)) == [(2020, "1", 2, 2), (2020, "2", 1, 2), (2021, "1", 1, 2)]
    assert active_districts_df(quarterly_district_sketches(table.where("false"))).count() == 0
    for folder in ("odd", "sf0.001"):
        expected = exact(spark.read.parquet(f"{data_root}/{folder}/map_transaction.parquet").collect())
        got = active_districts_trailing_year(spark, f"{data_root}/{folder}").collect()
        assert {(r.year, r.quarter): pytest.approx((r.in_quarter, r.in_span), rel=0.02) for r in got} == expected
