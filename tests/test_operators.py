"""Operators and column helpers on small frames built here; the rows are
made up for the tests."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paylens.functions.numeric import as_count, pct_change, ratio
from paylens.functions.text import canonical_district
from paylens.operators.joins import full_outer_on
from paylens.operators.ranking import rank_desc


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rank_desc_equals_window_rank(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        # One group holds a third of the rows; amounts repeat and can be NULL.
        g = 2020 if i % 3 == 0 else rnd.choice([2021, 2022, 2023, 2024])
        amount = None if rnd.random() < 0.1 else float(rnd.randint(0, 40))
        rows.append((g, f"s{i}", amount))
    df = spark.createDataFrame(rows, "year int, state string, amount double").repartition(5)
    expected = df.withColumn(
        "r", F.rank().over(Window.partitionBy("year").orderBy(F.col("amount").desc_nulls_last()))
    )
    got = rank_desc(df, ["year"], "amount", "r")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_full_outer_on_null_safe_keys(spark):
    a = spark.createDataFrame([("s", None, 1.0), ("s", "d", 2.0)], "state string, district string, x double")
    b = spark.createDataFrame([("s", None, 5.0), ("t", "e", 6.0)], "state string, district string, y double")
    got = sorted(full_outer_on(a, b, ["state", "district"], null_safe=["district"]).collect(), key=str)
    assert [tuple(r) for r in got] == sorted(
        [("s", None, 1.0, 5.0), ("s", "d", 2.0, None), ("t", "e", None, 6.0)], key=str
    )


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [(12.0, 10.0, 0.0, "  Central District "), (12.5, 5.0, 10.0, "central"),
         (float("nan"), None, 5.0, "Sonapet district district"), (1e19, 1.0, None, None)],
        "c double, cur double, prev double, name string",
    )
    got = df.select(
        as_count("c"), pct_change("cur", "prev"), ratio("cur", "prev"), canonical_district("name")
    ).collect()
    assert [tuple(r) for r in got] == [
        (12, None, None, "central"),
        (None, -50.0, 0.5, "central"),
        (None, None, None, "sonapet district"),
        (None, None, None, None),
    ]
