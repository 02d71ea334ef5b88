"""Sketch-based and model reports against exact or brute-force answers."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from paylens.plans import approx


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def map_tx(folder):
    return pd.read_parquet(os.path.join(folder, "map_transaction.parquet"))


def test_quantiles_within_rank_bound(spark, folder, map_tx):
    got = {r.year: r for r in approx.approx_district_amount_quantiles(spark, folder).collect()}
    for year, g in map_tx.dropna(subset=["amount"]).groupby("year"):
        v = np.sort(g["amount"].to_numpy())
        n = len(v)
        r = got[year]
        assert r.rows == n
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            assert x in set(v)
            assert np.sum(v <= x) / n >= q - 0.01
            assert np.sum(v < x) / n <= q + 0.01


def test_distinct_districts_within_two_percent(spark, folder, map_tx):
    got = {r.year: r.districts for r in approx.approx_distinct_districts_by_year(spark, folder).collect()}
    d = map_tx.dropna(subset=["district"]).drop_duplicates(["year", "state", "district"])
    exact = d.groupby("year").size().to_dict()
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.02 * n


def test_top_districts_meet_bound(spark, folder, map_tx):
    totals = (map_tx.dropna(subset=["district"]).groupby(["state", "district"])["amount"]
              .sum(min_count=0))
    t10 = totals.sort_values(ascending=False).iloc[min(10, len(totals)) - 1]
    rows = approx.approx_top_districts(spark, folder).collect()
    assert len(rows) == min(10, len(totals))
    assert len({(r.state, r.district) for r in rows}) == len(rows)
    for r in rows:
        exact = totals[(r.state, r.district)]
        assert exact >= 0.99 * t10
        assert abs(r.amount - exact) <= 0.01 * abs(exact)
