"""Hand-worked cases: ties, calendar gaps, zero and NULL divisors, tier
boundaries, NULL groups and join fan-out, on small tables built here.  All
states, districts and figures are made up for the tests."""

import pytest
from paylens.plans import trends as R


def _agg_tx(spark, rows):
    return spark.createDataFrame(
        [(s, y, q, t, None, float(a) if a is not None else None) for s, y, q, t, a in rows],
        "state string, year int, quarter string, transaction_type string, count bigint, amount double",
    )


@pytest.fixture()
def tx(spark):
    return _agg_tx(spark, [
        ("alpha", 2020, "1", "p2p", 60), ("alpha", 2020, "1", "bills", 40),
        ("alpha", 2024, "1", "p2p", 600), ("beta", 2020, "1", "p2p", 100),
        ("beta", 2024, "1", "p2p", 300), ("gamma", 2020, "2", "p2p", 50),
        ("gamma", 2024, "2", "p2p", 100), ("delta", 2020, "2", "p2p", 50),
        ("eps", 2020, "2", "p2p", 0), ("eps", 2024, "2", "p2p", 200),
    ])


def rows(df):
    return [tuple(r) for r in df.collect()]


def _map(spark, rows_):
    return spark.createDataFrame(
        [(s, y, q, d, "TOTAL", None, float(a)) for s, y, q, d, a in rows_],
        "state string, year int, quarter string, district string, metric_type string, "
        "count bigint, amount double",
    )


@pytest.fixture()
def maps(spark):
    mt = _map(spark, [
        ("alpha", 2019, "4", "d1", 400), ("alpha", 2020, "1", "d1", 100),
        ("alpha", 2020, "1", "d2", 200), ("alpha", 2020, "1", "d3", 300),
        ("beta", 2020, "1", "d1", 500), ("gamma", 2020, "1", "d1", 100),
    ])
    mi = _map(spark, [
        ("alpha", 2020, "1", "d1", 2), ("alpha", 2020, "1", "d2", 4), ("beta", 2020, "1", "d1", 4),
    ])
    return mt, mi


def test_rank_change_needs_previous_calendar_year(spark):
    tx = _agg_tx(spark, [
        ("a", 2020, "1", "p", 10), ("b", 2020, "1", "p", 20),
        ("a", 2021, "1", "p", 30), ("b", 2021, "1", "p", 5), ("c", 2023, "1", "p", 1),
        ("c", 2021, "1", "p", None),
    ])
    got = {(r[0], r[1]): (r[3], r[4]) for r in rows(R.state_rank_change_df(tx))}
    assert got[(2021, "a")] == (1, 1)
    assert got[(2021, "b")] == (2, -1)
    assert got[(2021, "c")] == (3, None)
    assert got[(2023, "c")] == (1, None)


def test_rolling_and_cumulative_ignore_nulls(spark):
    tx = _agg_tx(spark, [
        ("a", 2020, "1", "p", None), ("a", 2020, "2", "p", 10), ("a", 2020, "3", "p", 20),
        ("a", 2020, "4", "p", 30), ("a", 2021, "1", "p", 40),
    ])
    roll = rows(R.rolling_4q_amount_df(tx).orderBy("year", "quarter"))
    assert [(r[4], r[5]) for r in roll] == [(None, 1), (10.0, 2), (30.0, 3), (60.0, 4), (100.0, 4)]
    cum = rows(R.cumulative_amount_by_state_df(tx).orderBy("year", "quarter"))
    assert [r[4] for r in cum] == [None, 10.0, 30.0, 60.0, 100.0]
