"""Hand-worked rows for the data quality reports.  All figures are made up for the tests."""

import pytest

from paylens.plans import quality
from paylens.schemas import TABLE_SCHEMAS, TABLES

ROWS = {
    "agg_transaction": [
        ("alpha", 2020, "1", "p2p", 1, 60.0), ("alpha", 2020, "1", "bills", 1, 40.0),
        ("alpha", 2020, "4", "p2p", None, 0.0), ("beta", 2020, "1", "p2p", 1, None),
        ("beta", 2020, "1", "p2p", 1, None), ("beta", 2020, "1", "p2p", 1, None),
    ],
    "agg_user": [
        ("alpha", 2020, "1", "b1", 5, 0.5), ("alpha", 2020, "1", "b2", 5, 0.505),
        ("alpha", 2020, "2", "b1", 5, 0.75), ("beta", 2020, "1", "b1", 5, 1.0),
        ("beta", 2020, "1", "b2", 5, None), ("beta", 2021, "1", "b2", 5, None),
    ],
    "map_transaction": [
        ("alpha", 2020, "1", "North district", "TOTAL", 1, 70.0),
        ("alpha", 2020, "1", " north", "TOTAL", 1, 40.0),
        ("alpha", 2020, "1", " north", "TOTAL", 2, 40.0),
        ("alpha", 2020, "1", " north", "TOTAL", 2, 40.0),
        ("alpha", 2020, "4", "south", "TOTAL", 2, 5.0),
        ("gamma", 2020, "1", "south", "TOTAL", 2, 5.0),
    ],
    "top_transaction": [
        ("alpha", 2020, "1", "district", "NORTH", "TOTAL", 1, 1.0), ("alpha", 2020, "1", "district", "west", "TOTAL", 1, 1.0),
        ("alpha", 2020, "1", "pincode", "110001", "TOTAL", 1, 1.0), ("alpha", 2021, "1", "district", "north", "TOTAL", 1, 1.0),
    ],
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stored"))
    for table in TABLES:
        spark.createDataFrame(ROWS.get(table, []), TABLE_SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")
    return folder


EXPECTED = {
    "duplicate_rows_report": {
        ("agg_transaction", "beta", 2020, "1", 3, 1, 2), ("map_transaction", "alpha", 2020, "1", 4, 3, 1),
    },
    "coverage_gaps": {
        ("agg_transaction", "alpha", 2020, 1, 2020, 4, 2), ("agg_user", "beta", 2020, 1, 2021, 1, 3),
        ("map_transaction", "alpha", 2020, 1, 2020, 4, 2), ("top_transaction", "alpha", 2020, 1, 2021, 1, 3),
    },
    "district_name_variants": {("alpha", "north", 4, 6)},
    "top_map_district_coverage": {("alpha", 2020, "1", 2, 1), ("alpha", 2021, "1", 1, 1)},
    "conflicting_district_rows": {("alpha", 2020, "1", " north", "TOTAL", 2, 3, 40.0, 40.0)},
    "brand_percentage_check": {
        ("alpha", 2020, "2", 1, 0.75, 0), ("beta", 2020, "1", 2, 1.0, 1), ("beta", 2021, "1", 1, None, 1),
    },
    "agg_map_reconciliation": {
        ("alpha", 2020, "1", 100.0, 190.0, 90.0), ("alpha", 2020, "4", 0.0, 5.0, None),
        ("beta", 2020, "1", None, None, None), ("gamma", 2020, "1", None, 5.0, None),
    },
}


@pytest.mark.parametrize("report", EXPECTED)
def test_report(spark, stored, report):
    got = [tuple(r) for r in getattr(quality, report)(spark, stored).collect()]
    assert len(got) == len(set(got))
    assert set(got) == EXPECTED[report]


def test_null_measure_report(spark, stored):
    got = {(r.table_name, r.column_name): (r["rows"], r.nulls) for r in quality.null_measure_report(spark, stored).collect()}
    assert len(got) == sum(len(TABLE_SCHEMAS[t].fields) for t in TABLES)
    assert {k: v for k, v in got.items() if v[1]} == {
        ("agg_transaction", "count"): (6, 1), ("agg_transaction", "amount"): (6, 3), ("agg_user", "percentage"): (6, 2),
    }
    assert got["top_user", "state"] == (0, 0)
