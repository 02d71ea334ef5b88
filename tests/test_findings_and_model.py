"""The combined findings, the star model and restated amounts on small tables."""

import json
from datetime import datetime
from paylens.plans.insights import as_measures
from paylens.plans.star import write_star_schema
from paylens.schemas import TABLE_SCHEMAS
from paylens.sinks import declare_tables
from paylens.sources.tables import read_table

PATH = "map/transaction/hover/country/x/state/s/2024/1.json"


def _body(*amounts) -> bytes:
    metrics = [{"type": "TOTAL", "count": 1, "amount": a} for a in amounts]
    return json.dumps({"data": {"hoverDataList": [{"name": "n", "metric": metrics}]}}).encode()


def test_measures_of_a_finding(spark):
    found = spark.createDataFrame([(2024, 2.0, None)], "year int, amount double, yoy_pct double")
    assert [tuple(r) for r in as_measures(found, "growth", "year").collect()] == [
        ("growth", "2024", "amount", 2.0), ("growth", "2024", "yoy_pct", None)
    ]
    assert as_measures(found.where("false"), "growth", "year").count() == 0


def test_star_model_keeps_rows_and_shares_keys(spark, scratch):
    stored, out = f"{scratch}/stored", f"{scratch}/star"
    users = [("a", 2024, "1", "North District", 1, 1), ("a", 2024, "1", "North District", 1, 1),
             ("b", 2024, "2", "north", 2, 2)]
    top = [("a", 2024, "1", "district", " north", 5), ("a", 2023, "1", "pincode", "1000001", 5),
           ("a", 2024, "1", "district", None, 5)]
    for name, rows in (("map_user", users), ("top_user", top)):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{stored}/{name}.parquet")
    declare_tables(spark, stored)
    sizes = {r.table_name: (r.rows, r.districts) for r in write_star_schema(spark, stored, out).collect()}
    assert len(sizes) == 12
    assert {k: v for k, v in sizes.items() if v != (0, 0)} == {
        "dim_period": (3, 0), "dim_state": (2, 0), "dim_district": (2, 2),
        "fact_map_user": (3, 2), "fact_top_user": (3, 1),
    }
    fact, district = read_table(spark, out, "fact_top_user"), read_table(spark, out, "dim_district")
    assert [tuple(r) for r in fact.join(district, "district_key").select("state", "name", "entity").collect()] == [
        ("a", "north", " north")
    ]
