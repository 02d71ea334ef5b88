"""CSV exports load back as they were stored, and differences are counted."""

from paylens.plans.exports import compare_exports, row_differences
from paylens.schemas import TABLE_SCHEMAS, TABLES
from paylens.sinks import declare_tables, write_csv
from paylens.sources.tables import read_csv_export

NAMES = [None, "", " ", "NA", "null", "12", "12.0", " a ", 'say "x"', "a,b", "a\nb", "a\r\nb", "a\rb", "\\", '\\"', '"', "é😀", "#x"]


def test_odd_fields_come_back(spark, scratch):
    amounts = [1.0, None, float("nan"), float("inf"), -1e-300, 0.1 + 0.2, 1e22]
    rows = [(n, 2020, n, n, n, None if i % 3 else 2**53 + i, amounts[i % 7]) for i, n in enumerate(NAMES)] * 2
    stored = spark.createDataFrame(rows, TABLE_SCHEMAS["map_transaction"])
    write_csv(stored.withColumn("count", stored["count"].cast("decimal(20,1)")), f"{scratch}/map_transaction")
    assert row_differences(stored, read_csv_export(spark, scratch, "map_transaction")).first() == (len(rows), 0, 0)


def test_differences_are_counted_with_repeats(spark):
    stored = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", None), ("c", float("nan"))], "n string, v double")
    loaded = spark.createDataFrame([("a", 1.0), ("b", None), ("c", float("nan")), ("d", 1.0), ("d", 1.0)], "n string, v double")
    assert row_differences(stored, loaded).first() == (5, 1, 2)
    assert row_differences(stored, stored.where("false")).first() == (0, 4, 0)
    assert row_differences(stored.where("false"), stored.where("false")).first() == (0, 0, 0)


def test_missing_exports_are_reported(spark, scratch, caplog):
    declare_tables(spark, f"{scratch}/stored")
    row = spark.createDataFrame([("a", 2020, "1", "x", "TOTAL", 1, 1.0)], TABLE_SCHEMAS["map_transaction"])
    row.write.mode("overwrite").parquet(f"{scratch}/stored/map_transaction.parquet")
    row.write.mode("overwrite").parquet(f"{scratch}/stored/map_insurance.parquet")
    write_csv(row, f"{scratch}/csv/map_transaction")
    report = {r.table_name: r[1:] for r in compare_exports(spark, f"{scratch}/csv", f"{scratch}/stored").collect()}
    assert report == {t: (0, 0, 0) for t in TABLES} | {"map_transaction": (1, 0, 0), "map_insurance": (0, 1, 0)}
    assert "map_insurance has no export" in caplog.text and "map_transaction" not in caplog.text
