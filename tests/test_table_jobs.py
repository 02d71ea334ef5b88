"""Upserts, exports, layout and the full load's write rules on small tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from paylens.plans.ingest import load_tables
from paylens.plans.maintenance import dedup_tables, export_csv, layout_tables, write_layout
from paylens.schemas import FEED_SCHEMA, TABLE_SCHEMAS, TABLES
from paylens.sources.tables import read_csv_export, read_table, table_path


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _write_tables(spark, folder, data):
    for t in TABLES:
        spark.createDataFrame(data.get(t, []), TABLE_SCHEMAS[t]).write.parquet(table_path(folder, t))


def _feed(spark, rows):
    ts = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(i, p, ts + dt.timedelta(hours=i), b.encode()) for i, (p, b) in enumerate(rows)], FEED_SCHEMA
    )


AGG = "aggregated/transaction/country/c/state/{s}/{y}/{q}.json"
DOC = '{{"data":{{"transactionData":[{{"name":"p2p","paymentInstruments":[{{"count":{c},"amount":{a}}}]}}]}}}}'


def test_csv_export_round_trip(spark, tmp_path):
    src = str(tmp_path / "src")
    # Made-up names with commas, quotes, line breaks, blanks and accents.
    odd = [
        ("a, b", 2020, "1", 'say "hi"', 3, 1.0e13), ("  padded  ", 2020, "2", "", None, 0.1),
        ("line\nbreak", 2021, "3", None, 9007199254740993, None), ("sōnapet", 2022, "4", "x", 1, 1 / 3),
    ]
    _write_tables(spark, src, {"agg_transaction": odd})
    out = str(tmp_path / "csv")
    rep = dict(export_csv(spark, src, out).collect())
    assert rep["agg_transaction"] == 4 and rep["agg_user"] == 0
    assert not os.path.exists(os.path.join(out, "agg_user"))
    back = read_csv_export(spark, out, "agg_transaction")
    assert _bag(back) == _bag(read_table(spark, src, "agg_transaction"))
    header = [l for f in sorted(os.listdir(os.path.join(out, "agg_transaction"))) if f.endswith(".csv")
              for l in open(os.path.join(out, "agg_transaction", f))][0]
    assert header.strip() == "state,year,quarter,transaction_type,count,amount"


def test_load_keeps_old_table_when_new_is_empty(spark, tmp_path):
    out = str(tmp_path / "out")
    good = _feed(spark, [(AGG.format(s="a", y=2020, q=1), DOC.format(c=1, a=2.0))])
    rep = {r.table_name: r for r in load_tables(spark, good, out).collect()}
    assert rep["agg_transaction"].rows_written == 1
    assert rep["agg_user"].rows_written == 0
    assert not os.path.exists(table_path(out, "agg_user"))
    # A later log whose only document is damaged writes nothing for the
    # table, so the earlier copy survives.
    bad = _feed(spark, [(AGG.format(s="a", y=2020, q=1), "{'data': 1}")])
    rep = {r.table_name: r for r in load_tables(spark, bad, out).collect()}
    assert (rep["agg_transaction"].files_read, rep["agg_transaction"].files_rejected) == (1, 1)
    assert rep["agg_transaction"].rows_written == 0
    assert read_table(spark, out, "agg_transaction").count() == 1
    q = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r.path, r.reason) for r in q] == [(AGG.format(s="a", y=2020, q=1), "bad_json")]


def test_dedup_is_idempotent(spark, tmp_path):
    src = str(tmp_path / "src")
    rows = [("a", 2020, "1", "d", 1, 2), ("a", 2020, "1", "d", 1, 2), ("a", 2020, "1", "d ", 1, 2),
            ("a", 2020, "1", None, None, None), ("a", 2020, "1", None, None, None)]
    _write_tables(spark, src, {"map_user": rows})
    once = str(tmp_path / "once")
    rep = {r.table_name: (r.rows_before, r.rows_after) for r in dedup_tables(spark, src, once).collect()}
    assert rep["map_user"] == (5, 3)
    twice = str(tmp_path / "twice")
    rep2 = {r.table_name: (r.rows_before, r.rows_after) for r in dedup_tables(spark, once, twice).collect()}
    assert rep2["map_user"] == (3, 3)


def test_layout_partitions_by_year_and_orders_by_state(spark, tmp_path):
    rows = [(s, y, "1", "p", 1, float(i)) for i, (s, y) in enumerate(
        [("b", 2020), ("a", 2020), ("a", 2021), ("c", 2020), ("a", 2020), ("b", 2021)] * 20)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["agg_transaction"])
    path = str(tmp_path / "laid")
    write_layout(df, path, partitions=3)
    assert sorted(d for d in os.listdir(path) if d.startswith("year=")) == ["year=2020", "year=2021"]
    back = spark.read.parquet(path)
    assert _bag(back.select(*df.columns)) == _bag(df)
    files = [os.path.join(path, d, f) for d in ("year=2020", "year=2021")
             for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")]
    for f in files:
        states = list(spark.read.parquet(f).select("state").toPandas()["state"])
        assert states == sorted(states)
    plan = back.where((F.col("year") == 2021) & (F.col("state") == "a"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "PushedFilters: [IsNotNull(state), EqualTo(state,a)]" in plan


def test_dedup_and_layout_in_place(spark, tmp_path):
    folder = str(tmp_path / "tables")
    rows = [("b", 2020, "1", "p", 1, 1.0), ("b", 2020, "1", "p", 1, 1.0), ("a", 2021, "2", "q", 2, 2.0)]
    _write_tables(spark, folder, {"agg_transaction": rows})
    rep = {r.table_name: (r.rows_before, r.rows_after) for r in dedup_tables(spark, folder, folder).collect()}
    assert rep["agg_transaction"] == (3, 2)
    assert read_table(spark, folder, "agg_transaction").count() == 2
    got = {(r.table_name, r.year): r.rows for r in layout_tables(spark, folder, folder).collect()}
    assert got == {("agg_transaction", 2020): 1, ("agg_transaction", 2021): 1}
    assert sorted(d for d in os.listdir(table_path(folder, "agg_transaction")) if d.startswith("year="))         == ["year=2020", "year=2021"]


def test_layout_spreads_a_hot_state_over_writers(spark, tmp_path):
    # Made-up rows: one state holds most of a year's rows.
    rows = [("hot", 2024, str(1 + i % 4), "p", i, float(i)) for i in range(3000)]
    rows += [(f"s{i}", 2024, "1", "p", i, float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["agg_transaction"])
    path = str(tmp_path / "laid")
    write_layout(df, path, partitions=8)
    files = [f for f in os.listdir(os.path.join(path, "year=2024")) if f.endswith(".parquet")]
    hot_files = [f for f in files
                 if spark.read.parquet(os.path.join(path, "year=2024", f)).where("state = 'hot'").count()]
    assert len(hot_files) >= 4
    assert spark.read.parquet(path).count() == 3300
