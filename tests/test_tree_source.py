"""Loading a folder tree of JSON files, as published data is laid out.

All documents are made up for the test, including the damaged ones."""

import os

import pytest

from paylens.plans.ingest import load_tree
from paylens.sources.feed import current_files
from paylens.sources.tables import read_table, register_tables
from paylens.sources import tree as tree_source
from paylens.sources.tree import read_json_tree

AGG = '{"data":{"transactionData":[{"name":"p2p","paymentInstruments":[{"count":%d,"amount":%s}]}]}}'


def _put(root, rel, text, mode="w"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as f:
        f.write(text)


@pytest.fixture()
def tree(tmp_path):
    root = str(tmp_path / "published")
    base = "aggregated/transaction/country/mainland/state"
    _put(root, f"{base}/a b/2020/1.json", AGG % (1, "10.0"))
    _put(root, f"{base}/a+b/2020/2.json", AGG % (2, "20.0"))
    _put(root, f"{base}/dukoni-&-tal/2021/notes.json", AGG % (3, "NaN"))
    _put(root, f"{base}/x/2020/3.json", '{"data": {"transactionData": [')
    _put(root, f"{base}/x/2020/4.json.bak", AGG % (9, "9.0"))
    _put(root, f"{base}/x/2020/deeper/1.json", AGG % (9, "9.0"))
    _put(root, f"{base}/x/1.json", AGG % (9, "9.0"))
    _put(root, "map/user/hover/country/mainland/state/x/2020/1.json",
         '{"data":{"hoverData":{"d1":{"registeredUsers":5,"appOpens":7}}}}')
    return root


def test_tree_reads_as_log(spark, tree):
    paths = sorted(r.path for r in read_json_tree(spark, tree).collect())
    assert "aggregated/transaction/country/mainland/state/a b/2020/1.json" in paths
    assert not any(p.endswith(".bak") for p in paths)


def test_load_tree(spark, tree, tmp_path):
    out = str(tmp_path / "tables")
    rep = {r.table_name: r for r in load_tree(spark, tree, out).collect()}
    assert (rep["agg_transaction"].files_read, rep["agg_transaction"].files_rejected) == (4, 1)
    got = sorted(tuple(r) for r in read_table(spark, out, "agg_transaction").collect())
    assert got == [
        ("a b", 2020, "1", "p2p", 1, 10.0),
        ("a+b", 2020, "2", "p2p", 2, 20.0),
        ("dukoni-&-tal", 2021, "notes", "p2p", 3, None),
    ]
    assert [tuple(r) for r in read_table(spark, out, "map_user").collect()] == [
        ("x", 2020, "1", "d1", 5, 7)
    ]
    assert rep["agg_user"].rows_written == 0
    assert register_tables(spark, out) == ["agg_transaction", "map_user"]
    assert spark.sql("SELECT SUM(count) FROM agg_transaction").first()[0] == 6


def test_zero_byte_files_are_rejected(spark, tree, tmp_path):
    path = "aggregated/transaction/country/mainland/state/a b+%41/2020/1.json"
    _put(tree, path, "")
    read = read_json_tree(spark, tree)
    assert [r.path for r in read.where("octet_length(body) = 0").collect()] == [path]
    assert read.count() == read.select("path").distinct().count() == 8
    rejected = current_files(read).where("not valid").select("path", "reason").collect()
    assert (path, "empty") in [tuple(r) for r in rejected]
    rep = {r.table_name: r for r in load_tree(spark, tree, str(tmp_path / "tables")).collect()}
    assert (rep["agg_transaction"].files_read, rep["agg_transaction"].files_rejected) == (5, 2)


def test_missing_tree_is_empty(spark, tmp_path):
    assert read_json_tree(spark, str(tmp_path / "absent")).count() == 0


def test_declare_tables_is_idempotent(spark, tmp_path):
    from paylens.sinks import declare_tables
    from paylens.schemas import TABLES

    folder = str(tmp_path / "tables")
    assert declare_tables(spark, folder) == TABLES
    assert declare_tables(spark, folder) == []
    assert read_table(spark, folder, "top_user").count() == 0


def test_registered_dataset_loads_from_tree(spark, tree, tmp_path):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from paylens import schemas
    from paylens.functions import as_count
    from paylens.operators import flatten

    saved = [(d, dict(d)) for d in (schemas.TABLE_SCHEMAS, schemas.DATASET_OF_TABLE,
                                    schemas.TABLE_OF_DATASET, schemas.SHAPE_OF_TABLE,
                                    schemas.DOC_SCHEMAS, flatten.ROW_BUILDERS)]
    saved_tables = list(schemas.TABLES)
    try:
        # A made-up dataset of device models per state-quarter.
        flatten.register_shape(
            "models", "data struct<models: array<struct<model: string, users: double>>>",
            lambda data: F.transform(F.array_compact(data["models"]), lambda m: F.struct(
                m["model"].alias("model"), as_count(m["users"]).alias("users"))),
        )
        schemas.register_dataset(
            "agg_model", "aggregated/model",
            T.StructType(schemas.KEY_FIELDS + [T.StructField("model", T.StringType()),
                                               T.StructField("users", T.LongType())]),
            "models",
        )
        _put(tree, "aggregated/model/country/mainland/state/x/2020/1.json",
             '{"data":{"models":[{"model":"m1","users":4},null,{"model":"m2","users":"5"}]}}')
        out = str(tmp_path / "tables")
        rep = {r.table_name: r for r in load_tree(spark, tree, out).collect()}
        assert rep["agg_model"].rows_written == 2
        got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/agg_model.parquet").collect())
        assert got == [("x", 2020, "1", "m1", 4), ("x", 2020, "1", "m2", None)]
    finally:
        for d, copy in saved:
            d.clear()
            d.update(copy)
        schemas.TABLES[:] = saved_tables


def test_names_that_file_sources_skip(spark, tmp_path, caplog):
    root = str(tmp_path / "published")
    base = "aggregated/transaction/country/mainland/state"
    names = ["_x/2020/1", ".x/2020/1", "y/2020/_1", "y/2020/.1", "50%/2020/1", "50%25/2020/1", "a+b/_2020/1", "z é/2020/1"]
    for n, name in enumerate(names):
        _put(root, f"{base}/{name}.json", AGG % (n, "1.0"))
    for name in ["empty/2020/1", "empty/2020/_2"]:
        _put(root, f"{base}/{name}.json", "")
    report = {r.table_name: r for r in load_tree(spark, root, str(tmp_path / "out")).collect()}
    own = report["agg_transaction"]
    assert (own.files_read, own.files_rejected, own.rows_written) == (10, 2, 8)
    got = {(r.state, r.quarter, r["count"]) for r in read_table(spark, str(tmp_path / "out"), "agg_transaction").collect()}
    assert got == {(name.split("/")[0], name.split("/")[2], n) for n, name in enumerate(names)}
    rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert {(r.path, r.reason) for r in rejected} == {(f"{base}/empty/2020/{q}.json", "empty") for q in ("1", "_2")}
    assert "map/user/hover" in caplog.text and "aggregated/transaction in" not in caplog.text


def test_tasks_do_not_follow_the_number_of_files(spark, tmp_path):
    root = str(tmp_path / "published")
    for n in range(1200):
        _put(root, f"top/user/country/mainland/state/s{n // 28}/{2000 + n % 28 // 4}/{n % 4 + 1}.json", "{}")
    context = spark.sparkContext
    context.setJobGroup("read-tree", "tasks of reading a tree")
    try:
        read = read_json_tree(spark, root)
        assert read.select("path", "body").distinct().count() == 1200
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("read-tree") for s in status.getJobInfo(job).stageIds]
    assert stages and max(info.numTasks for s in stages if (info := status.getStageInfo(s))) <= 8
    assert not [url for url in read.inputFiles() if url.endswith(".json")]


def test_both_readers_give_the_same_files(spark, tmp_path):
    root = str(tmp_path / "published")
    base = "map/user/hover/country/mainland/state"
    names = ["notes", f"{base}/x", f"{base}/a b+%41/2020/1", f"{base}/_x/2020/1", f"{base}/y/2020/.1", f"{base}/é/2020/deeper/1"]
    for name in names:
        _put(root, f"{name}.json", name)
    _put(root, f"{base}/x/2020/1.json", "")
    mounted, source = tree_source._mounted_files(spark, root), tree_source._source_files(spark, root, [f"{root}/map/user/hover"])
    rows = sorted((r.path, bytes(r.body)) for r in mounted.collect())
    assert rows == sorted((r.path, bytes(r.body)) for r in source.collect())
    assert rows == sorted([(f"{name}.json", name.encode()) for name in names] + [(f"{base}/x/2020/1.json", b"")])
    times = {r.path: r.received_at.timestamp() for r in mounted.collect()}
    assert abs(times["notes.json"] - os.path.getmtime(f"{root}/notes.json")) < 0.001


def test_names_that_are_not_utf8_are_read(spark, tmp_path):
    folder = os.fsencode(tmp_path) + b"/published/map/user/hover/country/mainland/state/x\xff/2020"
    os.makedirs(folder)
    with open(folder + b"/1.json", "wb") as file:
        file.write(b"{}")
    paths = [r.path for r in read_json_tree(spark, str(tmp_path / "published")).collect()]
    assert paths == ["map/user/hover/country/mainland/state/x\\xff/2020/1.json"]


def test_tree_without_files_is_empty(spark, tmp_path):
    (tmp_path / "published" / "map").mkdir(parents=True)
    assert read_json_tree(spark, str(tmp_path / "published")).count() == 0
