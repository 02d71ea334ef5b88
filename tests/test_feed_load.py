"""The feed load against a brute-force reading of the same delivery log."""

import math
import os

import pandas as pd
import pytest

from paylens.plans import ingest
from paylens.schemas import TABLES
from paylens.sources.feed import current_files, read_feed

from tests import brute


def _feed_rows(folder):
    pdf = pd.read_parquet(os.path.join(folder, "feed_files.parquet"))
    return [
        (int(r.file_id), r.path, r.received_at, bytes(r.body))
        for r in pdf.itertuples(index=False)
    ]


def _key(row):
    return tuple((v is None, "nan" if isinstance(v, float) and math.isnan(v) else v) for v in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_current_files_and_reasons(spark, folder):
    rows = _feed_rows(folder)
    exp = brute.current(rows)
    got = current_files(read_feed(spark, folder)).select(
        "path", "file_id", "deliveries", "reason", "year", "state", "quarter"
    ).collect()
    assert {r.path for r in got} == set(exp)
    for r in got:
        fid, rec, body, n = exp[r.path]
        assert r.file_id == fid, r.path
        assert r.deliveries == n, r.path
        assert r.reason == brute.reason(body), r.path
        _, state, year, quarter = brute.parse_path(r.path)
        assert (r.state, r.year, r.quarter) == (state, year, quarter)


@pytest.mark.parametrize("table", TABLES)
def test_flatten_matches_brute_force(spark, folder, table):
    rows = _feed_rows(folder)
    _, expected = brute.load_table(rows, table)
    current = current_files(read_feed(spark, folder), [table])
    got = [tuple(r) for r in ingest.flatten_table(current, table).collect()]
    assert len(got) == len(set(got))
    assert sorted(got, key=_key) == sorted(expected, key=_key)


def test_load_audit_counts(spark, folder):
    rows = _feed_rows(folder)
    audit = {r.table_name: r for r in ingest.load_audit(spark, folder).collect()}
    assert set(audit) == set(TABLES)
    for table in TABLES:
        extracted, distinct = brute.load_table(rows, table)
        assert audit[table].rows_extracted == len(extracted), table
        assert audit[table].rows_written == len(distinct), table
        assert audit[table].duplicates_dropped == len(extracted) - len(distinct)


def test_full_load_report_and_tables(spark, folder, tmp_path):
    from paylens.plans.ingest import load_tables
    from paylens.sources.tables import read_table

    rows = _feed_rows(folder)
    cur = brute.current(rows)
    out = str(tmp_path / "load")
    report = {r.table_name: r for r in load_tables(spark, read_feed(spark, folder), out).collect()}
    for table in TABLES:
        ds = brute.TABLE_DATASET[table]
        files = [body for p, (_, _, body, _) in cur.items() if brute.parse_path(p)[0] == ds]
        extracted, distinct = brute.load_table(rows, table)
        r = report[table]
        assert r.files_read == len(files)
        assert r.files_rejected == sum(brute.reason(b) is not None for b in files)
        assert (r.rows_extracted, r.rows_written) == (len(extracted), len(distinct))
        got = [tuple(x) for x in read_table(spark, out, table).collect()]
        assert sorted(got, key=_key) == sorted(distinct, key=_key)
