"""Streaming and resumable maintenance end equal to one full load."""

import os
import shutil

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paylens.plans.ingest import flatten_table
from paylens.schemas import TABLES
from paylens.sources.feed import current_files, read_feed
from paylens.streaming import maintained_table, maintained_totals, resume_feed_ingest, run_feed_stream, stream_map_transaction


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def split_log(folder, tmp_path_factory):
    """The odd delivery log cut into five files, each with deliveries of all
    times, so restated files arrive before and after the ones they replace; the last
    file repeats some lines."""
    pdf = pd.read_parquet(os.path.join(folder, "feed_files.parquet")).sort_values(
        ["received_at", "file_id"]
    )
    out = tmp_path_factory.mktemp("log")
    chunks = [pdf.iloc[i::5] for i in range(5)]
    chunks[4] = pd.concat([chunks[4], pdf.head(20)])
    for i, c in enumerate(chunks):
        c.to_parquet(out / f"feed_files-{i:03d}.parquet", index=False)
    return str(out)


def commits(state, stream):
    return sorted(f for f in os.listdir(f"{state}/checkpoints/{stream}/commits") if not f.startswith("."))


def test_stream_in_batches_equals_full_load(spark, folder, split_log, scratch):
    tables = ["map_transaction", "agg_transaction", "map_user", "top_transaction"]
    run_feed_stream(spark, split_log, scratch, tables, max_files_per_batch=1)
    assert len(commits(scratch, "documents")) == 5
    full = current_files(read_feed(spark, folder))
    for t in tables:
        assert _bag(maintained_table(spark, scratch, t)) == _bag(flatten_table(full, t)), t

    rows = flatten_table(full, "agg_transaction").toPandas()
    sums = rows.groupby(["year", "quarter"], dropna=False)[["amount", "count"]].sum(min_count=1)
    valid = full.where(F.col("valid") & (F.col("dataset") == "aggregated/transaction")).select("year", "quarter").toPandas()
    files = valid.groupby(["year", "quarter"], dropna=False).size()
    got = maintained_totals(spark, scratch).toPandas().set_index(["year", "quarter"])
    assert sorted(got.index) == sorted(sums.index)
    for period, r in got.iterrows():
        assert r["files"] == files[period]
        assert r["count"] == sums.loc[period, "count"]
        assert r["amount"] == pytest.approx(sums.loc[period, "amount"], nan_ok=True)


def test_restart_reads_nothing_new(spark, split_log, scratch):
    run_feed_stream(spark, split_log, scratch, ["agg_user"], max_files_per_batch=2)
    before, rows = commits(scratch, "documents"), _bag(maintained_table(spark, scratch, "agg_user"))
    run_feed_stream(spark, split_log, scratch, ["agg_user"], max_files_per_batch=2)
    assert (commits(scratch, "documents"), _bag(maintained_table(spark, scratch, "agg_user"))) == (before, rows)


def test_stopped_run_shows_whole_batches_and_resumes(spark, folder, split_log, tmp_path):
    log, state = tmp_path / "log", str(tmp_path / "state")
    log.mkdir()
    parts = sorted(os.listdir(split_log))
    for at, name in enumerate(parts):
        shutil.copy(f"{split_log}/{name}", log / name)
        os.utime(log / name, (1_700_000_000 + at, 1_700_000_000 + at))
    run_feed_stream(spark, str(log), state, ["map_insurance"])
    loaded = _bag(maintained_table(spark, state, "map_insurance"))
    assert loaded == _bag(flatten_table(current_files(read_feed(spark, folder)), "map_insurance"))

    # A log file that is cut short stops the run; made up for the test.
    shutil.copy(log / parts[0], log / "feed_files-005.parquet")
    whole = (log / parts[0]).read_bytes()
    (log / "feed_files-006.parquet").write_bytes(whole[: len(whole) // 2])
    with pytest.raises(StreamingQueryException):
        run_feed_stream(spark, str(log), state, ["map_insurance"])
    assert _bag(maintained_table(spark, state, "map_insurance")) == loaded
    (log / "feed_files-006.parquet").write_bytes(whole)
    run_feed_stream(spark, str(log), state, ["map_insurance"])
    assert _bag(maintained_table(spark, state, "map_insurance")) == loaded


def test_late_and_damaged_deliveries_replace_rows(spark, scratch):
    path = "aggregated/transaction/country/mainland/state/{}/2020/1.json"
    body = '{{"data":{{"transactionData":[{{"name":"Bills","paymentInstruments":[{{"count":{},"amount":1.0}}]}}]}}}}'

    def deliver(file_id, state, text, day):
        row = pd.DataFrame({"file_id": [file_id], "path": [path.format(state)], "received_at": [pd.Timestamp(2024, 5, day)], "body": [text.encode()]})
        row.astype({"received_at": "datetime64[us]"}).to_parquet(f"{scratch}/feed_files-{file_id}.parquet", index=False)
        run_feed_stream(spark, scratch, f"{scratch}/state", ["agg_transaction"])
        return {r.state: r["count"] for r in maintained_table(spark, f"{scratch}/state", "agg_transaction").collect()}

    assert deliver(1, "a", body.format(1), 10) == {"a": 1}
    assert deliver(2, "b", body.format(2), 10) == {"a": 1, "b": 2}
    assert deliver(3, "a", body.format(3), 9) == {"a": 1, "b": 2}  # arrives late, superseded before
    assert deliver(4, "a", body.format(4), 10) == {"a": 4, "b": 2}  # same time, larger file id
    assert deliver(5, "b", "{", 11) == {"a": 4}
    assert deliver(6, "a", "{}", 11) == {}
    assert maintained_totals(spark, f"{scratch}/state").count() == 0


def test_resume_job_counts_all_tables(spark, folder, scratch):
    first = dict(resume_feed_ingest(spark, folder, scratch).collect())
    again = dict(resume_feed_ingest(spark, folder, scratch).collect())
    assert first == again
    full = current_files(read_feed(spark, folder))
    for t in TABLES:
        assert first[t] == flatten_table(full, t).count(), t


def test_stream_reads_log_folder_of_parts(spark, folder, tmp_path):
    log_dir = tmp_path / "tables"
    read_feed(spark, folder).repartition(3).write.parquet(str(log_dir / "feed_files.parquet"))
    got = stream_map_transaction(spark, str(log_dir))
    assert _bag(got) == _bag(flatten_table(current_files(read_feed(spark, folder)), "map_transaction"))
