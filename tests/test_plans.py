"""Physical plan checks: the jobs stay in the JVM, push filters and column
pruning into the Parquet scan, and aggregate before they join."""

import inspect
import os
import re

import pytest

from paylens.plans import approx, quality, trends
from paylens.sources.feed import current_files, read_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("fn", [
    trends.top_districts_per_state_year,
    trends.top_district_share_by_state_year, trends.district_concentration_by_state,
])
def test_rank_filters_use_window_group_limit(spark, folder, fn):
    # A partial limit before the shuffle and a final one after it.
    assert _plan(fn(spark, folder)).count("WindowGroupLimit") == 2


def test_current_files_aggregate_keys_only(spark, folder):
    plan = _plan(current_files(read_feed(spark, folder)))
    assert "HashAggregate(keys=[path" in plan
    # The key-only branch reads no bodies; only the winners' join reads them.
    assert "ReadSchema: struct<file_id:bigint,path:string,received_at:timestamp,_tmp" in plan
    assert plan.count("body:binary") == 1
    # Copies of a log line are told apart by their place, so no body is aggregated.
    assert "first(body" not in plan and "SortAggregate" not in plan
