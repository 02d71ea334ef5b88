"""Figures by report date against a load of the log cut at each date."""

import datetime
import math
import os

from pyspark.sql import functions as F

from paylens.plans.history import amounts_as_published
from paylens.plans.ingest import flatten_table
from paylens.sources.feed import current_files, read_feed


def test_each_date_equals_a_load_of_the_log_until_then(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    feed = read_feed(spark, folder).cache()
    got = {(r.report_date, r.table_name, r.year): (r.rows, r.amount) for r in amounts_as_published(spark, folder).collect()}
    first, last = feed.agg(F.min("received_at"), F.max("received_at")).first()
    dates = sorted({d for d, _, _ in got})
    following = (last.month - 1) // 3 * 3 + 4
    assert dates[-1] == datetime.date(last.year + (following > 12), following % 12, 1)
    assert dates[0] > first.date()
    for date in (dates[0], dates[len(dates) // 2], dates[-1]):
        current = current_files(feed.where(F.col("received_at") < F.lit(datetime.datetime(date.year, date.month, 1)))).cache()
        for table in ("agg_transaction", "top_user"):
            rows = flatten_table(current, table)
            amount = F.sum("amount") if "amount" in rows.columns else F.lit(None)
            expected = {r.year: (r.n, r.amount) for r in rows.groupBy("year").agg(F.count("*").alias("n"), amount.alias("amount")).collect()}
            own = {y: v for (d, t, y), v in got.items() if (d, t) == (date, table)}
            assert own.keys() == expected.keys()
            for year, (count, total) in expected.items():
                assert own[year][0] == count
                assert own[year][1] is None if total is None else math.isclose(own[year][1], total, rel_tol=1e-9)
