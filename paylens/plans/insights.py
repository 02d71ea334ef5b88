"""All published findings over a fresh load of the delivery log, in one long table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans import analyses
from paylens.plans.ingest import load_tables
from paylens.session import run_folder
from paylens.sinks import declare_tables
from paylens.sources.feed import read_feed

NATIONAL = [analyses.state_concentration, analyses.brand_concentration]
KEYED = [
    analyses.transaction_growth_yoy,
    analyses.top_brands,
    analyses.user_growth_yoy,
    analyses.latest_year_engagement,
    analyses.top_districts_raw_amount,
    analyses.district_lead_ratio,
    analyses.top_pincodes_by_amount,
    analyses.top_districts_by_users,
    analyses.insurance_growth_yoy,
    analyses.insurance_penetration_highest,
    analyses.insurance_penetration_lowest,
    analyses.insurance_opportunity,
]


def as_measures(result: DataFrame, finding: str, key: str | None) -> DataFrame:
    """``finding, item, measure, value``: one row per row of ``result`` and column but ``key``."""
    item = F.col(key).cast("string") if key else F.lit(None).cast("string")
    measures = F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
        for c in result.columns if c != key
    ])
    return result.select(F.lit(finding).alias("finding"), item.alias("item"), F.inline(measures))


def insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log of ``data_dir`` into a run folder and compute every finding from
    those tables. Rejected files lie in the folder's quarantine table."""
    folder = run_folder(spark, "insights")
    loaded = load_tables(spark, read_feed(spark, data_dir), folder)
    declare_tables(spark, folder)
    total = loaded.agg(F.sum("rows_written").alias("total_rows"))
    report = as_measures(total, "total_records", None)
    for finding in NATIONAL:
        report = report.unionByName(as_measures(finding(spark, folder), finding.__name__, None))
    for finding in KEYED:
        result = finding(spark, folder)
        report = report.unionByName(as_measures(result, finding.__name__, result.columns[0]))
    return report
