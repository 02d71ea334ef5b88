"""Command line: load the flat tables and print reports.

    python -m paylens load-tree ROOT OUT     # folder tree of JSON documents -> tables
    python -m paylens load-log DIR OUT       # delivery log DIR/feed_files.parquet -> tables
    python -m paylens report NAME DIR [-n N] # print a report over the tables in DIR
    python -m paylens reports                # list report names
    python -m paylens insights DIR           # print the insight analyses and headline figures
    python -m paylens sql-reports DIR        # print the ten SQL-style reports
    python -m paylens sql DIR STATEMENT...   # run SQL over the tables of DIR, one statement per argument

Run it with ``spark-submit`` (or plain ``python`` for a local session); the
session's ``spark.checkpoint.dir`` should name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _reports() -> dict:
    from paylens.plans import analyses, approx, feedlog, models, quality, trends

    found = {}
    for mod in (analyses, trends, quality, approx, models, feedlog):
        for name, fn in vars(mod).items():
            if (
                inspect.isfunction(fn)
                and fn.__module__ == mod.__name__
                and not name.startswith("_")
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
            ):
                found[name] = fn
    return found


SQL_REPORTS = [
    "top_states_by_amount", "yearly_amount", "brand_share", "top_districts_by_amount",
    "insurance_penetration_joined", "engagement_by_year", "top_states_per_year", "qoq_growth",
    "states_above_average", "growth_tiers",
]
INSIGHTS = [
    "brand_concentration", "top_brands", "user_growth_yoy", "latest_year_engagement",
    "top_districts_raw_amount", "top_pincodes_by_amount", "top_districts_by_users",
    "insurance_growth_yoy", "insurance_penetration_highest", "insurance_penetration_lowest",
    "state_concentration", "transaction_growth_yoy", "insurance_opportunity", "district_lead_ratio",
]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paylens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    p = sub.add_parser("load-tree", help="load the tables from a folder tree of JSON documents")
    p.add_argument("root")
    p.add_argument("out")
    p = sub.add_parser("load-log", help="load the tables from a delivery log")
    p.add_argument("log_dir")
    p.add_argument("out")
    p = sub.add_parser("report", help="print one report")
    p.add_argument("name")
    p.add_argument("data_dir")
    p.add_argument("-n", type=int, default=50, help="rows to print")
    sub.add_parser("reports", help="list the report names")
    for name, what in (("insights", "insight analyses"), ("sql-reports", "SQL-style reports")):
        p = sub.add_parser(name, help=f"print the {what}")
        p.add_argument("data_dir")
        p.add_argument("-n", type=int, default=50, help="rows to print per report")
    p = sub.add_parser("sql", help="run SQL statements over the stored tables")
    p.add_argument("data_dir")
    p.add_argument("statements", nargs="+")
    p.add_argument("-n", type=int, default=50, help="rows to print per statement")
    args = parser.parse_args(argv)

    if args.cmd == "reports":
        print("\n".join(sorted(_reports())))
        return 0
    spark = SparkSession.builder.appName(f"paylens {args.cmd}").getOrCreate()
    if args.cmd == "load-tree":
        from paylens.plans.ingest import load_tree

        load_tree(spark, args.root, args.out).show(truncate=False)
    elif args.cmd == "load-log":
        from paylens.plans.ingest import load_tables
        from paylens.sources.feed import read_feed

        load_tables(spark, read_feed(spark, args.log_dir), args.out).show(truncate=False)
    elif args.cmd in ("insights", "sql-reports"):
        reports = _reports()
        for name in INSIGHTS if args.cmd == "insights" else SQL_REPORTS:
            print(f"=== {name}")
            reports[name](spark, args.data_dir).show(args.n, truncate=False)
    elif args.cmd == "sql":
        from paylens.sources.tables import register_tables

        register_tables(spark, args.data_dir)
        for statement in args.statements:
            spark.sql(statement).show(args.n, truncate=False)
    else:
        reports = _reports()
        if args.name not in reports:
            parser.error(f"unknown report {args.name!r}; see 'reports'")
        reports[args.name](spark, args.data_dir).show(args.n, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
