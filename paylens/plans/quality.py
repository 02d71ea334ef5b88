"""Data-quality reports over the stored flat tables.

They find what the load rules leave behind or what the sources disagree on:
NULL counts, repeated rows, calendar gaps, spelling variants of district
names, top-list districts missing from the district table, conflicting
figures and reconciliation gaps between tables.  Multi-table reports
aggregate each table on its own and union the small results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.numeric import pct
from paylens.functions.text import canonical_district
from paylens.operators.joins import full_outer_on
from paylens.schemas import TABLES
from paylens.sources.tables import read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts_df(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, rows, nulls``, from a
    single aggregation over the table.  NaN and empty text are not NULL."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
                  for i, c in enumerate(cols)])
    )
    return agg.select(F.lit(table_name).alias("table_name"), F.col("__rows"), stacked).select(
        "table_name", "column_name", F.col("__rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
    )


def null_measure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL values per column of each of the nine tables."""
    return _union([null_counts_df(read_table(spark, data_dir, t), t) for t in TABLES])


def duplicate_slices_df(df: DataFrame, table_name: str) -> DataFrame:
    """State-quarters of a table where some row occurs more than once:
    ``rows, distinct_rows, repeated``.  Rows are grouped by all columns
    first (map-side combined), then per slice."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per = groups.groupBy("state", "year", "quarter").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return per.where(F.col("rows") > F.col("distinct_rows")).select(
        F.lit(table_name).alias("table_name"), "state", "year", "quarter", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
    )


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([duplicate_slices_df(read_table(spark, data_dir, t), t) for t in TABLES])


def coverage_gaps_df(df: DataFrame, table_name: str) -> DataFrame:
    """Per state: first and last reported quarter and how many quarters in
    between are missing; only states with a gap.  Quarter labels other than
    '1'..'4' are ignored."""
    q = df.where(F.col("quarter").isin("1", "2", "3", "4")).select(
        "state", (F.col("year") * 4 + F.col("quarter").cast("int")).alias("p")
    ).distinct()
    per = q.groupBy("state").agg(
        F.min("p").alias("first"), F.max("p").alias("last"), F.count("p").alias("present")
    )
    missing = F.col("last") - F.col("first") + 1 - F.col("present")

    def year_of(p):
        return F.floor((F.col(p) - 1) / 4).cast("int")

    def quarter_of(p):
        return (F.pmod(F.col(p) - 1, F.lit(4)) + 1).cast("int")

    return per.where(missing > 0).select(
        F.lit(table_name).alias("table_name"), "state",
        year_of("first").alias("first_year"), quarter_of("first").alias("first_quarter"),
        year_of("last").alias("last_year"), quarter_of("last").alias("last_quarter"),
        missing.cast("bigint").alias("missing"),
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([coverage_gaps_df(read_table(spark, data_dir, t), t) for t in TABLES])


DISTRICT_SOURCES = [
    ("map_transaction", "district"), ("map_user", "district"), ("map_insurance", "district"),
    ("top_transaction", "entity"), ("top_user", "entity"), ("top_insurance", "entity"),
]


def _district_names(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    frames = []
    for table, column in DISTRICT_SOURCES:
        df = read_table(spark, data_dir, table)
        if column == "entity":
            df = df.where(F.col("level") == F.lit("district"))
        frames.append(
            df.where(F.col(column).isNotNull())
            .groupBy("state", F.col(column).alias("name"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
    return frames


def district_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """District names of a state that differ only in case, surrounding
    blanks or a trailing ' district', across the six district-level tables."""
    names = _union(_district_names(spark, data_dir)).groupBy("state", "name").agg(
        F.sum("n").alias("n")
    )
    per = names.groupBy("state", canonical_district("name").alias("canonical")).agg(
        F.count(F.lit(1)).cast("bigint").alias("variants"), F.sum("n").cast("bigint").alias("rows")
    )
    return per.where(F.col("variants") >= 2)


def top_map_district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state-quarter, how many top-list districts (normalised) have no
    match among the district table's districts of that quarter."""
    keys = ["state", "year", "quarter"]
    top = (
        read_table(spark, data_dir, "top_transaction")
        .where((F.col("level") == F.lit("district")) & F.col("entity").isNotNull())
        .select(*keys, canonical_district("entity").alias("canon"))
        .distinct()
    )
    mp = (
        read_table(spark, data_dir, "map_transaction")
        .where(F.col("district").isNotNull())
        .select(*keys, canonical_district("district").alias("canon"))
        .distinct()
        .withColumn("__hit", F.lit(1))
    )
    j = top.join(mp, keys + ["canon"], "left")
    return j.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("listed"),
        F.count_if(F.col("__hit").isNull()).cast("bigint").alias("unmatched"),
    )


def conflicting_district_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts with more than one distinct (count, amount) pair in the same
    quarter and metric of the district transaction table."""
    keys = ["state", "year", "quarter", "district", "metric_type"]
    mt = read_table(spark, data_dir, "map_transaction")
    pairs = mt.groupBy(*keys, "count", "amount").agg(F.count(F.lit(1)).alias("__n"))
    per = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.sum("__n").cast("bigint").alias("rows"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return per.where(F.col("versions") > 1)


CONFLICTING_DISTRICT_ROWS_SQL = """
WITH p AS (SELECT state, year, quarter, district, metric_type, count, amount, COUNT(*) AS n
           FROM map_transaction GROUP BY ALL)
SELECT state, year, quarter, district, metric_type, CAST(COUNT(*) AS BIGINT) AS versions,
       CAST(SUM(n) AS BIGINT) AS rows, MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM p GROUP BY state, year, quarter, district, metric_type HAVING COUNT(*) > 1
"""


def brand_percentage_check(spark: SparkSession, data_dir: str, eps: float = 0.01) -> DataFrame:
    """State-quarters whose device-brand percentages do not add up to one
    (within ``eps``) or have a missing percentage."""
    au = read_table(spark, data_dir, "agg_user")
    per = au.groupBy("state", "year", "quarter").agg(
        F.count(F.lit(1)).cast("bigint").alias("brands"),
        F.sum("percentage").alias("pct_sum"),
        F.count_if(F.col("percentage").isNull()).cast("bigint").alias("null_pct"),
    )
    return per.where(
        F.col("pct_sum").isNull()
        | (F.abs(F.col("pct_sum") - 1.0) > eps)
        | (F.col("null_pct") > 0)
    )


BRAND_PERCENTAGE_CHECK_SQL = """
SELECT state, year, quarter, CAST(COUNT(*) AS BIGINT) AS brands, SUM(percentage) AS pct_sum,
       CAST(COUNT(*) - COUNT(percentage) AS BIGINT) AS null_pct
FROM agg_user GROUP BY state, year, quarter
HAVING SUM(percentage) IS NULL OR ABS(SUM(percentage) - 1) > 0.01 OR COUNT(*) > COUNT(percentage)
"""


def agg_map_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state-quarter's amount in the category table against the sum over
    its districts, with the percent difference."""
    keys = ["state", "year", "quarter"]
    a = read_table(spark, data_dir, "agg_transaction").groupBy(*keys).agg(
        F.sum("amount").alias("agg_amount")
    )
    m = read_table(spark, data_dir, "map_transaction").groupBy(*keys).agg(
        F.sum("amount").alias("map_amount")
    )
    j = full_outer_on(a, m, keys)
    return j.select(
        *keys, "agg_amount", "map_amount",
        pct(F.col("map_amount") - F.col("agg_amount"), "agg_amount").alias("diff_pct"),
    )


AGG_MAP_RECONCILIATION_SQL = """
WITH a AS (SELECT state, year, quarter, SUM(amount) AS agg_amount FROM agg_transaction
           GROUP BY state, year, quarter),
     m AS (SELECT state, year, quarter, SUM(amount) AS map_amount FROM map_transaction
           GROUP BY state, year, quarter)
SELECT COALESCE(a.state, m.state) AS state, COALESCE(a.year, m.year) AS year,
       COALESCE(a.quarter, m.quarter) AS quarter, agg_amount, map_amount,
       CAST(100.0 * (map_amount - agg_amount) / NULLIF(agg_amount, 0) AS DOUBLE) AS diff_pct
FROM a FULL OUTER JOIN m ON a.state = m.state AND a.year = m.year AND a.quarter = m.quarter
"""

def _per_table_sql(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=t) for t in TABLES)


COVERAGE_GAPS_SQL = _per_table_sql(
    """SELECT * FROM (
  WITH q AS (SELECT DISTINCT state, year * 4 + CAST(quarter AS INT) AS p FROM {t}
             WHERE quarter IN ('1', '2', '3', '4')),
       g AS (SELECT state, MIN(p) AS f, MAX(p) AS l, COUNT(*) AS n FROM q GROUP BY state)
  SELECT '{t}' AS table_name, state, CAST((f - 1) // 4 AS INT) AS first_year,
         CAST((f - 1) % 4 + 1 AS INT) AS first_quarter, CAST((l - 1) // 4 AS INT) AS last_year,
         CAST((l - 1) % 4 + 1 AS INT) AS last_quarter, CAST(l - f + 1 - n AS BIGINT) AS missing
  FROM g WHERE l - f + 1 - n > 0)"""
)

DUPLICATE_ROWS_REPORT_SQL = _per_table_sql(
    """SELECT * FROM (
  WITH g AS (SELECT *, COUNT(*) AS __n FROM {t} GROUP BY ALL)
  SELECT '{t}' AS table_name, state, year, quarter, CAST(SUM(__n) AS BIGINT) AS rows,
         CAST(COUNT(*) AS BIGINT) AS distinct_rows, CAST(SUM(__n) - COUNT(*) AS BIGINT) AS repeated
  FROM g GROUP BY state, year, quarter HAVING SUM(__n) > COUNT(*))"""
)


def _null_report_sql() -> str:
    from paylens.schemas import TABLE_SCHEMAS

    parts = []
    for t in TABLES:
        for f in TABLE_SCHEMAS[t].fields:
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                f"CAST(COUNT(*) AS BIGINT) AS rows, "
                f"CAST(COUNT(*) - COUNT(\"{f.name}\") AS BIGINT) AS nulls FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_MEASURE_REPORT_SQL = _null_report_sql()

_CANON = "regexp_replace(lower(trim({c}, ' ')), ' district$', '')"

DISTRICT_NAME_VARIANTS_SQL = (
    "WITH names AS ("
    + "\nUNION ALL\n".join(
        f"SELECT state, {c} AS name FROM {t} WHERE {c} IS NOT NULL"
        + (" AND level = 'district'" if c == "entity" else "")
        for t, c in DISTRICT_SOURCES
    )
    + f""")
SELECT state, {_CANON.format(c='name')} AS canonical, CAST(COUNT(DISTINCT name) AS BIGINT) AS variants,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM names GROUP BY ALL HAVING COUNT(DISTINCT name) >= 2
"""
)

TOP_MAP_DISTRICT_COVERAGE_SQL = f"""
WITH t AS (SELECT DISTINCT state, year, quarter, {_CANON.format(c='entity')} AS canon
           FROM top_transaction WHERE level = 'district' AND entity IS NOT NULL),
     m AS (SELECT DISTINCT state, year, quarter, {_CANON.format(c='district')} AS canon
           FROM map_transaction WHERE district IS NOT NULL)
SELECT t.state, t.year, t.quarter, CAST(COUNT(*) AS BIGINT) AS listed,
       CAST(COUNT(*) - COUNT(m.canon) AS BIGINT) AS unmatched
FROM t LEFT JOIN m ON t.state = m.state AND t.year = m.year AND t.quarter = m.quarter
                  AND t.canon = m.canon
GROUP BY t.state, t.year, t.quarter
"""
