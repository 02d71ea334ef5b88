"""Payments, insurance and users at every level of place and time, for dashboards to drill into."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.text import canonical_district
from paylens.sources.tables import read_table


def drilldown_totals_df(transactions: DataFrame, insurance: DataFrame, users: DataFrame) -> DataFrame:
    """One row per place (country, state, district) and period (all time, year, quarter).

    The tables are first added up by district and quarter. Grouping sets then make the places of
    each quarter from these sums, and the periods of each place from those. Registered users are a
    running total: a period has those of its latest quarter with user rows.
    """
    keys = ["state", canonical_district("district").alias("district"), "year", "quarter"]
    measures = {"tx_amount": "double", "ins_amount": "double", "opens": "bigint", "users": "bigint"}

    def part(df: DataFrame, **own: str) -> DataFrame:
        values = [(F.col(own[m]) if m in own else F.lit(None)).cast(t).alias(m) for m, t in measures.items()]
        return df.select(*keys, *values, F.lit("users" in own).alias("has_users"))

    def sums() -> list[Column]:
        return [F.sum(m).alias(m) for m in measures] + [F.max("has_users").alias("has_users")]

    rows = part(transactions, tx_amount="amount").unionByName(part(insurance, ins_amount="amount")).unionByName(part(users, opens="app_opens", users="registered_users"))
    quarters = rows.groupBy("state", "district", "year", "quarter").agg(*sums())

    period = ["year", "quarter"]
    places = quarters.groupingSets([period, [*period, "state"], [*period, "state", "district"]], *period, "state", "district").agg(
        (F.grouping("state") + F.grouping("district")).alias("place"), *sums()
    )
    place = ["place", "state", "district"]
    latest = F.when(F.col("has_users"), F.struct("year", "quarter"))
    periods = places.groupingSets([place, [*place, "year"], [*place, "year", "quarter"]], *place, "year", "quarter").agg(
        (F.grouping("year") + F.grouping("quarter")).alias("period"),
        *[F.sum(m).alias(m) for m in measures if m != "users"],
        F.max_by("users", latest).alias("users"),
    )
    levels = F.array(*map(F.lit, ("district", "state", "country"))), F.array(*map(F.lit, ("quarter", "year", "all")))
    named = F.get(levels[0], "place").alias("place_level"), F.get(levels[1], "period").alias("period_level")
    return periods.select(*named, "state", "district", "year", "quarter", *measures)


def drilldown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown_totals_df(*(read_table(spark, data_dir, t) for t in ("map_transaction", "map_insurance", "map_user")))


_NAME = "regexp_replace(lower(trim(district, ' ')), ' district$', '')"

DRILLDOWN_TOTALS_SQL = f"""
WITH rows AS (
    SELECT state, {_NAME} AS district, year, quarter, amount AS tx, NULL AS ins, NULL AS opens, NULL AS users, FALSE AS u FROM map_transaction
    UNION ALL SELECT state, {_NAME}, year, quarter, NULL, amount, NULL, NULL, FALSE FROM map_insurance
    UNION ALL SELECT state, {_NAME}, year, quarter, NULL, NULL, app_opens, registered_users, TRUE FROM map_user
), placed AS (
    SELECT 'country' AS place_level, NULL AS s, NULL AS d, * FROM rows
    UNION ALL SELECT 'state', state, NULL, * FROM rows
    UNION ALL SELECT 'district', state, district, * FROM rows
), timed AS (
    SELECT 'all' AS period_level, NULL AS y, NULL AS q, * FROM placed
    UNION ALL SELECT 'year', year, NULL, * FROM placed
    UNION ALL SELECT 'quarter', year, quarter, * FROM placed
), ranked AS (
    SELECT *, CASE WHEN u THEN dense_rank() OVER (PARTITION BY place_level, s, d, period_level, y, q, u ORDER BY year DESC NULLS LAST, quarter DESC NULLS LAST) END AS age FROM timed
)
SELECT place_level, period_level, s AS state, d AS district, y AS year, q AS quarter, SUM(tx) AS tx_amount, SUM(ins) AS ins_amount,
       CAST(SUM(opens) AS BIGINT) AS opens, CAST(SUM(users) FILTER (WHERE age = 1) AS BIGINT) AS users
FROM ranked GROUP BY place_level, period_level, s, d, y, q
"""
