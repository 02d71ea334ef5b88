"""Breakdowns and trends by state, district, category and period.

All reports aggregate first - one row per group and period - and only then
apply windows or joins, so windows partitioned by state or district hold a
handful of rows each and joins are one-to-one joins of aggregates.  A state
holding a large share of the rows only makes its partial aggregates larger;
the map-side combine keeps the shuffle small.

Sums follow SQL rules: NULLs are ignored and an all-NULL sum is NULL; NULL
text forms its own group; every stored row counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.numeric import pct, ratio
from paylens.functions.text import canonical_district
from paylens.operators.growth import change_pct, previous
from paylens.operators.joins import full_outer_on
from paylens.operators.ranking import rank_desc, rank_within
from paylens.plans.analyses import growth_tiers_frame
from paylens.sources.tables import read_table

PERIOD = ["year", "quarter"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def top_districts_per_state_year_df(map_transaction: DataFrame, k: int = 3) -> DataFrame:
    """Per state and year, districts ranked k or better by amount (ties share
    a rank; NULL amounts rank last)."""
    per = map_transaction.groupBy("state", "year", "district").agg(F.sum("amount").alias("amount"))
    return per.withColumn("district_rank", rank_within(["state", "year"], "amount")).where(
        F.col("district_rank") <= k
    )


def top_districts_per_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_districts_per_state_year_df(_t(spark, data_dir, "map_transaction"))


TOP_DISTRICTS_PER_STATE_YEAR_SQL = """
SELECT state, year, district, amount, CAST(district_rank AS INT) AS district_rank FROM (
  SELECT state, year, district, amount,
         RANK() OVER (PARTITION BY state, year ORDER BY amount DESC NULLS LAST) AS district_rank
  FROM (SELECT state, year, district, SUM(amount) AS amount FROM map_transaction
        GROUP BY state, year, district)) WHERE district_rank <= 3
"""


def state_qoq_growth_df(agg_transaction: DataFrame) -> DataFrame:
    """Per state, amount per quarter and percent change from the state's
    previous quarter present, to 1 place."""
    per = agg_transaction.groupBy("state", *PERIOD).agg(F.sum("amount").alias("amount"))
    return per.select(
        "state", *PERIOD, "amount",
        F.round(change_pct("amount", ["state"], PERIOD), 1).alias("qoq_growth_pct"),
    )


def state_qoq_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_qoq_growth_df(_t(spark, data_dir, "agg_transaction"))


STATE_QOQ_GROWTH_SQL = """
WITH q AS (SELECT state, year, quarter, SUM(amount) AS amount FROM agg_transaction
           GROUP BY state, year, quarter),
     l AS (SELECT *, LAG(amount) OVER (PARTITION BY state ORDER BY year, quarter) AS p FROM q)
SELECT state, year, quarter, amount,
       CAST(ROUND(100.0 * (amount - p) / NULLIF(p, 0), 1) AS DOUBLE) AS qoq_growth_pct FROM l
"""


def state_yoy_growth_df(agg_transaction: DataFrame) -> DataFrame:
    """Per state, yearly amount and percent change from the state's previous
    year present, to 1 place."""
    per = agg_transaction.groupBy("state", "year").agg(F.sum("amount").alias("amount"))
    return per.select(
        "state", "year", "amount",
        F.round(change_pct("amount", ["state"], ["year"]), 1).alias("yoy_pct"),
    )


def state_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_yoy_growth_df(_t(spark, data_dir, "agg_transaction"))


STATE_YOY_GROWTH_SQL = """
WITH q AS (SELECT state, year, SUM(amount) AS amount FROM agg_transaction GROUP BY state, year),
     l AS (SELECT *, LAG(amount) OVER (PARTITION BY state ORDER BY year) AS p FROM q)
SELECT state, year, amount, CAST(ROUND(100.0 * (amount - p) / NULLIF(p, 0), 1) AS DOUBLE) AS yoy_pct
FROM l
"""


def district_yoy_growth_df(map_transaction: DataFrame) -> DataFrame:
    """Per (state, district), yearly amount and percent change from the
    district's previous year present, to 1 place."""
    per = map_transaction.groupBy("state", "district", "year").agg(F.sum("amount").alias("amount"))
    return per.select(
        "state", "district", "year", "amount",
        F.round(change_pct("amount", ["state", "district"], ["year"]), 1).alias("yoy_pct"),
    )


def district_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_yoy_growth_df(_t(spark, data_dir, "map_transaction"))


DISTRICT_YOY_GROWTH_SQL = """
WITH q AS (SELECT state, district, year, SUM(amount) AS amount FROM map_transaction
           GROUP BY state, district, year),
     l AS (SELECT *, LAG(amount) OVER (PARTITION BY state, district ORDER BY year) AS p FROM q)
SELECT state, district, year, amount,
       CAST(ROUND(100.0 * (amount - p) / NULLIF(p, 0), 1) AS DOUBLE) AS yoy_pct FROM l
"""


def engagement_by_state_year_df(map_user: DataFrame) -> DataFrame:
    """App opens per registered user for each state and year, to 2 places."""
    return map_user.groupBy("state", "year").agg(
        F.sum("app_opens").cast("bigint").alias("total_opens"),
        F.sum("registered_users").cast("bigint").alias("total_users"),
    ).select(
        "state", "year", "total_opens", "total_users",
        F.round(ratio("total_opens", "total_users"), 2).alias("opens_per_user"),
    )


def engagement_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_by_state_year_df(_t(spark, data_dir, "map_user"))


ENGAGEMENT_BY_STATE_YEAR_SQL = """
SELECT state, year, CAST(SUM(app_opens) AS BIGINT) AS total_opens,
       CAST(SUM(registered_users) AS BIGINT) AS total_users,
       CAST(ROUND(1.0 * SUM(app_opens) / NULLIF(SUM(registered_users), 0), 2) AS DOUBLE)
         AS opens_per_user
FROM map_user GROUP BY state, year
"""


def avg_ticket_by_type_df(agg_transaction: DataFrame) -> DataFrame:
    """Average transaction value (a ratio of sums) per category and year."""
    return agg_transaction.groupBy("year", "transaction_type").agg(
        F.sum("amount").alias("amount"), F.sum("count").cast("bigint").alias("count")
    ).select("year", "transaction_type", "amount", "count",
             ratio("amount", "count").alias("avg_ticket"))


def avg_ticket_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_ticket_by_type_df(_t(spark, data_dir, "agg_transaction"))


AVG_TICKET_BY_TYPE_SQL = """
SELECT year, transaction_type, SUM(amount) AS amount, CAST(SUM(count) AS BIGINT) AS count,
       CAST(SUM(amount) / NULLIF(SUM(count), 0) AS DOUBLE) AS avg_ticket
FROM agg_transaction GROUP BY year, transaction_type
"""


def transaction_mix_by_state_year_df(agg_transaction: DataFrame) -> DataFrame:
    """Share of each payment category in a state's yearly amount.  The state
    totals are aggregated separately and joined back, one row per state-year."""
    per = agg_transaction.groupBy("state", "year", "transaction_type").agg(
        F.sum("amount").alias("amount")
    )
    totals = per.groupBy(F.col("state").alias("__s"), F.col("year").alias("__y")).agg(
        F.sum("amount").alias("__total")
    )
    j = per.join(totals, (F.col("state") == F.col("__s")) & F.col("year").eqNullSafe(F.col("__y")))
    return j.select("state", "year", "transaction_type", "amount",
                    pct("amount", "__total").alias("share_pct"))


def transaction_mix_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_mix_by_state_year_df(_t(spark, data_dir, "agg_transaction"))


TRANSACTION_MIX_BY_STATE_YEAR_SQL = """
WITH c AS (SELECT state, year, transaction_type, SUM(amount) AS amount FROM agg_transaction
           GROUP BY state, year, transaction_type)
SELECT state, year, transaction_type, amount,
       CAST(100.0 * amount / NULLIF(SUM(amount) OVER (PARTITION BY state, year), 0) AS DOUBLE)
         AS share_pct
FROM c
"""


def brand_share_by_state_df(agg_user: DataFrame) -> DataFrame:
    """Each brand's share of a state's users over all periods (the state
    total includes rows with a NULL brand)."""
    per = agg_user.groupBy("state", "brand").agg(F.sum("count").alias("users"))
    totals = per.groupBy(F.col("state").alias("__s")).agg(F.sum("users").alias("__total"))
    return per.join(totals, F.col("state") == F.col("__s")).select(
        "state", "brand", F.col("users").cast("bigint").alias("users"),
        pct("users", "__total").alias("share_pct"),
    )


def brand_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_share_by_state_df(_t(spark, data_dir, "agg_user"))


BRAND_SHARE_BY_STATE_SQL = """
WITH b AS (SELECT state, brand, SUM(count) AS users FROM agg_user GROUP BY state, brand)
SELECT state, brand, CAST(users AS BIGINT) AS users,
       CAST(100.0 * users / NULLIF(SUM(users) OVER (PARTITION BY state), 0) AS DOUBLE) AS share_pct
FROM b
"""


def penetration_by_state_year_df(map_transaction: DataFrame, map_insurance: DataFrame) -> DataFrame:
    """Insurance amount as a percent of transaction amount per state and
    year; each table is summed on its own, districts are not matched."""
    tx = map_transaction.groupBy("state", "year").agg(F.sum("amount").alias("tx_amount"))
    ins = map_insurance.groupBy("state", "year").agg(F.sum("amount").alias("ins_amount"))
    j = full_outer_on(tx, ins, ["state", "year"])
    return j.select("state", "year", "tx_amount", "ins_amount",
                    pct("ins_amount", "tx_amount").alias("penetration_pct"))


def penetration_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return penetration_by_state_year_df(
        _t(spark, data_dir, "map_transaction"), _t(spark, data_dir, "map_insurance")
    )


PENETRATION_BY_STATE_YEAR_SQL = """
WITH tx AS (SELECT state, year, SUM(amount) AS tx_amount FROM map_transaction GROUP BY state, year),
     ins AS (SELECT state, year, SUM(amount) AS ins_amount FROM map_insurance GROUP BY state, year)
SELECT COALESCE(tx.state, ins.state) AS state, COALESCE(tx.year, ins.year) AS year,
       tx_amount, ins_amount, CAST(100.0 * ins_amount / NULLIF(tx_amount, 0) AS DOUBLE) AS penetration_pct
FROM tx FULL OUTER JOIN ins ON tx.state = ins.state AND tx.year = ins.year
"""


def district_penetration_df(map_transaction: DataFrame, map_insurance: DataFrame) -> DataFrame:
    """Insurance percent of transaction amount per (state, district) over all
    quarters; rows with a NULL district form one group per state."""
    tx = map_transaction.groupBy("state", "district").agg(F.sum("amount").alias("tx_amount"))
    ins = map_insurance.groupBy("state", "district").agg(F.sum("amount").alias("ins_amount"))
    j = full_outer_on(tx, ins, ["state", "district"], null_safe=["district"])
    return j.select("state", "district", "tx_amount", "ins_amount",
                    pct("ins_amount", "tx_amount").alias("penetration_pct"))


def district_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_penetration_df(
        _t(spark, data_dir, "map_transaction"), _t(spark, data_dir, "map_insurance")
    )


DISTRICT_PENETRATION_SQL = """
WITH tx AS (SELECT state, district, SUM(amount) AS tx_amount FROM map_transaction
            GROUP BY state, district),
     ins AS (SELECT state, district, SUM(amount) AS ins_amount FROM map_insurance
             GROUP BY state, district)
SELECT COALESCE(tx.state, ins.state) AS state,
       CASE WHEN tx.state IS NOT NULL THEN tx.district ELSE ins.district END AS district,
       tx_amount, ins_amount, CAST(100.0 * ins_amount / NULLIF(tx_amount, 0) AS DOUBLE) AS penetration_pct
FROM tx FULL OUTER JOIN ins ON tx.state = ins.state AND tx.district IS NOT DISTINCT FROM ins.district
"""


def state_share_hhi_by_year_df(agg_transaction: DataFrame) -> DataFrame:
    """Herfindahl index of state amounts per year: 10000 * sum of squared
    shares over the states with a non-NULL amount.

    Computed as 10000 * sum(a^2) / (sum(a))^2 in one aggregation over the
    per-state sums, so no task ever holds all states of a year."""
    per = agg_transaction.groupBy("year", "state").agg(F.sum("amount").alias("amount"))
    agg = per.groupBy("year").agg(
        F.count("amount").cast("bigint").alias("states"),
        F.sum(F.col("amount") * F.col("amount")).alias("__sq"),
        F.sum("amount").alias("__total"),
    )
    return agg.select(
        "year", "states",
        (F.lit(10000.0) * ratio(F.col("__sq"), F.col("__total") * F.col("__total"))).alias("hhi"),
    )


def state_share_hhi_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_share_hhi_by_year_df(_t(spark, data_dir, "agg_transaction"))


STATE_SHARE_HHI_BY_YEAR_SQL = """
WITH s AS (SELECT year, state, SUM(amount) AS amount FROM agg_transaction GROUP BY year, state),
     w AS (SELECT year, amount, amount / NULLIF(SUM(amount) OVER (PARTITION BY year), 0) AS share FROM s)
SELECT year, CAST(COUNT(amount) AS BIGINT) AS states, CAST(10000.0 * SUM(share * share) AS DOUBLE) AS hhi
FROM w GROUP BY year
"""


def top_district_share_by_state_year_df(map_transaction: DataFrame) -> DataFrame:
    """Per state and year, the district with the largest amount (ties to the
    smallest name) and its percent of the state's amount that year (rows with
    a NULL district count in the total but are never chosen).

    The state totals are an aggregation and the top district a ``row_number
    = 1`` filter, which Spark limits map-side; no task holds all districts of
    a large state."""
    keys = ["state", "year"]
    per = map_transaction.groupBy(*keys, "district").agg(F.sum("amount").alias("amount"))
    totals = per.groupBy(*keys).agg(F.sum("amount").alias("__total"))
    w = Window.partitionBy(*keys).orderBy(F.col("amount").desc(), F.col("district").asc())
    top = (
        per.where(F.col("district").isNotNull() & F.col("amount").isNotNull())
        .withColumn("__pos", F.row_number().over(w))
        .where(F.col("__pos") == 1)
    )
    return top.join(totals, keys).select(
        "state", "year", F.col("district").alias("top_district"),
        F.col("amount").alias("top_amount"), pct("amount", "__total").alias("share_pct"),
    )


def top_district_share_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_district_share_by_state_year_df(_t(spark, data_dir, "map_transaction"))


TOP_DISTRICT_SHARE_BY_STATE_YEAR_SQL = """
WITH d AS (SELECT state, year, district, SUM(amount) AS amount FROM map_transaction
           GROUP BY state, year, district),
     t AS (SELECT state, year, SUM(amount) AS total FROM d GROUP BY state, year),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY state, year ORDER BY amount DESC, district) AS pos
           FROM d WHERE district IS NOT NULL AND amount IS NOT NULL)
SELECT r.state, r.year, r.district AS top_district, r.amount AS top_amount,
       CAST(100.0 * r.amount / NULLIF(t.total, 0) AS DOUBLE) AS share_pct
FROM r JOIN t ON r.state = t.state AND r.year = t.year WHERE pos = 1
"""


def state_rank_change_df(agg_transaction: DataFrame) -> DataFrame:
    """Each state's yearly rank by amount and the places it moved since the
    calendar year before (positive = moved up; NULL without a row then).

    Ranks of all states of a year come from ``rank_desc`` (range-partitioned,
    no single task per year); the move is a lag over each state's years."""
    per = agg_transaction.groupBy("year", "state").agg(F.sum("amount").alias("amount"))
    ranked = rank_desc(per, ["year"], "amount", "state_rank")
    prev_year = previous("year", ["state"], ["year"])
    prev_rank = previous("state_rank", ["state"], ["year"])
    return ranked.select(
        "year", "state", "amount", "state_rank",
        F.when(prev_year == F.col("year") - 1, prev_rank - F.col("state_rank"))
        .cast("int").alias("rank_change"),
    )


def state_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_rank_change_df(_t(spark, data_dir, "agg_transaction"))


STATE_RANK_CHANGE_SQL = """
WITH s AS (SELECT year, state, SUM(amount) AS amount FROM agg_transaction GROUP BY year, state),
     r AS (SELECT *, RANK() OVER (PARTITION BY year ORDER BY amount DESC NULLS LAST) AS state_rank FROM s)
SELECT r.year, r.state, r.amount, CAST(r.state_rank AS INT) AS state_rank,
       CAST(p.state_rank - r.state_rank AS INT) AS rank_change
FROM r LEFT JOIN r p ON p.state = r.state AND p.year = r.year - 1
"""


def _state_quarters(agg_transaction: DataFrame) -> DataFrame:
    return agg_transaction.groupBy("state", *PERIOD).agg(F.sum("amount").alias("amount"))


def rolling_4q_amount_df(agg_transaction: DataFrame) -> DataFrame:
    """Per state, the amount over the latest four quarters present up to each
    quarter (calendar gaps are not filled)."""
    w = Window.partitionBy("state").orderBy(*PERIOD).rowsBetween(-3, 0)
    return _state_quarters(agg_transaction).select(
        "state", *PERIOD, "amount",
        F.sum("amount").over(w).alias("rolling_4q"),
        F.count(F.lit(1)).over(w).cast("int").alias("quarters"),
    )


def rolling_4q_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_4q_amount_df(_t(spark, data_dir, "agg_transaction"))


ROLLING_4Q_AMOUNT_SQL = """
WITH q AS (SELECT state, year, quarter, SUM(amount) AS amount FROM agg_transaction
           GROUP BY state, year, quarter)
SELECT state, year, quarter, amount,
       SUM(amount) OVER (PARTITION BY state ORDER BY year, quarter ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
         AS rolling_4q,
       CAST(COUNT(*) OVER (PARTITION BY state ORDER BY year, quarter
                           ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS INT) AS quarters
FROM q
"""


def cumulative_amount_by_state_df(agg_transaction: DataFrame) -> DataFrame:
    """Per state, the running total of amount over its quarters."""
    w = Window.partitionBy("state").orderBy(*PERIOD).rowsBetween(Window.unboundedPreceding, 0)
    return _state_quarters(agg_transaction).select(
        "state", *PERIOD, "amount", F.sum("amount").over(w).alias("cumulative_amount")
    )


def cumulative_amount_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_amount_by_state_df(_t(spark, data_dir, "agg_transaction"))


CUMULATIVE_AMOUNT_BY_STATE_SQL = """
WITH q AS (SELECT state, year, quarter, SUM(amount) AS amount FROM agg_transaction
           GROUP BY state, year, quarter)
SELECT state, year, quarter, amount,
       SUM(amount) OVER (PARTITION BY state ORDER BY year, quarter
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_amount
FROM q
"""


def state_year_scorecard_df(
    agg_transaction: DataFrame, agg_insurance: DataFrame, map_user: DataFrame
) -> DataFrame:
    """One row per state and year of the transaction table, with insurance,
    users (as of the state's latest quarter present that year) and opens."""
    keys = ["state", "year"]
    tx = agg_transaction.groupBy(*keys).agg(
        F.sum("amount").alias("tx_amount"), F.sum("count").cast("bigint").alias("tx_count")
    )
    ins = agg_insurance.groupBy(*keys).agg(F.sum("amount").alias("ins_amount"))
    per_q = map_user.groupBy("state", "year", "quarter").agg(
        F.sum("registered_users").alias("q_users"), F.sum("app_opens").alias("q_opens")
    )
    users = per_q.groupBy(*keys).agg(
        F.max_by("q_users", "quarter").cast("bigint").alias("users"),
        F.sum("q_opens").cast("bigint").alias("opens"),
    )
    return (
        tx.join(ins, keys, "left")
        .join(users, keys, "left")
        .select(
            "state", "year", "tx_amount", "tx_count", "ins_amount", "users", "opens",
            pct("ins_amount", "tx_amount").alias("penetration_pct"),
        )
    )


def state_year_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_year_scorecard_df(
        _t(spark, data_dir, "agg_transaction"),
        _t(spark, data_dir, "agg_insurance"),
        _t(spark, data_dir, "map_user"),
    )


STATE_YEAR_SCORECARD_SQL = """
WITH tx AS (SELECT state, year, SUM(amount) AS tx_amount, CAST(SUM(count) AS BIGINT) AS tx_count
            FROM agg_transaction GROUP BY state, year),
     ins AS (SELECT state, year, SUM(amount) AS ins_amount FROM agg_insurance GROUP BY state, year),
     q AS (SELECT state, year, quarter, SUM(registered_users) AS u, SUM(app_opens) AS o
           FROM map_user GROUP BY state, year, quarter),
     lq AS (SELECT state, year, MAX(quarter) AS quarter FROM q GROUP BY state, year),
     us AS (SELECT q.state, q.year, CAST(MAX(CASE WHEN q.quarter = lq.quarter THEN q.u END) AS BIGINT) AS users,
                   CAST(SUM(q.o) AS BIGINT) AS opens
            FROM q JOIN lq ON q.state = lq.state AND q.year = lq.year GROUP BY q.state, q.year)
SELECT tx.state, tx.year, tx_amount, tx_count, ins_amount, users, opens,
       CAST(100.0 * ins_amount / NULLIF(tx_amount, 0) AS DOUBLE) AS penetration_pct
FROM tx LEFT JOIN ins ON tx.state = ins.state AND tx.year = ins.year
        LEFT JOIN us ON tx.state = us.state AND tx.year = us.year
"""


def national_quarter_summary_df(
    agg_transaction: DataFrame, agg_insurance: DataFrame, map_user: DataFrame
) -> DataFrame:
    """National figures per (year, quarter) from three tables side by side."""
    tx = agg_transaction.groupBy(*PERIOD).agg(
        F.sum("amount").alias("tx_amount"), F.sum("count").cast("bigint").alias("tx_count")
    )
    ins = agg_insurance.groupBy(*PERIOD).agg(F.sum("amount").alias("ins_amount"))
    us = map_user.groupBy(*PERIOD).agg(
        F.sum("registered_users").cast("bigint").alias("users"),
        F.sum("app_opens").cast("bigint").alias("opens"),
    )
    j = full_outer_on(full_outer_on(tx, ins, PERIOD), us, PERIOD)
    return j.select(
        *PERIOD, "tx_amount", "tx_count", "ins_amount", "users", "opens",
        pct("ins_amount", "tx_amount").alias("ins_share_pct"),
    )


def national_quarter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return national_quarter_summary_df(
        _t(spark, data_dir, "agg_transaction"),
        _t(spark, data_dir, "agg_insurance"),
        _t(spark, data_dir, "map_user"),
    )


NATIONAL_QUARTER_SUMMARY_SQL = """
WITH tx AS (SELECT year, quarter, SUM(amount) AS tx_amount, CAST(SUM(count) AS BIGINT) AS tx_count
            FROM agg_transaction GROUP BY year, quarter),
     ins AS (SELECT year, quarter, SUM(amount) AS ins_amount FROM agg_insurance GROUP BY year, quarter),
     us AS (SELECT year, quarter, CAST(SUM(registered_users) AS BIGINT) AS users,
                   CAST(SUM(app_opens) AS BIGINT) AS opens FROM map_user GROUP BY year, quarter),
     p AS (SELECT year, quarter FROM tx UNION SELECT year, quarter FROM ins
           UNION SELECT year, quarter FROM us)
SELECT p.year, p.quarter, tx_amount, tx_count, ins_amount, users, opens,
       CAST(100.0 * ins_amount / NULLIF(tx_amount, 0) AS DOUBLE) AS ins_share_pct
FROM p LEFT JOIN tx ON p.year = tx.year AND p.quarter = tx.quarter
       LEFT JOIN ins ON p.year = ins.year AND p.quarter = ins.quarter
       LEFT JOIN us ON p.year = us.year AND p.quarter = us.quarter
"""


def states_above_average_by_year_df(agg_transaction: DataFrame) -> DataFrame:
    """Per year, states whose total amount is above that year's average state
    total, with the ratio to that average.  The yearly means are one row per
    year, joined back to the per-state sums."""
    per = agg_transaction.groupBy("year", "state").agg(F.sum("amount").alias("amount"))
    means = per.groupBy(F.col("year").alias("__year")).agg(F.avg("amount").alias("__mean"))
    return (
        per.join(means, F.col("year").eqNullSafe(F.col("__year")))
        .where(F.col("amount") > F.col("__mean"))
        .select("year", "state", "amount", ratio("amount", "__mean").alias("ratio"))
    )


def states_above_average_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return states_above_average_by_year_df(_t(spark, data_dir, "agg_transaction"))


STATES_ABOVE_AVERAGE_BY_YEAR_SQL = """
WITH s AS (SELECT year, state, SUM(amount) AS amount FROM agg_transaction GROUP BY year, state),
     m AS (SELECT *, AVG(amount) OVER (PARTITION BY year) AS mean FROM s)
SELECT year, state, amount, CAST(amount / NULLIF(mean, 0) AS DOUBLE) AS ratio FROM m WHERE amount > mean
"""


def growth_tiers_by_district_df(map_transaction: DataFrame, **params) -> DataFrame:
    """Growth tier of every (state, district) by amount in y1 against y0."""
    return growth_tiers_frame(map_transaction, ["state", "district"], **params)


def growth_tiers_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_tiers_by_district_df(_t(spark, data_dir, "map_transaction"))


GROWTH_TIERS_BY_DISTRICT_SQL = """
WITH p AS (
  SELECT state, district,
         SUM(CASE WHEN year = 2020 THEN amount END) AS a0,
         SUM(CASE WHEN year = 2024 THEN amount END) AS a1
  FROM map_transaction WHERE year IN (2020, 2024) GROUP BY state, district)
SELECT state, district, CAST(ROUND(100.0 * (a1 - a0) / NULLIF(a0, 0), 1) AS DOUBLE) AS growth_pct,
       CASE WHEN (a1 - a0) / NULLIF(a0, 0) >= 5 THEN 'High Growth'
            WHEN (a1 - a0) / NULLIF(a0, 0) >= 2 THEN 'Moderate Growth'
            ELSE 'Low Growth' END AS growth_tier
FROM p
"""


def pincode_persistence_df(top_transaction: DataFrame) -> DataFrame:
    """For each listed pincode of a state: quarters listed, first and last
    appearance and summed amount.  Rows are first summed per quarter, so
    the first/last search runs over one row per pincode and quarter."""
    p = top_transaction.where(
        (F.col("level") == F.lit("pincode")) & F.col("entity").isNotNull()
    )
    per_q = p.groupBy("state", "entity", "year", "quarter").agg(F.sum("amount").alias("amount"))
    per = per_q.groupBy("state", "entity").agg(
        F.count(F.lit(1)).cast("bigint").alias("quarters"),
        F.min(F.struct("year", "quarter")).alias("__first"),
        F.max(F.struct("year", "quarter")).alias("__last"),
        F.sum("amount").alias("amount"),
    )
    return per.select(
        "state", "entity", "quarters",
        F.col("__first.year").alias("first_year"), F.col("__first.quarter").alias("first_quarter"),
        F.col("__last.year").alias("last_year"), F.col("__last.quarter").alias("last_quarter"),
        "amount",
    )


def pincode_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return pincode_persistence_df(_t(spark, data_dir, "top_transaction"))


PINCODE_PERSISTENCE_SQL = """
WITH p AS (SELECT * FROM top_transaction WHERE level = 'pincode' AND entity IS NOT NULL),
     g AS (SELECT state, entity, CAST(COUNT(DISTINCT {'y': year, 'q': quarter}) AS BIGINT) AS quarters,
                  MIN({'y': year, 'q': quarter}) AS f, MAX({'y': year, 'q': quarter}) AS l,
                  SUM(amount) AS amount
           FROM p GROUP BY state, entity)
SELECT state, entity, quarters, f.y AS first_year, f.q AS first_quarter,
       l.y AS last_year, l.q AS last_quarter, amount FROM g
"""


def brand_share_by_year_df(agg_user: DataFrame) -> DataFrame:
    """Each device brand's percent of the year's users (rows with a NULL brand
    count in the year's total and form their own group), to follow how device
    concentration moves."""
    per = agg_user.groupBy("year", "brand").agg(F.sum("count").alias("users"))
    totals = per.groupBy(F.col("year").alias("__year")).agg(F.sum("users").alias("__total"))
    return per.join(totals, F.col("year").eqNullSafe(F.col("__year"))).select(
        "year", "brand", F.col("users").cast("bigint").alias("users"),
        pct("users", "__total").alias("share_pct"),
    )


def brand_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_share_by_year_df(_t(spark, data_dir, "agg_user"))


BRAND_SHARE_BY_YEAR_SQL = """
WITH b AS (SELECT year, brand, SUM(count) AS users FROM agg_user GROUP BY year, brand)
SELECT year, brand, CAST(users AS BIGINT) AS users,
       CAST(100.0 * users / NULLIF(SUM(users) OVER (PARTITION BY year), 0) AS DOUBLE) AS share_pct
FROM b
"""


def district_concentration_by_state_df(map_transaction: DataFrame, k: int = 3) -> DataFrame:
    """Per state, the percent of its all-time district-table amount held by
    its k largest districts (ties to the smaller name); rows with a NULL
    district count in the total but are never among the k.  The k largest
    come from a ``row_number <= k`` filter (limited map-side) and the totals
    from an aggregation, so no task holds all districts of a large state."""
    per = map_transaction.groupBy("state", "district").agg(F.sum("amount").alias("amount"))
    totals = per.groupBy("state").agg(
        F.count("district").cast("bigint").alias("districts"),
        F.sum("amount").alias("total_amount"),
    )
    w = Window.partitionBy("state").orderBy(F.col("amount").desc(), F.col("district").asc())
    top = (
        per.where(F.col("district").isNotNull() & F.col("amount").isNotNull())
        .withColumn("__pos", F.row_number().over(w))
        .where(F.col("__pos") <= k)
        .groupBy("state")
        .agg(F.sum("amount").alias("__top"))
    )
    return totals.join(top, "state", "left").select(
        "state", "districts", "total_amount", pct("__top", "total_amount").alias("top_share_pct")
    )


def district_concentration_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_concentration_by_state_df(_t(spark, data_dir, "map_transaction"))


DISTRICT_CONCENTRATION_BY_STATE_SQL = """
WITH d AS (SELECT state, district, SUM(amount) AS amount FROM map_transaction GROUP BY state, district),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY state
                 ORDER BY (district IS NULL OR amount IS NULL), amount DESC, district) AS pos FROM d)
SELECT state, CAST(COUNT(district) AS BIGINT) AS districts, SUM(amount) AS total_amount,
       CAST(100.0 * SUM(CASE WHEN district IS NOT NULL AND amount IS NOT NULL AND pos <= 3 THEN amount END)
            / NULLIF(SUM(amount), 0) AS DOUBLE) AS top_share_pct
FROM r GROUP BY state
"""


def insurance_growth_by_state_df(agg_insurance: DataFrame) -> DataFrame:
    """Per state, yearly insurance amount and percent change from the state's
    previous year present, to 1 place."""
    return state_yoy_growth_df(agg_insurance)


def insurance_growth_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return insurance_growth_by_state_df(_t(spark, data_dir, "agg_insurance"))


INSURANCE_GROWTH_BY_STATE_SQL = STATE_YOY_GROWTH_SQL.replace("agg_transaction", "agg_insurance")


def pincode_share_of_district_df(top_transaction: DataFrame, pincode_directory: DataFrame) -> DataFrame:
    """Per listed district and quarter, the amount of its listed pincodes as a percent of
    the district's own top-list amount.  The lists differ, so it can exceed 100."""
    listed = (
        top_transaction.where("level in ('district', 'pincode') and entity is not null")
        .groupBy("level", "state", *PERIOD, "entity")
        .agg(F.sum("amount").alias("amount"))
    )
    places = pincode_directory.where("district is not null").select(
        "state", F.col("pincode").alias("entity"), "district"
    )
    pincodes = (
        listed.where("level = 'pincode'").join(places, ["state", "entity"])
        .groupBy("state", *PERIOD, "district")
        .agg(F.count(F.lit(1)).alias("pincodes"), F.sum("amount").alias("pincode_amount"))
    )
    districts = listed.where("level = 'district'").select(
        "state", *PERIOD, F.col("entity").alias("district"), F.col("amount").alias("district_amount")
    )
    return districts.join(pincodes, ["state", *PERIOD, "district"], "left").select(
        "state", *PERIOD, "district", F.coalesce("pincodes", F.lit(0)).alias("pincodes"),
        "pincode_amount", "district_amount", pct("pincode_amount", "district_amount").alias("share_pct"),
    )


def pincode_share_of_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return pincode_share_of_district_df(
        _t(spark, data_dir, "top_transaction"), _t(spark, data_dir, "pincode_directory")
    )


PINCODE_SHARE_OF_DISTRICT_SQL = """
WITH p AS (SELECT t.state, t.year, t.quarter, d.district, COUNT(DISTINCT t.entity) AS pincodes,
                  SUM(t.amount) AS amount
           FROM top_transaction t JOIN pincode_directory d ON d.state = t.state AND d.pincode = t.entity
           WHERE t.level = 'pincode' AND d.district IS NOT NULL GROUP BY ALL)
SELECT t.state, t.year, t.quarter, t.entity, COALESCE(ANY_VALUE(p.pincodes), 0), ANY_VALUE(p.amount),
       SUM(t.amount), 100 * ANY_VALUE(p.amount) / NULLIF(SUM(t.amount), 0)
FROM top_transaction t LEFT JOIN p
  ON p.state = t.state AND p.year = t.year AND p.quarter = t.quarter AND p.district = t.entity
WHERE t.level = 'district' AND t.entity IS NOT NULL GROUP BY t.state, t.year, t.quarter, t.entity
"""


def insurance_penetration_by_district_rank_df(
    map_transaction: DataFrame, map_insurance: DataFrame, k: int = 3
) -> DataFrame:
    """Per state, insurance as a percent of transaction amount in its k largest districts
    (ties included) and in the rest, rows without a district among them."""

    def summed(table: DataFrame, amount: str) -> DataFrame:
        return table.groupBy("state", canonical_district("district").alias("name")).agg(
            F.sum("amount").alias(amount)
        )

    tx = summed(map_transaction, "tx").withColumn("paying", F.lit(True))
    volume = F.when(F.col("name").isNotNull(), F.col("tx"))
    place = F.rank().over(Window.partitionBy("state").orderBy(volume.desc_nulls_last()))
    tx = tx.withColumn("large", volume.isNotNull() & (place <= k))
    both = full_outer_on(tx, summed(map_insurance, "insured"), ["state", "name"], null_safe=["name"])

    def share(part: str) -> Column:
        of = [F.sum(F.when(F.expr(part), F.col(c))) for c in ("insured", "tx")]
        return pct(*of)

    return (
        both.groupBy("state")
        .agg(
            F.sum("tx").alias("tx_amount"),
            share("large").alias("largest_pct"),
            share("not coalesce(large, false)").alias("rest_pct"),
            F.max("paying").alias("paying"),
        )
        .where("paying")
        .drop("paying")
    )


def insurance_penetration_by_district_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return insurance_penetration_by_district_rank_df(
        _t(spark, data_dir, "map_transaction"), _t(spark, data_dir, "map_insurance")
    )


INSURANCE_PENETRATION_BY_DISTRICT_RANK_SQL = r"""
WITH rows AS (
  SELECT state, regexp_replace(lower(trim(district, ' ')), ' district$', '') AS name, amount AS tx,
         NULL AS ins, 1 AS paying FROM map_transaction
  UNION ALL
  SELECT state, regexp_replace(lower(trim(district, ' ')), ' district$', ''), NULL, amount, 0
  FROM map_insurance),
volumes AS (SELECT state, name, SUM(tx) AS volume FROM rows WHERE name IS NOT NULL GROUP BY ALL
            HAVING SUM(tx) IS NOT NULL),
large AS (SELECT state, name FROM volumes v WHERE
          (SELECT COUNT(*) FROM volumes w WHERE w.state = v.state AND w.volume > v.volume) < 3)
SELECT r.state, SUM(tx),
       100 * SUM(ins) FILTER (l.name IS NOT NULL) / NULLIF(SUM(tx) FILTER (l.name IS NOT NULL), 0),
       100 * SUM(ins) FILTER (l.name IS NULL) / NULLIF(SUM(tx) FILTER (l.name IS NULL), 0)
FROM rows r LEFT JOIN large l ON l.state = r.state AND l.name = r.name
GROUP BY r.state HAVING MAX(paying) = 1
"""
