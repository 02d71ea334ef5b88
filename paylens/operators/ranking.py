"""Ranking.

``rank_within`` ranks inside groups; ties share a rank
and NULL measures rank after all others.  Followed by a filter such as
``rank <= k``, Spark adds a map-side ``WindowGroupLimit``, so a large group
never reaches one task whole; ``rank_desc`` ranks every row of groups of any
size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.session import shared_root


def rank_within(partition: list[str], measure: str) -> Column:
    """1 + the number of rows of the group with a strictly greater measure."""
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_last())
    return F.rank().over(w)


def top_share_pct(per_key: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """One row: percent of the total ``measure`` held by the first ``k`` keys
    (measure descending, key ascending), rounded half to even to one place;
    NULL when the total is 0.  Both sums are scalar subqueries over the
    per-key frame, so nothing is collected to the driver."""
    top = (
        per_key.orderBy(F.col(measure).desc(), F.col(key).asc())
        .limit(k)
        .agg(F.sum(measure))
        .scalar()
    )
    return per_key.agg(F.sum(measure).alias("__total")).select(
        F.bround(F.try_divide(F.lit(100.0) * top, F.col("__total").cast("double")), 1).alias(
            "top_share_pct"
        )
    )


def rank_desc(df: DataFrame, group: list[str], measure: str, name: str) -> DataFrame:
    """Add ``name`` = rank() over (partition by group, order by measure
    descending, NULLs last), without putting a whole group in one task.

    Rows are range-partitioned on (group, measure), which keeps equal keys in
    one partition and orders partitions by key; the split is checkpointed so
    both uses below see the same partitions.  Each row's rank is its rank
    inside its partition plus the number of rows of its group in earlier
    partitions, taken from a table of per-partition counts (at most
    partitions x groups rows).
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(measure).desc_nulls_last()
    shared_root(spark)
    ranged = (
        df.repartitionByRange(n, *group, order)
        .withColumn("__pid", F.spark_partition_id())
        .checkpoint()
    )
    local = ranged.withColumn(
        "__local", F.rank().over(Window.partitionBy("__pid", *group).orderBy(order))
    )
    before = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("__pid", *group)
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(
            F.col("__pid").alias("__opid"),
            *[F.col(g).alias(f"__o_{g}") for g in group],
            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        )
    )
    cond = F.col("__pid") == F.col("__opid")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__o_{g}"))
    joined = local.join(offsets, cond)
    return joined.select(
        *df.columns, (F.col("__offset") + F.col("__local")).cast("int").alias(name)
    )
