"""Joins of aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_outer_on(
    left: DataFrame, right: DataFrame, keys: list[str], null_safe: list[str] | None = None
) -> DataFrame:
    """Full outer join of two frames on ``keys``, one key column each.

    Keys listed in ``null_safe`` match NULL to NULL (a NULL district is a
    group of its own).  Both sides are meant to be aggregates with one row
    per key, so the join is one-to-one.
    """
    null_safe = null_safe or []
    r = right.select([F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"]) if k in null_safe else (left[k] == r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    j = left.join(r, cond, "full")
    others = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return j.select(*[F.coalesce(left[k], r[f"__r_{k}"]).alias(k) for k in keys], *others)
