"""Period-over-period change along an ordered series.

Growth always compares a row with the previous row present in its series;
calendar gaps are not filled.  Series are aggregated first (one row per
period), so the window that orders them holds few rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from paylens.functions.numeric import pct_change


def previous(measure: str, partition: list[str], order: list[str]) -> Column:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.lag(measure).over(w)


def change_pct(measure: str, partition: list[str], order: list[str]) -> Column:
    """100 * (x - prev) / prev, NULL for the first row and a zero/NULL base."""
    return pct_change(F.col(measure), previous(measure, partition, order))


def ratio_change_pct(measure: str, partition: list[str], order: list[str]) -> Column:
    """100 * (x / prev - 1), as pandas' ``pct_change`` computes it."""
    prev = previous(measure, partition, order)
    return F.lit(100.0) * (F.try_divide(F.col(measure).cast("double"), prev.cast("double")) - 1)
