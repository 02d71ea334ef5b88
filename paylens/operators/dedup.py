"""Whole-row deduplication.

Rows equal in every column, NULLs comparing equal, are kept once.  Spark plans
``dropDuplicates()`` as a hash aggregate with map-side partial aggregation, so
a row repeated millions of times is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def dedup_rows(df: DataFrame) -> DataFrame:
    return df.dropDuplicates()

