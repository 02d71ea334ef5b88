"""Column expressions shared by the jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from paylens.functions.jsonstrict import body_text, with_reject_reason
from paylens.functions.numeric import (
    as_count,
    nan_to_null,
    pct,
    pct_change,
    ratio,
    round_half_even,
    round_half_up,
    sum_or_zero,
)
from paylens.functions.feedpath import path_parts
from paylens.functions.text import canonical_district

__all__ = [
    "as_count",
    "body_text",
    "canonical_district",
    "nan_to_null",
    "path_parts",
    "pct",
    "pct_change",
    "ratio",
    "round_half_even",
    "round_half_up",
    "sum_or_zero",
    "with_reject_reason",
]
