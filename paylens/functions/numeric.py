"""Numeric helpers: null-safe ratios, the two rounding rules and leaf cleaning.

SQL reports round halves away from zero (``round``); reports that follow
pandas round halves to even (``bround``).  Division never raises: a zero or
NULL divisor gives NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nan_to_null(x: Column | str) -> Column:
    """NaN becomes NULL; JSON documents use NaN for a missing figure."""
    c = _c(x)
    return F.when(~F.isnan(c), c)


def as_count(x: Column | str) -> Column:
    """A parsed double as BIGINT when it is integral (``12.0`` gives 12).

    NaN, infinities and fractional values are not counts and give NULL.
    """
    c = _c(x)
    return F.when(
        (~F.isnan(c)) & (F.abs(c) < F.lit(9.2e18)) & (c == F.floor(c)), c.cast("bigint")
    )


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """100 * num / den; NULL when either is NULL or den is 0."""
    return F.try_divide(F.lit(100.0) * _c(num), _c(den).cast("double"))


def pct_change(cur: Column | str, prev: Column | str) -> Column:
    """100 * (cur - prev) / prev; NULL for a NULL or zero base."""
    return pct(_c(cur) - _c(prev), prev)


def round_half_up(x: Column | str, places: int) -> Column:
    return F.round(_c(x), places)


def round_half_even(x: Column | str, places: int) -> Column:
    return F.bround(_c(x), places)


def sum_or_zero(x: Column | str) -> Column:
    """Sum that treats an all-NULL group as 0 (pandas semantics)."""
    return F.coalesce(F.sum(_c(x)), F.lit(0))
