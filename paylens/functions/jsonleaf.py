"""Typed values of JSON leaves held as VARIANT; a leaf of another type is NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.numeric import as_count, nan_to_null


def _is_number(leaf: Column) -> Column:
    return F.schema_of_variant(leaf).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")


def number_leaf(leaf: Column) -> Column:
    """A JSON number as DOUBLE; NaN is NULL."""
    return F.when(_is_number(leaf), nan_to_null(F.try_variant_get(leaf, "$", "double")))


def count_leaf(leaf: Column) -> Column:
    """An integral JSON number as BIGINT, exact for whole numbers of any size that fits."""
    whole = F.schema_of_variant(leaf) == "BIGINT"
    return F.when(whole, F.try_variant_get(leaf, "$", "bigint")).otherwise(
        as_count(number_leaf(leaf))
    )


def text_leaf(leaf: Column) -> Column:
    """A JSON string."""
    return F.when(F.schema_of_variant(leaf) == "STRING", F.try_variant_get(leaf, "$", "string"))


def name_leaf(leaf: Column) -> Column:
    """A JSON string, or the digits of a JSON number, as names such as pincodes come in both."""
    return F.when(_is_number(leaf), F.try_variant_get(leaf, "$", "string")).otherwise(
        text_leaf(leaf)
    )
