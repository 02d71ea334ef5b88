"""Document flatteners: one row per leaf record of each document shape.

Each flattener takes documents ``state, year, quarter, text`` (the text being
one strict JSON object) and returns the table's columns.  A document becomes
its rows in a single ``inline`` generator over an array built with higher-order
functions, so there is no intermediate exploded row and no shuffle.

Rules shared by all shapes: a missing, null or empty list gives no rows; a null
element, or one that is not an object, is skipped and its neighbours stay; a
missing leaf, NaN, or a leaf of the wrong JSON type is NULL; an integral number
such as ``12.0`` is a count; a repeated key keeps its last value.  Leaves are read
as VARIANT, which keeps the type they have in the document and every digit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.jsonleaf import count_leaf, name_leaf, number_leaf, text_leaf
from paylens.functions.jsonstrict import STRICT_JSON_OPTIONS
from paylens.schemas import DOC_SCHEMAS, SHAPE_OF_TABLE, TABLE_SCHEMAS

KEYS = ["state", "year", "quarter"]

METRIC = "type variant, count variant, amount variant"


def _records(items: Column, schema: str) -> Column:
    """The objects among a list's elements, each parsed with ``schema``."""
    objects = F.filter(items, lambda e: e.startswith("{"))
    return F.transform(objects, lambda e: F.from_json(e, schema, STRICT_JSON_OPTIONS))


def _nested(outer: Column, rows: Callable[[Column], Column]) -> Column:
    """All rows that ``rows`` makes of the elements of ``outer``, in one array."""
    return F.flatten(F.array_compact(F.transform(outer, rows)))


def _payment_rows(data: Column) -> Column:
    return _nested(
        _records(data["transactionData"], "name variant, paymentInstruments array<string>"),
        lambda t: F.transform(
            _records(t["paymentInstruments"], "count variant, amount variant"),
            lambda p: F.struct(
                text_leaf(t["name"]).alias("transaction_type"),
                count_leaf(p["count"]).alias("count"),
                number_leaf(p["amount"]).alias("amount"),
            ),
        ),
    )


def _brand_rows(data: Column) -> Column:
    return F.transform(
        _records(data["usersByDevice"], "brand variant, count variant, percentage variant"),
        lambda u: F.struct(
            text_leaf(u["brand"]).alias("brand"),
            count_leaf(u["count"]).alias("count"),
            number_leaf(u["percentage"]).alias("percentage"),
        ),
    )


def _district_metric_rows(data: Column) -> Column:
    return _nested(
        _records(data["hoverDataList"], "name variant, metric array<string>"),
        lambda d: F.transform(
            _records(d["metric"], METRIC),
            lambda m: F.struct(
                text_leaf(d["name"]).alias("district"),
                text_leaf(m["type"]).alias("metric_type"),
                count_leaf(m["count"]).alias("count"),
                number_leaf(m["amount"]).alias("amount"),
            ),
        ),
    )


def _district_user_rows(data: Column) -> Column:
    # A key repeated inside one object keeps only its last entry; an entry
    # whose value is null or no object is skipped.
    keys = F.map_keys(data["hoverData"])
    last = F.filter(
        F.map_entries(data["hoverData"]),
        lambda e, i: e["value"].startswith("{")
        & ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]),
    )
    users = F.transform(
        last,
        lambda e: F.struct(
            e["key"].alias("district"),
            F.from_json(
                e["value"], "registeredUsers variant, appOpens variant", STRICT_JSON_OPTIONS
            ).alias("leaf"),
        ),
    )
    return F.transform(
        users,
        lambda u: F.struct(
            u["district"].alias("district"),
            count_leaf(u["leaf"]["registeredUsers"]).alias("registered_users"),
            count_leaf(u["leaf"]["appOpens"]).alias("app_opens"),
        ),
    )


LEVELS = [("states", "state"), ("districts", "district"), ("pincodes", "pincode")]


def _stack_levels(data: Column, schema: str, make: Callable[[str, Column], Column]) -> Column:
    def tagged(tag: str) -> Callable[[Column], Column]:
        # transform() passes the index to a two-argument function, so the
        # level tag is bound here rather than as a default argument.
        return lambda e: make(tag, e)

    levels = [F.transform(_records(data[field], schema), tagged(tag)) for field, tag in LEVELS]
    return F.flatten(F.array_compact(F.array(*levels)))


def _top_rows(data: Column) -> Column:
    def make(tag: str, e: Column) -> Column:
        return F.struct(
            F.lit(tag).alias("level"),
            F.coalesce(
                F.nullif(name_leaf(e["entityName"]), F.lit("")), name_leaf(e["name"])
            ).alias("entity"),
            text_leaf(e["metric"]["type"]).alias("metric_type"),
            count_leaf(e["metric"]["count"]).alias("count"),
            number_leaf(e["metric"]["amount"]).alias("amount"),
        )

    return _stack_levels(
        data, f"entityName variant, name variant, metric struct<{METRIC}>", make
    )


def _top_user_rows(data: Column) -> Column:
    def make(tag: str, e: Column) -> Column:
        return F.struct(
            F.lit(tag).alias("level"),
            name_leaf(e["name"]).alias("entity"),
            count_leaf(e["registeredUsers"]).alias("registered_users"),
        )

    return _stack_levels(data, "name variant, registeredUsers variant", make)


ROW_BUILDERS: dict[str, Callable[[Column], Column]] = {
    "aggregated": _payment_rows,
    "aggregated_user": _brand_rows,
    "map": _district_metric_rows,
    "map_user": _district_user_rows,
    "top": _top_rows,
    "top_user": _top_user_rows,
}


def parse_document(text: Column, shape: str) -> Column:
    """The typed ``data`` struct of a document of the given shape."""
    return F.from_json(text, DOC_SCHEMAS[shape], STRICT_JSON_OPTIONS)["data"]


def document_total(text: Column, table: str, measure: str) -> Column:
    """Sum of ``measure`` over the distinct rows of one document; NULL without values."""
    shape = SHAPE_OF_TABLE[table]
    rows = F.array_distinct(ROW_BUILDERS[shape](parse_document(text, shape)))
    values = F.array_compact(F.transform(rows, lambda r: r[measure]))
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda a, v: a + v))


def flatten_documents(docs: DataFrame, table: str, extra: list[str] | None = None) -> DataFrame:
    """Rows of ``table`` from documents ``state, year, quarter, text``.

    ``extra`` names further document columns (such as ``path``) to carry onto
    every row.  No deduplication happens here.
    """
    shape = SHAPE_OF_TABLE[table]
    extra = extra or []
    rows = ROW_BUILDERS[shape](parse_document(F.col("text"), shape))
    schema = TABLE_SCHEMAS[table]
    out = docs.select(*KEYS, *extra, F.inline(rows))
    return out.select(
        *extra, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def register_shape(shape: str, doc_schema: str, rows: Callable[[Column], Column]) -> None:
    """Add a document shape: ``doc_schema`` is the DDL of the document (with
    a top-level ``data`` field) and ``rows(data)`` returns an array of structs
    whose fields are the table's columns after ``state, year, quarter``."""
    DOC_SCHEMAS[shape] = doc_schema
    ROW_BUILDERS[shape] = rows
