"""Schemas of the nine flat tables and of the JSON documents they come from.

Every table starts with ``state, year, quarter``.  Counts are 64-bit
integers, money and shares are doubles.  The document schemas list only the
lists the flatteners read; anything else in a document is ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY_FIELDS = [
    T.StructField("state", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.StringType()),
]


def _table(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(KEY_FIELDS + [T.StructField(n, t) for n, t in fields])


_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "agg_transaction": _table(("transaction_type", _S), ("count", _L), ("amount", _D)),
    "agg_user": _table(("brand", _S), ("count", _L), ("percentage", _D)),
    "agg_insurance": _table(("transaction_type", _S), ("count", _L), ("amount", _D)),
    "map_transaction": _table(("district", _S), ("metric_type", _S), ("count", _L), ("amount", _D)),
    "map_user": _table(("district", _S), ("registered_users", _L), ("app_opens", _L)),
    "map_insurance": _table(("district", _S), ("metric_type", _S), ("count", _L), ("amount", _D)),
    "top_transaction": _table(
        ("level", _S), ("entity", _S), ("metric_type", _S), ("count", _L), ("amount", _D)
    ),
    "top_user": _table(("level", _S), ("entity", _S), ("registered_users", _L)),
    "top_insurance": _table(
        ("level", _S), ("entity", _S), ("metric_type", _S), ("count", _L), ("amount", _D)
    ),
}

# The nine tables in load order.
TABLES: list[str] = list(TABLE_SCHEMAS)

# Folder of each table's documents in the delivery tree.
DATASET_OF_TABLE: dict[str, str] = {
    "agg_transaction": "aggregated/transaction",
    "agg_user": "aggregated/user",
    "agg_insurance": "aggregated/insurance",
    "map_transaction": "map/transaction/hover",
    "map_user": "map/user/hover",
    "map_insurance": "map/insurance/hover",
    "top_transaction": "top/transaction",
    "top_user": "top/user",
    "top_insurance": "top/insurance",
}
TABLE_OF_DATASET: dict[str, str] = {v: k for k, v in DATASET_OF_TABLE.items()}

# Document shapes, as DDL for from_json.  Each document is {"data": {...}}.
# Lists stay JSON text here, so that the flatteners read each element by itself.
_LEVEL_LISTS = "data struct<states: array<string>, districts: array<string>, pincodes: array<string>>"

DOC_SCHEMAS: dict[str, str] = {
    "aggregated": "data struct<transactionData: array<string>>",
    "aggregated_user": "data struct<usersByDevice: array<string>>",
    "map": "data struct<hoverDataList: array<string>>",
    "map_user": "data struct<hoverData: map<string, string>>",
    "top": _LEVEL_LISTS,
    "top_user": _LEVEL_LISTS,
}

# Shape of each table's documents.
SHAPE_OF_TABLE: dict[str, str] = {
    "agg_transaction": "aggregated",
    "agg_user": "aggregated_user",
    "agg_insurance": "aggregated",
    "map_transaction": "map",
    "map_user": "map_user",
    "map_insurance": "map",
    "top_transaction": "top",
    "top_user": "top_user",
    "top_insurance": "top",
}

FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)


def register_dataset(
    table: str,
    folder: str,
    table_schema: T.StructType,
    shape: str,
    doc_schema: str | None = None,
) -> None:
    """Add a dataset: documents under ``folder`` flatten into ``table``.

    ``shape`` names a row builder (an existing one, or one added with
    ``paylens.operators.flatten.register_shape``); ``doc_schema`` is the DDL of
    its documents when the shape is new.  Every loader (current files,
    quarantine, flattening, full load, upserts, streaming) then handles the
    new table like the nine built-in ones.
    """
    if doc_schema is not None:
        DOC_SCHEMAS[shape] = doc_schema
    if shape not in DOC_SCHEMAS:
        raise ValueError(f"unknown document shape {shape!r}")
    TABLE_SCHEMAS[table] = T.StructType(list(table_schema.fields))
    if table not in TABLES:
        TABLES.append(table)
    DATASET_OF_TABLE[table] = folder
    TABLE_OF_DATASET[folder] = table
    SHAPE_OF_TABLE[table] = shape
