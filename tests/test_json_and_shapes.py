"""Strict JSON checks and the six document shapes on small documents.

All bodies here are made up for the test, including the damaged ones."""

import json


from paylens.functions.jsonstrict import with_reject_reason
from paylens.operators.flatten import flatten_documents
from paylens.functions.feedpath import path_parts

BODIES = [
    '{"data":{"x":[{"count":12,"amount":1.5},{"count":"12","amount":NaN}]}}',
    '{"a":1} junk', '{"a":1}{"b":2}', "{'a':1}", '﻿{"a":1}', '[1,2]', 'null', '5', '"s"',
    '"{s}"', '', '   ', '{}', '{"data":null}', '{"a":1},"z":1', '{"a":1}\n', '{"a":1,"a":2}',
    '{"a":1}]', '{"a":1', '{"a":1},5', '{"a":1},true', '{"data":5}', '{"a":Infinity}',
    '{"a":1}}garbage', '{"a":1},{"b":2}', '{"a":"\\u00e9"}', '{"a":1e400}', '{"a":1} // c',
    '\t{"a":[]}\r\n', '{"a":01}', '{"a":"tab\there"}', '{"a":-}', '{"a":[1,]}', '{"a":1,}',
    '<html><body>503</body></html>', '{"a":1,"eof":true}', '{"doc":1}',
    '{"a":1},"eof":true}',
]


def python_reason(raw: bytes):
    if not raw:
        return "empty"
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        doc = json.loads(text)
    except json.JSONDecodeError:
        return "bad_json"
    return None if isinstance(doc, dict) else "not_object"


def test_reject_reasons_match_python_json(spark):
    raws = [b.encode("utf-8") for b in BODIES] + [b"\xff\xfe{}", b'{"a":"\xc3"}']
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "i int, body binary")
    got = dict(with_reject_reason(df).select("i", "reason").collect())
    for i, raw in enumerate(raws):
        assert got[i] == python_reason(raw), raw


def test_path_parts(spark):
    paths = [
        "map/user/hover/country/mainland/state/dukoni-&-tal/2021/3.json",
        "aggregated/transaction/country/x/state/a b/draft/1.json",
        "aggregated/transaction/country/x/state/a+b/2020/notes.json",
        "aggregated/transaction/country/x/state/a/2020/1.json.bak",
        "aggregated/transaction/country/x/state/a/2020/1.md",
        "aggregated/transaction/country/x/state/2020/1.json",
        "aggregated/transaction/country/x/state/a/b/2020/1.json",
        "aggregated/other/country/x/state/a/2020/1.json",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    parts = path_parts("path")
    got = [tuple(r) for r in df.select(*[parts[k] for k in ("dataset", "state", "year", "quarter")]).collect()]
    assert got == [
        ("map/user/hover", "dukoni-&-tal", 2021, "3"),
        ("aggregated/transaction", "a b", None, "1"),
        ("aggregated/transaction", "a+b", 2020, "notes"),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, None, None),
    ]


def _flat(spark, table, doc):
    df = spark.createDataFrame([("s", 2020, "1", doc)], "state string, year int, quarter string, text string")
    return [tuple(r)[3:] for r in flatten_documents(df, table).collect()]


def test_aggregated_transaction_shape(spark):
    doc = """{"data": {"transactionData": [
      {"name": "p2p", "paymentInstruments": [
        {"type": "A", "count": 2, "amount": 60.0}, {"type": "B", "count": 2.0, "amount": 60.0}]},
      {"name": "bills", "paymentInstruments": [{"count": 1}, null]},
      {"name": "gifts", "paymentInstruments": [{"count": "7", "amount": NaN}]},
      {"name": "other", "paymentInstruments": null}, null]}}"""
    rows = _flat(spark, "agg_transaction", doc)
    assert sorted(rows, key=str) == sorted(
        [("p2p", 2, 60.0), ("p2p", 2, 60.0), ("bills", 1, None), ("gifts", None, None)], key=str
    )


def test_aggregated_user_shape(spark):
    doc = '{"data": {"usersByDevice": [{"brand": "acme", "count": 30, "percentage": 0.75}, {"count": 10, "percentage": 0.25}]}}'
    assert _flat(spark, "agg_user", doc) == [("acme", 30, 0.75), (None, 10, 0.25)]
    assert _flat(spark, "agg_user", '{"data": {"usersByDevice": null}}') == []


def test_map_shape_counts_need_64_bits(spark):
    doc = """{"data": {"hoverDataList": [
      {"name": "north", "metric": [{"type": "TOTAL", "count": 3000000000, "amount": 1.5e12}]},
      {"name": "south", "metric": []}]}}"""
    assert _flat(spark, "map_transaction", doc) == [("north", "TOTAL", 3000000000, 1.5e12)]


def test_map_user_repeated_key_keeps_last_and_skips_null(spark):
    doc = """{"data": {"hoverData": {
      "north": {"registeredUsers": 1, "appOpens": 1},
      "south": {"registeredUsers": 5},
      "gone": null,
      "east": {"registeredUsers": 3},
      "north": {"registeredUsers": 10, "appOpens": 40},
      "east": null}}}"""
    assert sorted(_flat(spark, "map_user", doc), key=str) == sorted(
        [("north", 10, 40), ("south", 5, None)], key=str
    )


def test_top_shape_entity_fallback_and_levels(spark):
    doc = """{"data": {"states": null,
      "districts": [
        {"entityName": "north", "metric": {"type": "TOTAL", "count": 4, "amount": 80.0}},
        {"entityName": "", "name": "south"}],
      "pincodes": [{"entityName": 100001, "metric": {"type": "TOTAL", "count": 1, "amount": 9}}]}}"""
    assert _flat(spark, "top_transaction", doc) == [
        ("district", "north", "TOTAL", 4, 80.0),
        ("district", "south", None, None, None),
        ("pincode", "100001", "TOTAL", 1, 9.0),
    ]


def test_top_user_shape_uses_name_only(spark):
    doc = """{"data": {"states": [{"name": "alpha", "registeredUsers": 20}],
      "districts": [{"entityName": "north", "registeredUsers": 7}],
      "pincodes": [{"name": "000123", "registeredUsers": 3}]}}"""
    assert _flat(spark, "top_user", doc) == [
        ("state", "alpha", 20), ("district", None, 7), ("pincode", "000123", 3)
    ]


def test_leaves_keep_their_json_type(spark):
    doc = """{"data": {"transactionData": [5, "x", [1],
      {"name": "big", "paymentInstruments": [7, {"count": 9007199254740993, "amount": 0.1}]},
      {"name": 5, "paymentInstruments": [{"count": 1, "count": "x", "amount": "3"}]},
      {"name": {"x": 1, "x": 2}, "paymentInstruments": [{"count": 1.5, "amount": 2}]},
      {"name": true, "paymentInstruments": [{"count": 1e3, "amount": true}]},
      {"name": "huge", "paymentInstruments": [{"count": 12345678901234567890}]},
      {"name": "none", "paymentInstruments": 5}]}}"""
    assert _flat(spark, "agg_transaction", doc) == [
        ("big", 9007199254740993, 0.1), (None, None, None), (None, None, 2.0), (None, 1000, None),
        ("huge", None, None),
    ]


def test_stray_values_keep_their_neighbours(spark):
    users = '{"data": {"hoverData": {"north": 5, "south": {"registeredUsers": 4, "appOpens": "1"}, "east": []}}}'
    assert _flat(spark, "map_user", users) == [("south", 4, None)]
    top = """{"data": {"states": 3, "pincodes": [{"name": 1000001, "metric": 5}, 9],
      "districts": [{"entityName": true, "name": "north", "metric": {"type": 1, "count": 2}}]}}"""
    assert _flat(spark, "top_transaction", top) == [
        ("district", "north", None, 2, None), ("pincode", "1000001", None, None, None)
    ]
    hover = '{"data": {"hoverDataList": [{"name": 8, "metric": [null, 1, {"type": false, "count": 1}]}, 6]}}'
    assert _flat(spark, "map_transaction", hover) == [(None, None, 1, None)]
