"""Plain-Python statements of the load rules, used as brute-force checks
on small inputs.  They read every delivery with the standard json module."""

from __future__ import annotations

import json
import math
import re

DATASETS = [
    "aggregated/transaction", "aggregated/user", "aggregated/insurance",
    "map/transaction/hover", "map/user/hover", "map/insurance/hover",
    "top/transaction", "top/user", "top/insurance",
]
TABLE_DATASET = {
    "agg_transaction": "aggregated/transaction", "agg_user": "aggregated/user",
    "agg_insurance": "aggregated/insurance", "map_transaction": "map/transaction/hover",
    "map_user": "map/user/hover", "map_insurance": "map/insurance/hover",
    "top_transaction": "top/transaction", "top_user": "top/user", "top_insurance": "top/insurance",
}
PATH_RE = re.compile(
    "^(" + "|".join(re.escape(d) for d in DATASETS) + r")/country/([^/]+)/state/([^/]+)/([^/]+)/([^/]+)\.json$"
)


def parse_path(path):
    m = PATH_RE.match(path)
    if not m:
        return None
    y = m.group(4)
    year = int(y) if y.isdigit() and int(y) < 2**31 else None
    return m.group(1), m.group(3), year, m.group(5)


def reason(body: bytes):
    if len(body) == 0:
        return "empty"
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        doc = json.loads(text)
    except json.JSONDecodeError:
        return "bad_json"
    return None if isinstance(doc, dict) else "not_object"


def current(feed_rows):
    """feed_rows: iterable of (file_id, path, received_at, body)."""
    by_path = {}
    for fid, path, rec, body in feed_rows:
        if parse_path(path) is None:
            continue
        by_path.setdefault(path, {})[fid] = (rec, body)
    out = {}
    for path, dels in by_path.items():
        fid = max(dels, key=lambda f: (dels[f][0], f))
        out[path] = (fid, dels[fid][0], dels[fid][1], len(dels))
    return out


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return float(v)


def _count(v):
    f = _num(v)
    if f is None or math.isinf(f) or f != math.floor(f):
        return None
    return int(v) if isinstance(v, int) else int(f)


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _get(d, k):
    return d.get(k) if isinstance(d, dict) else None


def _items(v):
    return [x for x in v if isinstance(x, dict)] if isinstance(v, list) else []


def flatten(table, doc):
    data = _get(doc, "data")
    rows = []
    if table in ("agg_transaction", "agg_insurance"):
        for t in _items(_get(data, "transactionData")):
            for p in _items(t.get("paymentInstruments")):
                rows.append((_text(t.get("name")), _count(p.get("count")), _num(p.get("amount"))))
    elif table == "agg_user":
        for u in _items(_get(data, "usersByDevice")):
            rows.append((_text(u.get("brand")), _count(u.get("count")), _num(u.get("percentage"))))
    elif table in ("map_transaction", "map_insurance"):
        for d in _items(_get(data, "hoverDataList")):
            for m in _items(d.get("metric")):
                rows.append((_text(d.get("name")), _text(m.get("type")), _count(m.get("count")),
                             _num(m.get("amount"))))
    elif table == "map_user":
        hover = _get(data, "hoverData")
        if isinstance(hover, dict):
            for k, v in hover.items():
                if isinstance(v, dict):
                    rows.append((k, _count(v.get("registeredUsers")), _count(v.get("appOpens"))))
    else:
        for field, tag in (("states", "state"), ("districts", "district"), ("pincodes", "pincode")):
            for e in _items(_get(data, field)):
                if table == "top_user":
                    rows.append((tag, _text(e.get("name")), _count(e.get("registeredUsers"))))
                else:
                    en = _text(e.get("entityName"))
                    entity = en if en not in (None, "") else _text(e.get("name"))
                    m = e.get("metric") if isinstance(e.get("metric"), dict) else {}
                    rows.append((tag, entity, _text(m.get("type")), _count(m.get("count")),
                                 _num(m.get("amount"))))
    return rows


def load_table(feed_rows, table):
    """Rows of a table (with keys) before and after whole-row dedup."""
    extracted = []
    for path, (fid, rec, body, n) in current(feed_rows).items():
        ds, state, year, quarter = parse_path(path)
        if ds != TABLE_DATASET[table] or reason(body) is not None:
            continue
        doc = json.loads(body.decode("utf-8"))
        extracted += [(state, year, quarter) + r for r in flatten(table, doc)]
    return extracted, set(extracted)
