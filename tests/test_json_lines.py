"""Raw JSON text parsing, contract validation and drift, against a plain-Python reading."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from orderlake.sources.json_lines import read_json_records, schema_drift, unparseable_lines, validate_records
from orderlake.sources.tables import read_raw_lines

FIELDS = ("order_id", "store_id", "system", "drink", "quantity", "price", "timestamp", "customer_id")

# Made-up raw lines for this test, many deliberately malformed.
LINES = [
    '{"order_id": "a", "store_id": "S", "system": "POS", "drink": "Latte", "quantity": 2, "price": 3.5, "timestamp": "2025-09-01T10:00:00", "customer_id": "customer_1"}',
    '﻿{"order_id":"bom","store_id":"S","system":"IOS","drink":"Mocha","quantity":1,"price":2,"timestamp":"t","customer_id":"c"}',
    '[{"order_id": "x1", "quantity": "2"}, 7, {"order_id": "x2", "quantity": 2.7, "price": "1"}, null, {"order_id": "x3", "quantity": 3000000000, "price": {"v": 1}}]',
    '{"order_id": "t", "store_id": "S", "quantity": 2.0, "price": 1e2, "extra": [1, 2], "app_version": "1.2"}',
    '{"order_id": "trunc", "store_id": "S", "quan',
    "",
    "   ",
    "null",
    "42",
    '"just text"',
    '{"order_id": null, "store_id": "", "system": true, "drink": "Café au Lait", "quantity": -5, "price": -1.25, "timestamp": "2025-09-01T10:00:00Z", "customer_id": "customer_0", "note": "ünïcødé ☕"}',
    '{"order_id": "a", "store_id": "S", "system": "POS", "drink": "Latte", "quantity": 2, "price": 3.5, "timestamp": "2025-09-01T10:00:00", "customer_id": "customer_1"}',
    "[]",
    '{"order_id": "big", "quantity": 2147483648, "price": 0}',
    '{"order_id": "neg", "quantity": -2147483648, "price": 0}',
]


def _records_py(lines):
    out = []
    for i, line in enumerate(lines):
        t = line[1:] if line.startswith("﻿") else line
        try:
            v = json.loads(t)
        except ValueError:
            continue
        if isinstance(v, dict):
            out.append((i + 1, 0, v))
        elif isinstance(v, list):
            out += [(i + 1, j + 1, e) for j, e in enumerate(v) if isinstance(e, dict)]
    return out


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _typed(o):
    vals = []
    for f in FIELDS:
        v = o.get(f)
        if f == "quantity":
            vals.append(v if _is_int(v) and -(2**31) <= v < 2**31 else None)
        elif f == "price":
            vals.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
        else:
            vals.append(v if isinstance(v, str) else None)
    return tuple(vals)


def _jtype(v, raw_is_int):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "integer" if raw_is_int else "number"


@pytest.fixture()
def lines_df(spark):
    return spark.createDataFrame([("f.json", i + 1, line) for i, line in enumerate(LINES)], "file_key string, line_no int, line string")


def test_records_match_python(lines_df):
    want = Counter(("f.json", ln, el, *_typed(o)) for ln, el, o in _records_py(LINES))
    got = Counter(tuple(r) for r in read_json_records(lines_df).collect())
    assert got == want


def test_validation_matches_python(lines_df):
    want = {}
    for ln, el, o in _records_py(LINES):
        bad = []
        for f in FIELDS:
            v = o.get(f)
            if f == "quantity":
                ok = _is_int(v) and -(2**31) <= v < 2**31
            elif f == "price":
                ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            else:
                ok = isinstance(v, str)
            if not ok:
                bad.append(f)
        want[(ln, el)] = (not bad, bad)
    got = {(r.line_no, r.element): (r.valid, list(r.bad_fields)) for r in validate_records(lines_df).collect()}
    assert got == want


def test_drift_matches_python(lines_df):
    want = Counter()
    for ln, el, o in _records_py(LINES):
        for k, v in o.items():
            # Python reads numbers with a fraction or exponent as floats.
            want[(k, _jtype(v, _is_int(v)))] += 1
        for f in FIELDS:
            if f not in o:
                want[(f, "missing")] += 1
    got = {(r.field, r.json_type): r.records for r in schema_drift(lines_df).collect()}
    assert got == dict(want)


def test_unparseable_lines_kept(lines_df):
    bad = {r.line_no for r in unparseable_lines(lines_df).collect()}
    assert bad == {5}


def test_real_lines_match_python(spark, odd):
    lines = read_raw_lines(spark, odd)
    rows = [(r.file_key, r.line_no, r.line) for r in lines.collect()]
    want = Counter()
    for fk, ln, line in rows:
        for l2, el, o in _records_py([line]):
            want[(fk, ln, el, *_typed(o))] += 1
    got = Counter(tuple(r) for r in read_json_records(lines).collect())
    assert got == want
