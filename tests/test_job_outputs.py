"""Jobs whose results are checked against a plain-Python reading of the same rows."""

from __future__ import annotations

import json
from collections import Counter

from orderlake import jobs
from orderlake.sources.tables import read_raw_orders

FIELDS = ("order_id", "store_id", "system", "drink", "quantity", "price", "timestamp", "customer_id", "note")


def test_order_json_lines_round_trip(spark, odd):
    raw = read_raw_orders(spark, odd).select("source_file", *FIELDS).collect()
    want = Counter((r.source_file, tuple(getattr(r, f) for f in FIELDS)) for r in raw)
    got = Counter()
    for r in jobs.order_json_lines(spark, odd).collect():
        obj = json.loads(r.json)
        assert set(obj) == set(FIELDS)
        assert "\n" not in r.json
        got[(r.source_file, tuple(obj[f] for f in FIELDS))] += 1
    assert got == want


def test_upsert_serving_matches_latest_versions(spark, sf0001):
    from orderlake.operators.curate import curate_with
    from orderlake.schema import ARRIVAL_COLUMNS

    rows = curate_with(read_raw_orders(spark, sf0001), *ARRIVAL_COLUMNS, "source_file").collect()
    best: dict = {}
    for r in rows:
        k = (r.arrival_year, r.arrival_month, r.arrival_day, r.arrival_hour, r.source_file)
        cur = best.get(r.order_id)
        if cur is None or k > cur[0]:
            best[r.order_id] = (k, {(r.price, r.timestamp)})
        elif k == cur[0]:
            cur[1].add((r.price, r.timestamp))
    got = {r.order_id: (r.price, r.order_ts) for r in jobs.upsert_serving_by_order_id(spark, sf0001).collect()}
    assert set(got) == set(best)
    assert all(got[o] in best[o][1] for o in got)


def test_avro_json_size_ratio_against_python(spark, sf001):
    decoded = jobs.decode_order_messages(spark, sf001).collect()
    total = 0
    for r in decoded:
        obj = {f: getattr(r, f) for f in FIELDS if f != "note" or r.schema_id == 2}
        total += len(json.dumps(obj, separators=(",", ":"), ensure_ascii=False).encode("utf-8"))
    got = jobs.avro_json_size_ratio(spark, sf001).first()
    assert got.messages == len(decoded)
    assert abs(got.json_bytes - total) <= 0.005 * total
    assert abs(got.ratio - got.json_bytes / got.avro_bytes) < 1e-12
