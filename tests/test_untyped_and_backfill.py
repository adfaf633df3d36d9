"""Raw JSON read by the types found in it, and order dates rebuilt in a curated zone."""

from __future__ import annotations

from collections import Counter

from orderlake.plans.backfill import backfill_order_dates, read_zone
from orderlake.plans.curation import curate_untyped_zone
from orderlake.schema import RAW_ORDER_SCHEMA
from orderlake.sources.json_lines import json_records
from orderlake.sources.untyped import found_types, read_untyped_records

AT = '"timestamp": "2025-09-01T10:00:00"'

# Made-up records whose producers disagree about types.
LINES = [
    '{"order_id": "a", "store_id": "S", "quantity": 2, "price": 3, "gift": true, %s}' % AT,
    '{"order_id": "b", "store_id": "S", "quantity": " 2 ", "price": 1.5, "gift": null, "tags": ["x"], %s}' % AT,
    '[{"order_id": 7, "store_id": "S", "quantity": 2.7, "price": "120.50", "only": null, %s}, 5]' % AT,
    '{"order_id": "d", "store_id": "S", "quantity": "two", "price": 1e1, %s}' % AT,
    '{"order_id": "e", "store_id": "S", "quantity": 3000000000, "price": 1, %s}' % AT,
    '{"order_id": "f", "store_id": "S", "quantity": 1, "price": "1\\n", %s}' % AT,
    '{"order_id": "g", "store_id": "S", "quantity": 1, "price": true, %s}' % AT,
    '{"order_id": "h", "store_id": "S", "quantity": "007", "price": 0, %s}' % AT,
    '{"order_id": "i", "store_id": "S", "price": 1, "timestamp": 20250901}',
    '{"order_id": "cut',
    "",
]


def lines(spark, parts: int, some=LINES):
    return spark.createDataFrame([("f", i, t) for i, t in enumerate(some)], "file_key string, line_no int, line string").repartition(parts)


def test_types_do_not_depend_on_how_records_are_spread(spark):
    for parts in (1, 6):
        types = {r["field"]: (r["type"], r["records"]) for r in found_types(json_records(lines(spark, parts))).collect()}
        assert types == {
            "order_id": ("variant", 9), "store_id": ("string", 9), "quantity": ("variant", 8), "price": ("variant", 9), "timestamp": ("variant", 9),
            "gift": ("boolean", 2), "tags": ("variant", 1), "only": ("string", 1)}


def test_field_that_is_sometimes_a_fraction_reads_as_double(spark):
    some = ['{"n": 1, "m": 5}', '{"n": 2.5, "m": "6"}', '{"n": "3e2"}', '{"N": "x"}']
    read = read_untyped_records(lines(spark, 4, some)).orderBy("line_no").select("fields").collect()
    assert [tuple(r["fields"]) for r in read] == [(None, 5, 1.0), (None, 6, 2.5), (None, None, 300.0), ("x", None, None)]
    assert read_untyped_records(lines(spark, 1, ["", "null"])).count() == 0


def test_numbers_sent_as_text_or_fractions_are_kept(spark, scratch):
    zone = curate_untyped_zone(lines(spark, 3), scratch)
    found = {r["order_id"]: (r["quantity"], r["price"], r["revenue"]) for r in zone.collect()}
    assert found == {
        "a": (2.0, 3.0, 6.0), "b": (2.0, 1.5, 3.0), "7": (2.7, 120.5, 325.35), "d": (None, 10.0, None), "e": (3e9, 1.0, 3e9), "h": (None, 0.0, None)}


def test_backfill_rebuilds_its_dates_only(spark, scratch):
    def raw(*orders):
        made = [dict(order_id=i, store_id="S", price=1.0, quantity=1, timestamp=f"{day}T08:00:00") for i, day in orders]
        return spark.createDataFrame([tuple(o.get(f) for f in RAW_ORDER_SCHEMA.names) for o in made], RAW_ORDER_SCHEMA)

    def held():
        return Counter((r["order_id"], r["order_date"]) for r in read_zone(spark, scratch).collect())

    assert held() == Counter()
    start = [("a", "2025-11-01"), ("b", "2025-11-02"), ("b", "2025-11-02"), ("c", "2025-11-03")]
    backfill_order_dates(raw(*start), scratch)
    assert held() == Counter(start)
    now = raw(("a", "2025-11-01"), ("late", "2025-11-01"), ("late", "2025-11-02"), ("new", "2025-11-04"))
    for before in (2, 1):
        report = backfill_order_dates(now, scratch, "2025-11-02", "2025-11-03").collect()
        assert [tuple(r) for r in report][0] == ("2025-11-02", before, 1)
        assert held() == Counter([("a", "2025-11-01"), ("late", "2025-11-02")])
