"""Jobs against their DuckDB statements, report order and cross-report laws."""

from __future__ import annotations

import math

import pytest
from compare import duckdb_rows, rows_of, same_multiset

from orderlake import jobs
from orderlake.operators.sql import available, duckdb_statement

TABLES = ["raw_orders", "zone_objects", "order_messages", "contract_schemas", "raw_order_lines", "events"]

# Jobs that write zones or tables: compared on the smallest tables only.
WRITING = {
    "curate_raw_orders",
    "incremental_curate_by_arrival",
    "stream_curate_raw_zone",
    "serving_row_count",
    "serving_table_rows",
}
READING = sorted(set(available()) - WRITING)


def _check(spark, name, folder):
    got = rows_of(getattr(jobs, name)(spark, folder))
    cols, want = duckdb_rows(duckdb_statement(name), folder, TABLES)
    ok, msg = same_multiset(got, want)
    assert ok, f"{name} at {folder}:\n{msg}"


@pytest.mark.parametrize("name", READING)
def test_matches_duckdb_statement(spark, sf001, name):
    _check(spark, name, sf001)


@pytest.mark.parametrize("name", READING)
def test_matches_duckdb_statement_on_odd_tables(spark, odd, name):
    _check(spark, name, odd)


def _desc_nulls_last(values):
    for a, b in zip(values, values[1:]):
        if a is None:
            assert b is None
        elif b is not None:
            assert a >= b


def test_store_ranking_order(spark, sf001):
    rows = jobs.store_ranking(spark, sf001).collect()
    keys = [(r.total_revenue, r.store_id) for r in rows]
    _desc_nulls_last([k[0] for k in keys])
    for (ra, sa), (rb, sb) in zip(keys, keys[1:]):
        if ra == rb:
            assert sa <= sb


def test_ranked_reports_are_sorted(spark, odd):
    _desc_nulls_last([r.no_of_orders for r in jobs.drink_popularity(spark, odd).collect()])
    _desc_nulls_last([r.total_revenue for r in jobs.drink_store_revenue(spark, odd).collect()])
    _desc_nulls_last([r.total_revenue for r in jobs.channel_mix(spark, odd).collect()])
    _desc_nulls_last([r.no_of_orders for r in jobs.hourly_distribution(spark, odd).collect()])
    _desc_nulls_last([r.total_revenue for r in jobs.store_summary(spark, odd).collect()])
    _desc_nulls_last([r.orders for r in jobs.peak_hours(spark, odd).collect()])
    _desc_nulls_last([r.times_ordered for r in jobs.drinks_by_store(spark, odd).collect()])


def test_revenue_totals_agree(spark, odd):
    totals = []
    for job in (jobs.revenue_by_store, jobs.revenue_by_drink, jobs.revenue_by_channel):
        totals.append(sum(r.total_revenue or 0.0 for r in job(spark, odd).collect()))
    assert math.isclose(totals[0], totals[1], rel_tol=1e-12)
    assert math.isclose(totals[0], totals[2], rel_tol=1e-12)


def test_shares_sum_to_one(spark, sf001):
    rows = jobs.store_revenue_share(spark, sf001).collect()
    assert math.isclose(sum(r.revenue_share for r in rows), 1.0, rel_tol=1e-9)
    assert math.isclose(sum(r.order_share for r in rows), 1.0, rel_tol=1e-9)
    by_store = {}
    for r in jobs.channel_share_by_store(spark, sf001).collect():
        by_store[r.store_id] = by_store.get(r.store_id, 0.0) + r.order_share
    assert all(math.isclose(v, 1.0, rel_tol=1e-9) for v in by_store.values())


def test_rollup_levels_add_up(spark, odd):
    rows = jobs.revenue_rollup_store_drink(spark, odd).collect()
    total = [r for r in rows if r.level == 0]
    stores = [r for r in rows if r.level == 1]
    pairs = [r for r in rows if r.level == 2]
    assert len(total) == 1
    assert sum(r.orders for r in stores) == total[0].orders
    for s in stores:
        assert sum(p.orders for p in pairs if p.store_id == s.store_id) == s.orders


def test_preview_returns_curated_rows(spark, sf0001):
    rows = jobs.preview_curated_orders(spark, sf0001).collect()
    curated = {tuple(r) for r in jobs.curated_orders(spark, sf0001).collect()}
    assert len(rows) == 5 and all(tuple(r) in curated for r in rows)


def test_describe_order_schemas(spark, sf0001):
    rows = jobs.describe_order_schemas(spark, sf0001).collect()
    by_stage = {}
    for r in rows:
        by_stage.setdefault(r.stage, []).append((r.position, r.column_name, r.data_type))
    assert [c for _, c, _ in sorted(by_stage["serving"])] == [
        "order_id", "store_id", "system", "drink", "quantity", "price", "revenue", "customer_id", "order_ts",
    ]
    assert dict((c, t) for _, c, t in by_stage["curated"])["timestamp"] == "timestamp"
    assert dict((c, t) for _, c, t in by_stage["raw"])["quantity"] == "int"
