"""Physical plans: pruning and pushdown reach the scan, no Python on the SQL paths."""

from __future__ import annotations

import pytest

from orderlake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["store_ranking", "drink_popularity", "channel_mix", "hourly_store_revenue", "daily_store_revenue", "customer_order_summary"],
)
def test_reports_prune_push_down_and_stay_in_jvm(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(store_id), IsNotNull(price), GreaterThanOrEqual(price,0.0)" in plan
    assert "note" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_reports_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.revenue_by_store(spark, sf001))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_listing_jobs_read_only_what_they_need(spark, sf001):
    from orderlake.operators.zone import raw_data_file_count
    from orderlake.sources.tables import read_zone_objects

    plan = _plan(raw_data_file_count(read_zone_objects(spark, sf001)))
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "etag" not in read_schema and "storage_class" not in read_schema
    assert "StringStartsWith(object_key,raw/orders/)" in plan


def test_json_text_parsing_stays_in_jvm(spark, sf001):
    plan = _plan(jobs.schema_drift_report(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_price_outliers_leave_rows_where_they_are_read(spark, sf0001):
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.price_outliers(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1, plan
