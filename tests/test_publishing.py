"""Live publishing of device orders, recovery of quarantined ones, and the flow from topic to serving table."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from orderlake import jobs
from orderlake.functions.avro import registered_value_schemas
from orderlake.operators.curate import curate
from orderlake.operators.messages import decode_order_messages
from orderlake.plans.refresh import project_serving
from orderlake.sources.json_lines import RECORD_KEY, validate_records
from orderlake.sources.tables import read_contract_schemas, read_messages, read_raw_lines
from orderlake.streaming.publish import TOPIC, publish_batch, publishing_counts, read_published

LINE_SCHEMA = "file_key string, line_no int, line string"


@pytest.fixture(scope="module")
def registry(spark, sf0001):
    return registered_value_schemas(read_contract_schemas(spark, sf0001))


def rows(df):
    return Counter(map(tuple, df.collect()))


def lines(spark, name: str, n: int):
    """Made-up device records for this test: every fifth lacks its price, and many share the empty order id."""
    def record(i):
        order = {"order_id": "" if i % 2 else f"{name}-{i}", "store_id": "S", "system": "POS", "drink": "Café", "quantity": i, "price": -1.5,
                 "timestamp": "never", "customer_id": "c", "note": "not sent"}
        return order if i % 5 else {k: v for k, v in order.items() if k != "price"}

    return spark.createDataFrame([(name, i, json.dumps(record(i))) for i in range(n)], LINE_SCHEMA)


def test_interrupted_batch_is_published_again_at_the_same_offsets(spark, registry, scratch):
    publish_batch(lines(spark, "a", 30), registry[1], 1, scratch, 0)
    publish_batch(lines(spark, "b", 30), registry[1], 1, f"{scratch}/other", 1)
    # Without its counts, batch 1 counts as cut off, whatever it has written.
    lines(spark, "b", 3).write.parquet(f"{scratch}/{TOPIC}/batch=000000001")
    before = read_published(spark, scratch)
    assert before.count() == 24
    place = ("key", "partition", "offset", *RECORD_KEY)
    publish_batch(lines(spark, "b", 30).repartition(7), registry[1], 1, scratch, 1)
    once = rows(read_published(spark, scratch).select(*place))
    publish_batch(lines(spark, "b", 30), registry[1], 1, scratch, 1)
    assert rows(read_published(spark, scratch).select(*place)) == once and sum(once.values()) == 48


def test_empty_batch_is_counted(spark, registry, scratch):
    publish_batch(spark.createDataFrame([], LINE_SCHEMA), registry[1], 1, scratch, 0)
    assert read_published(spark, scratch).count() == 0
    assert publishing_counts(spark, scratch).select("records", "published", "rejected").collect() == [(0, 0, 0)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_published_records_are_the_valid_ones(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    sent = jobs.stream_publish_orders(spark, folder, scratch)
    valid = validate_records(read_raw_lines(spark, folder)).where("valid")
    assert rows(sent.select(*RECORD_KEY)) == rows(valid.select(*RECORD_KEY))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_topic_reaches_the_serving_table(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    registry = registered_value_schemas(read_contract_schemas(spark, folder))
    expected = rows(project_serving(curate(decode_order_messages(read_messages(spark, folder), registry))))
    for _ in range(2):
        assert rows(jobs.refresh_from_topic(spark, folder, scratch)) == expected
