"""Streams and decoding on tables of several files and on odd messages."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.functions.orders import parse_order_ts
from orderlake.operators.messages import message_key


@pytest.fixture(scope="module")
def layouts(spark, sf0001, tmp_path_factory):
    """The same tables as single files and as folders of three files."""
    many = str(tmp_path_factory.mktemp("many"))
    for name in ("order_messages", "raw_orders", "contract_schemas"):
        rows = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        rows.repartition(3).write.parquet(os.path.join(many, f"{name}.parquet"))
    return sf0001, many


@pytest.mark.parametrize("job, columns", [
    (jobs.ingest_order_topic, ["order_id", "store_id", "price"]),
    (jobs.streaming_revenue_by_store, None),
    (jobs.stream_curate_raw_zone, ["order_id", "store_id", "price"]),
])
def test_streams_read_every_file(spark, layouts, job, columns):
    one, many = (job(spark, d) for d in layouts)
    columns = columns or one.columns
    rows = [sorted(map(str, d.select(*columns).collect())) for d in (one, many)]
    assert rows[0] and rows[0] == rows[1]


def test_keys_that_are_not_utf8(spark):
    rows = spark.createDataFrame([(b"ab",), (b"\xff\xfe",), (b"",), (None,)], "key binary")
    assert [r[0] for r in rows.select(message_key(F.col("key"))).collect()] == ["ab", "��", None, None]


def test_order_time_ends_with_the_text(spark):
    rows = spark.createDataFrame([("2025-09-01T10:00:00",), ("2025-09-01T10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_order_ts("t")).collect()] == [False, True]
