"""Curation rules on small built rows, and its laws on the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql.types import IntegerType, StructField, StructType

from orderlake.operators.curate import curate, curate_with, split_rejects
from orderlake.schema import ORDER_SCHEMA
from orderlake.sources.tables import read_raw_orders

BASE = {
    "order_id": "o1",
    "store_id": "Store_delhi",
    "system": "POS",
    "drink": "Latte",
    "quantity": 2,
    "price": 250.5,
    "timestamp": "2026-03-26T09:15:00",
    "customer_id": "customer_1",
}

# (change, kept, revenue, order_date, order_hour)
CASES = [
    ({}, True, 501.0, "2026-03-26", "09"),
    ({"timestamp": "2026-03-26T23:59:59.999999"}, True, 501.0, "2026-03-26", "23"),
    ({"timestamp": "2026-03-27T00:00:00"}, True, 501.0, "2026-03-27", "00"),
    ({"timestamp": "2026-03-26T01:00:00+05:30"}, True, 501.0, "2026-03-25", "19"),
    ({"timestamp": "2026-03-26T09:15:00Z"}, True, 501.0, "2026-03-26", "09"),
    ({"timestamp": "2026-03-26T09:15:00.1"}, True, 501.0, "2026-03-26", "09"),
    ({"price": 0.0}, True, 0.0, "2026-03-26", "09"),
    ({"quantity": 1, "price": 1.005}, True, 1.01, "2026-03-26", "09"),
    ({"quantity": None}, True, None, "2026-03-26", "09"),
    ({"quantity": -1}, True, -250.5, "2026-03-26", "09"),
    ({"system": None, "drink": None, "customer_id": None}, True, 501.0, "2026-03-26", "09"),
    ({"store_id": ""}, True, 501.0, "2026-03-26", "09"),
    ({"order_id": ""}, True, 501.0, "2026-03-26", "09"),
    ({"price": -0.01}, False, None, None, None),
    ({"price": None}, False, None, None, None),
    ({"order_id": None}, False, None, None, None),
    ({"store_id": None}, False, None, None, None),
    ({"timestamp": None}, False, None, None, None),
    ({"timestamp": "not-a-time"}, False, None, None, None),
    ({"timestamp": "2026-02-30T00:00:00"}, False, None, None, None),
    ({"timestamp": "2026-03-26T24:00:00"}, False, None, None, None),
    ({"timestamp": "2026-03-26 09:15:00"}, False, None, None, None),
    ({"timestamp": "2026-03-26T09:15:00.1234567"}, False, None, None, None),
    ({"timestamp": "2026-03-26"}, False, None, None, None),
    ({"timestamp": "31/10/2025 09:15"}, False, None, None, None),
    ({"timestamp": ""}, False, None, None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [
            (i, *({**BASE, **change}[f] for f in ORDER_SCHEMA.fieldNames())) for i, (change, *_) in enumerate(CASES)
        ]
        df = spark.createDataFrame(rows, StructType([StructField("case", IntegerType())] + ORDER_SCHEMA.fields))
        out = {r["case"]: r for r in curate_with(df, "case").collect()}
        for i, (change, kept, revenue, date, hour) in enumerate(CASES):
            if not kept:
                assert i not in out, change
                continue
            r = out[i]
            assert r["revenue"] == revenue, change
            assert (r["order_date"], r["order_hour"]) == (date, hour), change
            assert isinstance(r["timestamp"], dt.datetime)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_repeated_rows_stay(spark):
    df = spark.createDataFrame([tuple(BASE[f] for f in ORDER_SCHEMA.fieldNames())] * 2, ORDER_SCHEMA)
    assert curate(df).count() == 2


def test_rejects_and_kept_partition_raw(spark, odd):
    raw = read_raw_orders(spark, odd)
    kept = curate(raw).count()
    rejects = split_rejects(raw)
    assert rejects.filter("size(reasons) = 0").count() == 0
    assert kept + rejects.count() == raw.count()


def test_curated_columns(spark, sf0001):
    cur = curate(read_raw_orders(spark, sf0001))
    assert cur.columns == [
        "order_id", "store_id", "system", "drink", "quantity", "price", "revenue",
        "customer_id", "timestamp", "order_date", "order_hour",
    ]
    assert dict(cur.dtypes)["timestamp"] == "timestamp"
