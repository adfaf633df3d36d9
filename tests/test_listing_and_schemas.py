"""Bucket listing reports and schema compatibility on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from orderlake.operators.messages import schema_compatibility
from orderlake.operators.zone import raw_zone_inventory, stage_file_listing, stale_stage_partitions, stray_objects

T0 = dt.datetime(2025, 10, 1, 0, 0)


def _objects(spark, rows):
    return spark.createDataFrame(
        [(k, size, T0 + dt.timedelta(minutes=m), '"e"', "STANDARD") for k, size, m in rows],
        "object_key string, size_bytes bigint, last_modified timestamp, etag string, storage_class string",
    )


# Made-up bucket keys covering data files, clutter and stage leftovers.
KEYS = [
    ("raw/", 0, 0),
    ("raw/orders/YEAR=2025/MONTH=10/DAY=01/HOUR=09/", 0, 0),
    ("raw/orders/YEAR=2025/MONTH=10/DAY=01/HOUR=09/a.json", 10, 1),
    ("raw/orders/YEAR=2025/MONTH=10/DAY=01/HOUR=09/b.json", 0, 2),
    ("raw/orders/YEAR=2025/MONTH=10/DAY=01/HOUR=09/b_retry.json", 0, 3),
    ("raw/orders/YEAR=2025/MONTH=10/DAY=01/HOUR=09/.a.json.crc", 8, 1),
    ("raw/orders/YEAR=2025/MONTH=10/DAY=01/HOUR=10/c.JSON", 5, 4),
    ("raw/orders/.sink.lock", 36, 5),
    ("stage/orders/order_date=2025-10-01/order_hour=09/part-1.parquet", 100, 10),
    ("stage/orders/order_date=2025-10-01/order_hour=09/part-2.parquet", 50, 20),
    ("stage/orders/order_date=2025-10-01/order_hour=10/part-3.parquet", 70, 10),
    ("stage/orders/order_date=2025-10-01/order_hour=09/_SUCCESS", 0, 20),
    ("stage/orders/_temporary/0/part-9.parquet", 40, 30),
    ("stage/orders/README.md", 12, 0),
]


def test_inventory(spark):
    rows = {
        (r.arrival_hour): (r.data_files, r.empty_files, r.total_bytes)
        for r in raw_zone_inventory(_objects(spark, KEYS)).collect()
    }
    assert rows == {9: (1, 2, 18), 10: (0, 0, 5)}


def test_stage_listing_and_strays(spark):
    objs = _objects(spark, KEYS)
    listing = {r.object_key: (r.order_date, r.order_hour) for r in stage_file_listing(objs).collect()}
    assert listing["stage/orders/_temporary/0/part-9.parquet"] == (None, None)
    assert listing["stage/orders/order_date=2025-10-01/order_hour=10/part-3.parquet"] == ("2025-10-01", "10")
    assert len(listing) == 4
    kinds = {r.object_key: r.kind for r in stray_objects(objs).collect()}
    assert kinds["raw/"] == "folder_marker"
    assert kinds["stage/orders/_temporary/0/part-9.parquet"] == "temporary"
    assert kinds["raw/orders/YEAR=2025/MONTH=10/DAY=01/HOUR=09/.a.json.crc"] == "checksum"
    assert kinds["raw/orders/YEAR=2025/MONTH=10/DAY=01/HOUR=09/b.json"] == "empty_file"
    assert kinds["raw/orders/.sink.lock"] == "other"
    assert "raw/orders/YEAR=2025/MONTH=10/DAY=01/HOUR=09/a.json" not in kinds
    stale = [(r.order_date, r.order_hour, r.runs, r.files, r.total_bytes) for r in stale_stage_partitions(objs).collect()]
    assert stale == [("2025-10-01", "09", 2, 2, 150)]


def _schema(fields):
    import json

    return json.dumps({"type": "record", "name": "R", "fields": fields})


def test_schema_compatibility_rules(spark):
    a = {"name": "a", "type": "string"}
    rows = [
        (1, "s-value", 1, _schema([a])),
        (2, "s-value", 2, _schema([a, {"name": "n", "type": ["null", "string"], "default": None}])),
        (3, "s-value", 3, _schema([a, {"name": "n", "type": ["null", "string"], "default": None}, {"name": "z", "type": "int"}])),
        (4, "t-value", 1, _schema([a])),
        (5, "t-value", 2, _schema([{"name": "a", "type": "int"}])),
        (6, "k", 1, '{"type": "string"}'),
    ]
    df = spark.createDataFrame(
        [(i, s, v, t, T0) for i, s, v, t in rows],
        "schema_id int, subject string, version int, schema_text string, registered_at timestamp",
    )
    got = {
        (r.subject, r.version): (r.previous_version, list(r.added_fields), list(r.removed_fields), r.backward_compatible)
        for r in schema_compatibility(df).collect()
    }
    assert got == {
        ("s-value", 2): (1, ["n"], [], True),
        ("s-value", 3): (2, ["z"], [], False),
        ("t-value", 2): (1, [], [], False),
    }
