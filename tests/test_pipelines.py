"""Refresh, streams, incremental jobs and compaction on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.functions.avro import frame, parse_record_schema
from orderlake.operators.curate import curate
from orderlake.operators.messages import decode_order_messages
from orderlake.operators.quality import dedupe_curated_orders
from orderlake.operators.zone import require_raw_data
from orderlake.plans.compaction import compact, land_raw_records
from orderlake.plans.incremental import curate_increment, curate_incrementally, upsert_incrementally
from orderlake.plans.merge import read_merged
from orderlake.plans.refresh import read_serving, refresh
from orderlake.schema import RAW_ORDER_SCHEMA
from orderlake.sources.lake import read_curated
from orderlake.streaming.orders import (
    start_stream_curation,
)
from plain_avro import encode_record

SCHEMA_2 = (
    '{"type": "record", "name": "StoreOrder", "fields": ['
    '{"name": "order_id", "type": "string"}, {"name": "store_id", "type": "string"},'
    '{"name": "system", "type": "string"}, {"name": "drink", "type": "string"},'
    '{"name": "quantity", "type": "int"}, {"name": "price", "type": "double"},'
    '{"name": "timestamp", "type": "string"}, {"name": "customer_id", "type": "string"},'
    '{"name": "note", "type": ["null", "string"], "default": null}]}'
)
FIELDS = parse_record_schema(SCHEMA_2)
REGISTRY = {2: FIELDS}


def raw_row(oid, store, hour, *, ts="2025-10-01T10:00:00", price=10.0, qty=1, src=None, note=None, day=1):
    """One made-up raw record that arrived in the given UTC hour of 2 October 2025."""
    return (
        oid, store, "POS", "Latte", qty, price, ts, "customer_1", note,
        2025, 10, day + 1, hour, src or f"raw/orders/YEAR=2025/MONTH=10/DAY=0{day + 1}/HOUR={hour:02d}/f{hour}.json",
    )


@pytest.fixture()
def raw_df(spark):
    rows = [
        raw_row("a", "S1", 1, ts="2025-10-01T10:00:00"),
        raw_row("a", "S1", 1, ts="2025-10-01T10:00:00"),  # exact copy
        raw_row("b", "S2", 1, ts="2025-10-01T11:30:00", price=-1.0),  # rejected
        raw_row("c", "S1", 2, ts="2025-10-01T11:05:00", note="ünïcødé ☕"),
        raw_row("a", "S1", 3, ts="2025-10-01T10:00:00", price=12.0),  # redelivery, new version
        raw_row("d", "S2", 3, ts="2025-09-20T08:00:00"),  # late order, old partition
        raw_row("e", "", 4, ts="2025-10-01T12:00:00Z"),
    ]
    return spark.createDataFrame(rows, RAW_ORDER_SCHEMA)


def _objects(spark, keys_sizes):
    ts = dt.datetime(2025, 10, 2)
    return spark.createDataFrame(
        [(k, s, ts, '"e"', "STANDARD") for k, s in keys_sizes],
        "object_key string, size_bytes bigint, last_modified timestamp, etag string, storage_class string",
    )


def test_guard_fails_without_data_files(spark):
    empty = _objects(spark, [("raw/orders/", 0), ("raw/orders/YEAR=2025/x.json", 0), ("stage/orders/a.parquet", 9)])
    with pytest.raises(ValueError):
        require_raw_data(empty)
    ok = _objects(spark, [("raw/orders/YEAR=2025/x.json", 5)])
    assert require_raw_data(ok).first().data_files == 1


def test_refresh_twice_gives_same_table(spark, raw_df, scratch):
    objects = _objects(spark, [("raw/orders/YEAR=2025/MONTH=10/DAY=02/HOUR=01/f1.json", 100)])
    stage = os.path.join(scratch, "stage")
    table = os.path.join(scratch, "warehouse", "orders")
    first = refresh(spark, raw_df, objects, stage, table, namespace="refresh_test", table="orders").first()
    rows1 = Counter(tuple(r) for r in read_serving(spark, "refresh_test", "orders").collect())
    # A stray non-Parquet file in the stage must be ignored by the load.
    with open(os.path.join(stage, "README.txt"), "w") as fh:
        fh.write("made-up note for this test")
    second = refresh(spark, raw_df, objects, stage, table, namespace="refresh_test", table="orders").first()
    rows2 = Counter(tuple(r) for r in read_serving(spark, "refresh_test", "orders").collect())
    assert first.row_count == second.row_count == curate(raw_df).count()
    assert rows1 == rows2
    assert read_serving(spark, "refresh_test", "orders").columns == [
        "order_id", "store_id", "system", "drink", "quantity", "price", "revenue", "customer_id", "order_ts",
    ]


def test_refresh_drops_withdrawn_partitions(spark, raw_df, scratch):
    objects = _objects(spark, [("raw/orders/YEAR=2025/MONTH=10/DAY=02/HOUR=01/f1.json", 100)])
    stage = os.path.join(scratch, "stage")
    table = os.path.join(scratch, "warehouse", "orders")
    refresh(spark, raw_df, objects, stage, table, namespace="withdraw_test", table="orders")
    refresh(spark, raw_df.filter("order_id <> 'd'"), objects, stage, table, namespace="withdraw_test", table="orders")
    dates = {r.order_date for r in read_curated(spark, stage).collect()}
    assert "2025-09-20" not in dates


def _msg(oid, offset, minute, *, partition=0, price=10.0, ts="2025-10-01T10:00:00", key=None, store="S1"):
    rec = {
        "order_id": oid, "store_id": store, "system": "POS", "drink": "Latte", "quantity": 2,
        "price": price, "timestamp": ts, "customer_id": "customer_1", "note": None,
    }
    value = frame(2, encode_record(FIELDS, rec))
    broker = dt.datetime(2025, 10, 1, 10, 0) + dt.timedelta(minutes=minute)
    return ((key if key is not None else oid).encode(), value, "orders", partition, offset, broker)


def test_stream_curation_restart(spark, raw_df, scratch):
    src, out, cp = (os.path.join(scratch, p) for p in ("raw", "curated", "cp"))
    raw_df.filter("arrival_hour <= 2").coalesce(1).write.parquet(src, mode="append")

    def run():
        stream = spark.readStream.schema(RAW_ORDER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        start_stream_curation(stream, out, cp).awaitTermination()

    run()
    raw_df.filter("arrival_hour > 2").coalesce(1).write.parquet(src, mode="append")
    run()
    run()
    got = Counter(tuple(r) for r in read_curated(spark, out).collect())
    want = Counter(tuple(r) for r in curate(raw_df).collect())
    assert got == want


def test_incremental_curation(spark, raw_df, scratch):
    zone = os.path.join(scratch, "zone")
    assert curate_increment(spark, raw_df, zone, max_hours=2) == 2025100202
    # Rerunning after all hours changes nothing and takes no new hour.
    result = curate_incrementally(spark, raw_df, zone, max_hours=1)
    assert curate_increment(spark, raw_df, zone) is None
    assert Counter(tuple(r) for r in result.collect()) == Counter(tuple(r) for r in curate(raw_df).collect())
    late = result.filter("order_id = 'd'").first()
    assert (late.order_date, late.order_hour) == ("2025-09-20", "08")


def test_upsert_matches_dedupe(spark, raw_df, scratch):
    table = os.path.join(scratch, "serving")
    got = upsert_incrementally(spark, raw_df, table, max_hours=1).collect()
    want = dedupe_curated_orders(raw_df).collect()
    assert {r.order_id: (r.price, r.order_ts) for r in got} == {r.order_id: (r.price, r.timestamp) for r in want}
    assert upsert_incrementally(spark, raw_df, table).count() == len(want)


def test_compaction_keeps_records(spark, raw_df, scratch):
    zone, out, again = (os.path.join(scratch, p) for p in ("raw", "compacted", "again"))
    land_raw_records(raw_df, zone)
    cols = [c for c in RAW_ORDER_SCHEMA.fieldNames() if c != "source_file"]
    compacted = compact(spark, zone, out)
    want = Counter(tuple(r) for r in raw_df.select(*cols).collect())
    assert Counter(tuple(r) for r in compacted.select(*cols).collect()) == want
    files = compacted.groupBy(*cols[-4:]).agg(F.countDistinct("source_file").alias("n")).collect()
    assert all(r.n == 1 for r in files)
    assert Counter(tuple(r) for r in compact(spark, out, again).select(*cols).collect()) == want


def test_require_files_on_a_folder(spark, raw_df, scratch):
    from orderlake.sources.lake import require_files

    zone = os.path.join(scratch, "raw")
    with pytest.raises(ValueError):
        require_files(spark, zone)
    os.makedirs(zone)
    open(os.path.join(zone, "empty.json"), "w").close()
    with pytest.raises(ValueError):
        require_files(spark, zone)
    land_raw_records(raw_df, os.path.join(zone, "orders"))
    assert require_files(spark, zone) >= 1


def test_incremental_replay_after_lost_state(spark, raw_df, scratch):
    from orderlake.plans.incremental import ArrivalState

    zone = os.path.join(scratch, "zone")
    curate_increment(spark, raw_df, zone, max_hours=2)
    state = ArrivalState(spark, zone)
    # Simulate a crash after the write: drop the recorded state, then run again.
    spark.createDataFrame([], "last_hour bigint").write.mode("overwrite").parquet(state.path)
    result = curate_incrementally(spark, raw_df, zone)
    assert Counter(tuple(r) for r in result.collect()) == Counter(tuple(r) for r in curate(raw_df).collect())


def test_compact_raw_zone_job_keeps_every_record(spark, sf0001):
    from orderlake import jobs
    from orderlake.sources.tables import read_raw_orders

    cols = [c for c in RAW_ORDER_SCHEMA.fieldNames() if c != "source_file"]
    got = Counter(tuple(r) for r in jobs.compact_raw_zone(spark, sf0001).select(*cols).collect())
    want = Counter(tuple(r) for r in read_raw_orders(spark, sf0001).select(*cols).collect())
    assert got == want


def test_raw_zone_reads_lines_and_arrays_alike(spark, scratch):
    import json as _json

    from orderlake.sources.lake import arrival_folders, read_raw, write_raw

    # Made-up orders, stored once as JSON lines and once as a one-line array.
    orders = [
        {"order_id": "o1", "store_id": "S", "system": "POS", "drink": "Latte", "quantity": 2, "price": 250.5,
         "timestamp": "2026-03-26T09:15:00", "customer_id": "customer_1", "note": None},
        {"order_id": "o2", "store_id": "S", "system": "IOS", "drink": "Café", "quantity": 1, "price": 3.0,
         "timestamp": "2026-03-26T09:20:00", "customer_id": "customer_2", "note": "ünï ☕"},
    ]
    for folder, text in (("lines", "\n".join(_json.dumps(o) for o in orders)), ("array", _json.dumps(orders))):
        path = os.path.join(scratch, folder, "YEAR=2026", "MONTH=03", "DAY=26", "HOUR=11")
        os.makedirs(path)
        with open(os.path.join(path, "orders.json"), "w") as fh:
            fh.write(text)
    cols = ["order_id", "store_id", "system", "drink", "quantity", "price", "timestamp", "customer_id", "note",
            "arrival_year", "arrival_month", "arrival_day", "arrival_hour"]
    lines = sorted(tuple(r) for r in read_raw(spark, os.path.join(scratch, "lines")).select(*cols).collect())
    array = sorted(tuple(r) for r in read_raw(spark, os.path.join(scratch, "array")).select(*cols).collect())
    assert lines == array and len(lines) == 2 and lines[0][9:] == (2026, 3, 26, 11)
    # Writing them back through the sink keeps every value.
    again = os.path.join(scratch, "again")
    write_raw(read_raw(spark, os.path.join(scratch, "lines")).drop("source_file").withColumns(arrival_folders()), again)
    back = sorted(tuple(r)[:9] for r in read_raw(spark, again).select(*cols).collect())
    assert back == [row[:9] for row in lines]


def test_stream_jobs_agree_with_batch_decoding(spark, sf001):
    from orderlake import jobs

    decoded = jobs.decode_order_messages(spark, sf001).collect()
    fields = ["order_id", "store_id", "system", "drink", "quantity", "price", "timestamp", "customer_id", "note"]
    landed = Counter(tuple(r) for r in jobs.ingest_order_topic(spark, sf001).select(*fields).collect())
    assert landed == Counter(tuple(getattr(r, f) for f in fields) for r in decoded)
    first, last = {}, {}
    for r in decoded:
        k = (r.broker_ts, r.partition, r.offset)
        if r.order_id not in first or k < first[r.order_id]:
            first[r.order_id] = k
        if r.order_id not in last or k > last[r.order_id]:
            last[r.order_id] = k
    got_first = {r.order_id: (r.broker_ts, r.partition, r.offset) for r in jobs.dedupe_order_stream(spark, sf001).collect()}
    got_last = {r.order_id: (r.broker_ts, r.partition, r.offset) for r in jobs.stream_upsert_latest_orders(spark, sf001).collect()}
    assert got_first == first and got_last == last
    totals = {r.store_id: (r.orders, r.total_revenue) for r in jobs.streaming_revenue_by_store(spark, sf001).collect()}
    windows = jobs.windowed_store_revenue_stream(spark, sf001).collect()
    per_store = Counter()
    for w in windows:
        per_store[w.store_id] += w.orders
    assert {s: n for s, (n, _) in totals.items()} == dict(per_store)


def test_curated_zone_file_sizes(spark, sf0001):
    from orderlake import jobs

    sizes = jobs.curated_zone_file_sizes(spark, sf0001).collect()
    hours = {(r.order_date, r.order_hour) for r in jobs.curated_orders(spark, sf0001).select("order_date", "order_hour").collect()}
    assert {(r.order_date, r.order_hour) for r in sizes} == hours
    assert all(r.files >= 1 and 0 < r.smallest_bytes <= r.largest_bytes <= r.total_bytes for r in sizes)


def test_merge_refuses_a_different_layout(spark, scratch):
    from orderlake.plans.merge import merge_into

    table = os.path.join(scratch, "t")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    merge_into(rows, table, key=("k",), order=("v",), buckets=4)
    merge_into(rows, table, key=("k",), order=("v",), buckets=4)
    with pytest.raises(ValueError):
        merge_into(rows, table, key=("k",), order=("v",), buckets=8)
    assert read_merged(spark, table).count() == 2


def test_files_landing_late_in_a_finished_hour_are_taken(spark, raw_df, scratch):
    # Made-up orders: one more file lands in hour 1 after all hours were processed.
    late = spark.createDataFrame([raw_row("z", "S1", 1, ts="2025-10-01T10:30:00")], RAW_ORDER_SCHEMA)
    everything = raw_df.union(late.withColumn("source_file", F.lit("late.json")))
    zone, table = os.path.join(scratch, "zone"), os.path.join(scratch, "serving")
    curate_incrementally(spark, raw_df, zone)
    upsert_incrementally(spark, raw_df, table)
    got = curate_incrementally(spark, everything, zone).collect()
    assert Counter(tuple(r) for r in got) == Counter(tuple(r) for r in curate(everything).collect())
    orders = {r.order_id: r.price for r in upsert_incrementally(spark, everything, table).collect()}
    assert orders == {r.order_id: r.price for r in dedupe_curated_orders(everything).collect()}


def test_stage_with_its_own_types_is_cast(spark, raw_df, scratch):
    from orderlake.sources.lake import read_stage

    stage = os.path.join(scratch, "stage")
    rows = curate(raw_df)
    rows.withColumn("quantity", F.col("quantity").cast("bigint")).write.partitionBy("order_date", "order_hour").parquet(stage)
    assert Counter(tuple(r) for r in read_stage(spark, stage).collect()) == Counter(tuple(r) for r in rows.collect())


def test_jobs_run_again_on_the_same_target_add_nothing(spark, sf0001):
    from orderlake import jobs

    for job in (jobs.ingest_order_topic, jobs.ingest_batch_metrics, jobs.incremental_curate_by_arrival, jobs.stream_upsert_latest_orders):
        first = Counter(map(str, job(spark, sf0001).collect()))
        assert first and Counter(map(str, job(spark, sf0001).collect())) == first


def test_a_failed_change_leaves_the_version_before(spark, scratch, monkeypatch):
    from orderlake.plans.merge import merge_into
    from orderlake.plans.versions import VersionedTable

    path = os.path.join(scratch, "table")
    table = VersionedTable(spark, path)
    rows = lambda *r: spark.createDataFrame(list(r), "k string, v int")
    contents = lambda: sorted(map(tuple, read_merged(spark, path).collect()))
    merge_into(rows(("a", 1), ("b", 2)), path, key=("k",), order=("v",), buckets=2, run="1")
    with monkeypatch.context() as broken:  # stopped after the files are written, before the version counts
        broken.setattr(VersionedTable, "_add", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_into(rows(("a", 3), ("c", 1)), path, key=("k",), order=("v",), buckets=2, run="2")
    assert contents() == [("a", 1), ("b", 2)]
    for _ in range(2):  # the run is repeated, once more than needed
        merge_into(rows(("a", 3), ("c", 1)), path, key=("k",), order=("v",), buckets=2, run="2")
    assert contents() == [("a", 3), ("b", 2), ("c", 1)] and table.latest()["row_count"] == 3
    assert table.restore(1)["version"] == 3 and table.restore(1)["version"] == 3
    assert contents() == [("a", 1), ("b", 2)]


def test_a_failed_reload_leaves_the_serving_rows(spark, raw_df, scratch):
    from orderlake.plans.refresh import ensure_namespace, replace_serving_table, restore_serving_table

    name, rows = ("reload_test", "orders", os.path.join(scratch, "orders")), curate(raw_df)
    ensure_namespace(spark, name[0], scratch)
    replace_serving_table(rows.where("order_id = 'a'"), *name)
    with pytest.raises(Exception):
        replace_serving_table(rows.withColumn("price", F.raise_error(F.lit("made up for this test")).cast("double")), *name)
    count = lambda: read_serving(spark, *name[:2]).count()
    assert count() == 3
    replace_serving_table(rows, *name)
    assert count() == rows.count()
    restore_serving_table(spark, 1, *name)
    assert count() == 3


def test_stage_files_of_different_types_load_together(spark, raw_df, scratch):
    from orderlake.sources.lake import read_stage

    rows, number = curate(raw_df), F.col("quantity")
    for order, kind in (("a", "int"), ("c", "bigint"), ("d", "string"), ("e", "string")):
        own = rows.where(F.col("order_id") == order).withColumns({"quantity": number.cast(kind), "price": F.col("price").cast("string" if order == "d" else "double")})
        own.select(*sorted(own.columns, reverse=order == "c")).write.mode("append").partitionBy("order_date", "order_hour").parquet(scratch)
    assert Counter(map(tuple, read_stage(spark, scratch).collect())) == Counter(map(tuple, rows.collect()))


def test_an_increment_reads_its_own_arrival_hours(spark, raw_df, scratch):
    from orderlake.plans.incremental import ArrivalState, _next_files, arrived_between

    raw_df.write.parquet(f"{scratch}/raw")
    batch, _, _ = _next_files(spark.read.parquet(f"{scratch}/raw"), ArrivalState(spark, f"{scratch}/zone"), 1)
    plan = batch._jdf.queryExecution().optimizedPlan().toString()
    assert all(f"({name}" in plan for name in ("arrival_year", "arrival_month", "arrival_day", "arrival_hour")), plan
    hours = spark.createDataFrame([(2025, 12, 31, 23), (2026, 1, 1, 0), (2026, 1, 2, 5)], "arrival_year int, arrival_month int, arrival_day int, arrival_hour int")
    assert hours.where(arrived_between(2025123123, 2026010100)).count() == 3
    assert [r.arrival_hour for r in hours.where(arrived_between(2026010100, 2026010123)).collect()] == [0]
    assert hours.where(arrived_between(0, 2026010100)).count() == 3
