"""Framed Avro messages: fixed bytes, round trips and bad frames."""

from __future__ import annotations

import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake import jobs
from orderlake.functions.avro import (
    decode_bodies,
    encode_bodies,
    frame,
    parse_record_schema,
    registered_value_schemas,
)
from orderlake.operators.messages import (
    decode_order_messages,
    message_key_audit,
    publish_messages,
)
from orderlake.sources.tables import read_contract_schemas, read_raw_orders
from plain_avro import BodyError, decode_record, encode_record

SCHEMA_1 = (
    '{"type": "record", "name": "StoreOrder", "fields": ['
    '{"name": "order_id", "type": "string"}, {"name": "store_id", "type": "string"},'
    '{"name": "system", "type": "string"}, {"name": "drink", "type": "string"},'
    '{"name": "quantity", "type": "int"}, {"name": "price", "type": "double"},'
    '{"name": "timestamp", "type": "string"}, {"name": "customer_id", "type": "string"}]}'
)
SCHEMA_2 = SCHEMA_1[:-2] + ', {"name": "note", "type": ["null", "string"], "default": null}]}'

# The base order encoded by a standard Avro library under SCHEMA_1.
BASE_BODY = bytes.fromhex(
    "046f311653746f72655f64656c686906504f530a4c61747465040000000000506f40"
    "26323032362d30332d32365430393a31353a303014637573746f6d65725f31"
)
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


def test_fixed_bytes_decode_and_encode():
    fields = parse_record_schema(SCHEMA_1)
    assert decode_record(fields, BASE_BODY) == BASE
    assert encode_record(fields, BASE) == BASE_BODY


def test_truncated_or_padded_body_is_rejected():
    fields = parse_record_schema(SCHEMA_1)
    with pytest.raises(BodyError):
        decode_record(fields, BASE_BODY[:-1])
    with pytest.raises(BodyError):
        decode_record(fields, BASE_BODY + b"\x00")


def test_union_field_round_trip():
    fields = parse_record_schema(SCHEMA_2)
    for note in (None, "", "café ☕ x" * 50):
        rec = {**BASE, "note": note}
        assert decode_record(fields, encode_record(fields, rec)) == rec


def test_publish_then_decode_round_trip(spark, odd):
    registry = registered_value_schemas(read_contract_schemas(spark, odd))
    raw = read_raw_orders(spark, odd)
    published = publish_messages(raw, registry[1], 1)
    expected = raw.dropna(subset=["order_id", "store_id", "system", "drink", "quantity", "price", "timestamp", "customer_id"])
    assert published.count() == expected.count()
    envelope = published.selectExpr(
        "key", "value", "'t' as topic", "0 as partition", "monotonically_increasing_id() as offset",
        "timestamp'2025-11-28 00:00:00' as timestamp",
    )
    decoded = decode_order_messages(envelope, registry)
    fields = ["order_id", "store_id", "system", "drink", "quantity", "price", "timestamp", "customer_id"]
    got = sorted(tuple(r) for r in decoded.select(*fields).collect())
    want = sorted(tuple(r) for r in expected.select(*fields).collect())
    assert got == want
    assert decoded.filter("message_key <> order_id").count() == 0


def test_topic_laws(spark, sf001):
    stats = jobs.topic_partition_stats(spark, sf001).collect()
    assert all(r.messages == r.empty_values + r.decoded + r.bad for r in stats)
    decoded = jobs.decode_order_messages(spark, sf001).select("partition", "offset")
    bad = jobs.quarantine_bad_messages(spark, sf001).select("partition", "offset")
    assert decoded.join(bad, ["partition", "offset"]).count() == 0
    assert sum(r.decoded for r in stats) == decoded.count()


def test_replay_starts_per_partition(spark, sf001):
    from pyspark.sql import functions as F

    replay = jobs.replay_topic_from_time(spark, sf001)
    msgs = jobs._topic(spark, sf001)[0]
    starts = {
        r.partition: r.s
        for r in msgs.filter("timestamp >= timestamp'2025-11-28 00:00:00'").groupBy("partition").agg(F.min("offset").alias("s")).collect()
    }
    for r in replay.select("partition", "offset").collect():
        assert r.offset >= starts[r.partition]
    decoded = jobs.decode_order_messages(spark, sf001)
    expected = sum(
        decoded.filter((F.col("partition") == p) & (F.col("offset") >= s)).count() for p, s in starts.items()
    )
    assert replay.count() == expected


def test_size_ratio_and_schema_compatibility(spark, sf001):
    r = jobs.avro_json_size_ratio(spark, sf001).first()
    assert r.messages == jobs.decode_order_messages(spark, sf001).count()
    assert r.ratio > 1.0
    compat = jobs.schema_compatibility_check(spark, sf001).collect()
    assert [(c.version, c.previous_version, c.added_fields, c.removed_fields, c.backward_compatible) for c in compat] == [
        (2, 1, ["note"], [], True)
    ]


def test_frame_header_layout():
    assert frame(1, b"")[:5] == b"\x00" + struct.pack(">I", 1)


RECORDS = st.fixed_dictionaries(
    {
        "order_id": st.text(max_size=40),
        "store_id": st.text(max_size=20),
        "system": st.text(max_size=10),
        "drink": st.text(max_size=30),
        "quantity": st.integers(min_value=-(2**31), max_value=2**31 - 1),
        "price": st.floats(allow_nan=False, width=64),
        "timestamp": st.text(max_size=30),
        "customer_id": st.text(max_size=20),
        "note": st.one_of(st.none(), st.text(max_size=200)),
    }
)


@settings(max_examples=300, deadline=None)
@given(RECORDS)
def test_codec_round_trip_and_truncation(record):
    fields = parse_record_schema(SCHEMA_2)
    body = encode_record(fields, record)
    assert decode_record(fields, body) == record
    for cut in range(len(body)):
        with pytest.raises(BodyError):
            decode_record(fields, body[:cut])


ALL_TYPES = (
    '{"type": "record", "name": "R", "fields": [{"name": "a", "type": ["long", "null"]}, {"name": "b", "type": "bytes"},'
    '{"name": "c", "type": ["null", "boolean"]}, {"name": "d", "type": "float"}, {"name": "e", "type": ["null", "double"]},'
    '{"name": "f", "type": ["null", "int"]}, {"name": "g", "type": ["null", "string"]}]}'
)
ALL_RECORDS = st.fixed_dictionaries(
    {
        "a": st.none() | st.integers(-(2**63), 2**63 - 1),
        "b": st.binary(max_size=150),
        "c": st.none() | st.booleans(),
        "d": st.floats(allow_nan=False, width=32),
        "e": st.none() | st.floats(allow_nan=False),
        "f": st.none() | st.integers(-(2**31), 2**31 - 1),
        "g": st.none() | st.text(max_size=100),
    }
)
ARROW_TYPES = {"a": pa.int64(), "b": pa.binary(), "c": pa.bool_(), "d": pa.float32(), "e": pa.float64(), "f": pa.int32(), "g": pa.string()}


@settings(max_examples=150, deadline=None)
@given(st.lists(ALL_RECORDS, min_size=1, max_size=6), st.binary(max_size=40), st.data())
def test_columnar_codec_equals_the_plain_one(records, junk, data):
    """Whole, cut, lengthened and changed bodies, all in one batch."""
    fields = parse_record_schema(ALL_TYPES)
    bodies = [encode_record(fields, r) for r in records]
    columns = {n: pa.array([r[n] for r in records], t) for n, t in ARROW_TYPES.items()}
    assert encode_bodies(fields, columns, b"head").to_pylist() == [b"head" + b for b in bodies]
    one = bytearray(bodies[0])
    one[data.draw(st.integers(0, len(one) - 1))] = data.draw(st.integers(0, 255))
    rows = [*bodies, *(bodies[0][:i] for i in range(len(bodies[0]))), bodies[0] + b"\x00", bytes(one), junk, None]
    ok, found = decode_bodies(fields, pa.array(rows, pa.binary()))
    for i, body in enumerate(rows):
        try:
            want = decode_record(fields, body or b"")
        except BodyError:
            want = None
        if want is not None and want["a"] is not None and not -(2**63) <= want["a"] < 2**63:
            want = None
        assert ok[i] == (want is not None)
        assert want is None or repr({n: c[i].as_py() for n, c in found.items()}) == repr(want)


def test_each_message_is_decoded_once(spark, sf0001):
    plan = jobs.decode_order_messages(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
