"""Framed Avro order messages: registry schemas, frame checks, body codec.

A message value is a frame: byte 0, the 4-byte big-endian id of a schema
registered under the value subject, then exactly one Avro binary record of
that schema.  Frame checks are Spark column expressions.  The record body is
decoded and encoded by a small codec for flat records (strings, ints, longs,
floats, doubles, booleans, bytes and ``["null", T]`` unions) in Arrow UDFs, because
this Spark build ships without the Avro data source functions.  It takes all rows of
an Arrow batch forward together, one field at a time.  Only the registry (a handful of schema rows) is read
on the driver; message rows stay on the executors.
"""

from __future__ import annotations

import json
import struct
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from orderlake.schema import VALUE_SUBJECT

FRAME_HEADER_BYTES = 5
MAGIC_BYTE = 0

# The codec runs inside Python workers; shipping this module's functions by
# value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Avro primitive type names and the Spark type each decodes to.
AVRO_TO_SPARK: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "bytes": BinaryType(),
}


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    nullable: bool = False  # a ["null", type] union, null branch first or second
    null_index: int = 0
    has_default: bool = False


def parse_record_schema(schema_text: str) -> tuple[Field, ...]:
    """Fields of a flat Avro record schema given as JSON text."""
    doc = json.loads(schema_text)
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise ValueError("not a record schema")
    fields = []
    for f in doc["fields"]:
        t = f["type"]
        if isinstance(t, list):
            branches = [b for b in t if b != "null"]
            if len(t) != 2 or len(branches) != 1 or "null" not in t:
                raise ValueError(f"unsupported union for field {f['name']}: {t}")
            fields.append(Field(f["name"], branches[0], True, t.index("null"), "default" in f))
        else:
            fields.append(Field(f["name"], t, False, 0, "default" in f))
    for f in fields:
        if f.type not in AVRO_TO_SPARK:
            raise ValueError(f"unsupported Avro type {f.type} for field {f.name}")
    return tuple(fields)


def registered_value_schemas(contract_schemas: DataFrame, subject: str = VALUE_SUBJECT) -> dict[int, tuple[Field, ...]]:
    """Schema id -> fields for every record schema registered under ``subject``.

    The registry is a small, fixed table, so it is read on the driver once and
    shipped to tasks inside the decoder's closure.
    """
    rows = contract_schemas.filter(F.col("subject") == subject).select("schema_id", "schema_text").collect()
    return {int(r["schema_id"]): parse_record_schema(r["schema_text"]) for r in rows}


def union_fields(registry: dict[int, tuple[Field, ...]]) -> list[tuple[str, str]]:
    """(name, avro type) of every field of any registered schema, first-seen order."""
    seen: dict[str, str] = {}
    for sid in sorted(registry):
        for f in registry[sid]:
            seen.setdefault(f.name, f.type)
    return list(seen.items())


# --- Columnar codec ------------------------------------------------------------


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column, and where each row begins and the last one ends.  Null rows are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), at


def places(begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all bytes of ranges, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(begin - np.cumsum(lengths) + lengths, lengths)


def packed(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column from the bytes of its rows."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


class Reader:
    """Reads one record of the same schema from each row, field by field for all rows at once.

    ``ok`` turns false for rows whose bytes don't fit; they are read no further.
    """

    def __init__(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end = data, begin.copy(), end
        self.ok = begin <= end

    def longs(self, on: np.ndarray) -> np.ndarray:
        """Zig-zag numbers of up to ten bytes."""
        found, rows = np.zeros(len(on), np.uint64), np.flatnonzero(on & self.ok)
        for i in range(10):
            inside = self.at[rows] < self.end[rows]
            self.ok[rows[~inside]] = False
            rows = rows[inside]
            byte = self.data[self.at[rows]]
            self.at[rows] += 1
            found[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * i)
            if i == 9:
                self.ok[rows[byte > 1]] = False  # more than 64 bits
            rows = rows[byte > 0x7F]
            if not len(rows):
                break
        return (found >> np.uint64(1)).view(np.int64) ^ -(found & np.uint64(1)).view(np.int64)

    def fixed(self, on: np.ndarray, kind: str) -> np.ndarray:
        """Little-endian numbers of a numpy type."""
        size = np.dtype(kind).itemsize
        self.ok &= ~on | (self.at + size <= self.end)
        rows = np.flatnonzero(on & self.ok)
        found = np.zeros(len(on), kind)
        found[rows] = self.data[self.at[rows, None] + np.arange(size)].view(kind)[:, 0]
        self.at[rows] += size
        return found

    def texts(self, on: np.ndarray) -> pa.Array:
        lengths = self.longs(on)
        self.ok &= ~on | ((lengths >= 0) & (lengths <= self.end - self.at))
        lengths = np.where(on & self.ok, lengths, 0)
        found = packed(self.data[places(self.at, lengths)], lengths)
        self.at += lengths
        return found

    def field(self, field: Field) -> pa.Array:
        """The next field; null where a union says so, of no meaning where ``ok`` is false."""
        on = self.ok.copy()
        if field.nullable:
            branch = self.longs(on)
            self.ok &= ~on | (branch == 0) | (branch == 1)
            on &= self.ok & (branch != field.null_index)
        if field.type in ("string", "bytes"):
            found = self.texts(on)
            if field.type == "string":
                try:
                    found = found.cast(pa.string())
                except pa.ArrowInvalid:  # some row isn't UTF-8
                    valid = np.array([is_utf8(x.as_buffer()) for x in found])
                    self.ok &= valid
                    found = pa.array([x.as_py() if v else b"" for x, v in zip(found, valid)], pa.binary()).cast(pa.string())
            return pc.if_else(pa.array(on), found, pa.scalar(None, found.type))
        if field.type in ("int", "long"):
            found = self.longs(on)
            if field.type == "int":
                self.ok &= found == found.astype(np.int32)
                found = found.astype(np.int32)
        elif field.type == "boolean":
            found = self.fixed(on, "<u1")
            self.ok &= found <= 1
            found = found == 1
        else:
            found = self.fixed(on, {"double": "<f8", "float": "<f4"}[field.type])
        return pa.array(found, mask=~on)


def is_utf8(data: pa.Buffer) -> bool:
    try:
        str(memoryview(data), "utf-8")
    except UnicodeDecodeError:
        return False
    return True


def decode_bodies(fields: tuple[Field, ...], values: pa.Array, skip: int = 0) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Which rows are exactly one record of the schema past their first ``skip`` bytes, and its fields."""
    data, at = joined_bytes(values)
    reader = Reader(data, at[:-1] + skip, at[1:])
    columns = {f.name: reader.field(f) for f in fields}
    return reader.ok & (reader.at == reader.end), columns


class Writer:
    """Parts of many rows: their lengths are summed first, then each part is written into one buffer for all."""

    def __init__(self, rows: int):
        self.lengths, self.parts = np.zeros(rows, np.int64), []

    def add(self, lengths: np.ndarray, data: np.ndarray) -> None:
        """``data`` holds the rows' bytes, one row after another."""
        self.lengths += lengths
        self.parts.append((lengths, data))

    def add_longs(self, values: np.ndarray, on: np.ndarray) -> None:
        values = values.astype(np.int64)
        zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
        groups = zigzag[:, None] >> np.arange(0, 70, 7, np.uint64)
        groups[:, 9] = zigzag >> np.uint64(63)
        used = groups > 0
        used[:, 0] = True
        more = np.concatenate([used[:, 1:], np.zeros((len(values), 1), bool)], axis=1)
        used &= on[:, None]
        self.add(used.sum(1), ((groups & np.uint64(0x7F)).astype(np.uint8) | more.astype(np.uint8) << 7)[used])

    def rows(self) -> pa.Array:
        out, at = np.empty(self.lengths.sum(), np.uint8), np.cumsum(self.lengths) - self.lengths
        for lengths, data in self.parts:
            out[places(at, lengths)] = data
            at += lengths
        return packed(out, self.lengths)


def encode_bodies(fields: tuple[Field, ...], records: dict[str, pa.Array], header: bytes = b"") -> pa.Array:
    """One Avro binary record per row, each after ``header``."""
    n = len(records[fields[0].name])
    out = Writer(n)
    out.add(np.full(n, len(header)), np.tile(np.frombuffer(header, np.uint8), n))
    for f in fields:
        column = records[f.name]
        on = np.asarray(column.is_valid())
        if f.nullable:
            out.add_longs(np.where(on, 1 - f.null_index, f.null_index), np.ones(n, bool))
        elif not on.all():
            raise ValueError(f"field {f.name} is required")
        if f.type in ("string", "bytes"):
            data, at = joined_bytes(column)
            lengths = np.diff(at)
            out.add_longs(lengths, on)
            out.add(lengths, data[at[0] : at[-1]])
        elif f.type in ("int", "long"):
            out.add_longs(np.asarray(column.fill_null(0)), on)
        else:
            kind = {"double": "<f8", "float": "<f4", "boolean": "<u1"}[f.type]
            values = np.asarray(column.fill_null(False if f.type == "boolean" else 0.0)).astype(kind)
            out.add(on * values.itemsize, np.ascontiguousarray(values[on]).view(np.uint8))
    return out.rows()


def frame(schema_id: int, body: bytes) -> bytes:
    """Prefix a body with the magic byte and the big-endian schema id."""
    return bytes([MAGIC_BYTE]) + struct.pack(">I", schema_id) + body


# --- Spark expressions ---------------------------------------------------------


def frame_schema_id(value: Column) -> Column:
    """The 4-byte big-endian schema id after the magic byte, as an int."""
    return F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint").cast("int")


def frame_problem(value: Column, registered_ids: list[int]) -> Column:
    """Why a non-empty value's frame is bad, or null when the frame is usable.

    Checked in order: first byte not 0, fewer than 5 bytes, schema id not
    registered.  The body itself is checked by the decoder.
    """
    return (
        F.when(F.hex(F.substring(value, 1, 1)) != "00", F.lit("bad_magic"))
        .when(F.length(value) < FRAME_HEADER_BYTES, F.lit("short_frame"))
        .when(~frame_schema_id(value).isin(registered_ids) if registered_ids else F.lit(True), F.lit("unknown_schema"))
    )


def decoded_struct_type(registry: dict[int, tuple[Field, ...]]) -> StructType:
    cols = [StructField("body_ok", BooleanType())]
    cols += [StructField(name, AVRO_TO_SPARK[kind]) for name, kind in union_fields(registry)]
    return StructType(cols)


def body_decoder(registry: dict[int, tuple[Field, ...]]):
    """Arrow UDF (schema_id, value) -> struct of ``body_ok`` and the record's fields.

    Rows whose schema id is not registered, or whose body is not exactly one
    record, give ``body_ok = false`` and null fields.  The function is marked as
    not repeatable, so that Spark calls it once a row however often its fields are used.
    """
    names = [(name, to_arrow_type(AVRO_TO_SPARK[kind])) for name, kind in union_fields(registry)]

    @F.arrow_udf(decoded_struct_type(registry))
    def decode(schema_ids: pa.Array, values: pa.Array) -> pa.Array:
        ids = np.asarray(schema_ids.fill_null(-1))
        ids = np.where(np.asarray(values.is_valid()) & np.isin(ids, list(registry)), ids, -1)
        order = np.argsort(ids, kind="stable")
        pieces = []
        for schema_id in np.unique(ids):
            rows = values.take(pa.array(np.flatnonzero(ids == schema_id)))
            ok, found = decode_bodies(registry[schema_id], rows, FRAME_HEADER_BYTES) if schema_id in registry else (np.zeros(len(rows), bool), {})
            columns = [pc.if_else(pa.array(ok), found[n].cast(t), pa.scalar(None, t)) if n in found else pa.nulls(len(rows), t) for n, t in names]
            pieces.append(pa.StructArray.from_arrays([pa.array(ok), *columns], ["body_ok", *(n for n, _ in names)]))
        if not pieces:
            return pa.array([], pa.struct([("body_ok", pa.bool_()), *names]))
        return pa.concat_arrays(pieces).take(pa.array(np.argsort(order)))

    return decode.asNondeterministic()


def body_encoder(fields: tuple[Field, ...], schema_id: int):
    """Arrow UDF (struct of the fields) -> framed Avro value."""
    header = frame(schema_id, b"")

    @F.arrow_udf(BinaryType())
    def encode(records: pa.Array) -> pa.Array:
        return encode_bodies(fields, dict(zip((f.name for f in fields), records.flatten())), header)

    return encode
