"""A plain row-by-row Avro codec, the measure of the library's columnar one."""

from __future__ import annotations

import struct

from orderlake.functions.avro import Field


class BodyError(ValueError):
    """The bytes are not exactly one record of the schema."""


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise BodyError("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise BodyError("varint too long")
    return (acc >> 1) ^ -(acc & 1), pos


def _read_value(kind: str, buf: bytes, pos: int):
    if kind in ("string", "bytes"):
        n, pos = _read_long(buf, pos)
        if n < 0 or pos + n > len(buf):
            raise BodyError("bad length")
        raw = buf[pos : pos + n]
        pos += n
        if kind == "bytes":
            return raw, pos
        try:
            return raw.decode("utf-8"), pos
        except UnicodeDecodeError as e:
            raise BodyError("invalid utf-8") from e
    if kind == "int":
        v, pos = _read_long(buf, pos)
        if not -(2**31) <= v < 2**31:
            raise BodyError("int out of range")
        return v, pos
    if kind == "long":
        return _read_long(buf, pos)
    if kind == "double":
        if pos + 8 > len(buf):
            raise BodyError("truncated double")
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    if kind == "float":
        if pos + 4 > len(buf):
            raise BodyError("truncated float")
        return struct.unpack_from("<f", buf, pos)[0], pos + 4
    if kind == "boolean":
        if pos >= len(buf) or buf[pos] > 1:
            raise BodyError("bad boolean")
        return buf[pos] == 1, pos + 1
    raise BodyError(f"unsupported type {kind}")


def decode_record(fields: tuple[Field, ...], buf: bytes) -> dict:
    """Decode one record; raise ``BodyError`` unless every byte is consumed."""
    pos = 0
    out = {}
    for f in fields:
        if f.nullable:
            branch, pos = _read_long(buf, pos)
            if branch not in (0, 1):
                raise BodyError("bad union branch")
            if branch == f.null_index:
                out[f.name] = None
                continue
        out[f.name], pos = _read_value(f.type, buf, pos)
    if pos != len(buf):
        raise BodyError("bytes left over")
    return out


def _write_long(v: int) -> bytes:
    z = (v << 1) ^ (v >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _write_value(kind: str, v) -> bytes:
    if kind == "string":
        raw = v.encode("utf-8")
        return _write_long(len(raw)) + raw
    if kind == "bytes":
        return _write_long(len(v)) + bytes(v)
    if kind in ("int", "long"):
        return _write_long(int(v))
    if kind == "double":
        return struct.pack("<d", float(v))
    if kind == "float":
        return struct.pack("<f", float(v))
    if kind == "boolean":
        return b"\x01" if v else b"\x00"
    raise ValueError(f"unsupported type {kind}")


def encode_record(fields: tuple[Field, ...], values: dict) -> bytes:
    """Avro binary encoding of one record."""
    parts = []
    for f in fields:
        v = values.get(f.name)
        if f.nullable:
            if v is None:
                parts.append(_write_long(f.null_index))
                continue
            parts.append(_write_long(1 - f.null_index))
        elif v is None:
            raise ValueError(f"field {f.name} is required")
        parts.append(_write_value(f.type, v))
    return b"".join(parts)
