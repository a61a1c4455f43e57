"""Avro binary encoding and frame parsing as native Spark column expressions.

Everything here compiles into Spark's generated code: a zig-zag varint is ten
masked shifts joined as hex, a string is its varint byte length followed by
its UTF-8 bytes, a nullable union is its branch index followed by the value,
and arrays fold their items with ``aggregate``. A framed value is byte 0, the
4-byte big-endian schema id, then the body.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from hopboard.functions.avro import PRIMITIVES, collect_names, parse, resolve


def const_bytes(data: bytes) -> Column:
    """A binary literal."""
    return F.unhex(F.lit(data.hex()))


def zigzag_varint(value: Column, max_bytes: int = 10) -> Column:
    """Avro encoding of a long: zig-zag, then 7 bits per byte, low bits first.

    ``max_bytes=5`` suffices for lengths and counts (non-negative ints).
    """
    n = value.cast("long")
    z = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    parts = []
    for i in range(max_bytes):
        rest = F.shiftrightunsigned(z, 7 * i)
        more = F.lit(False) if i == max_bytes - 1 else F.shiftrightunsigned(z, 7 * (i + 1)) != 0
        byte = rest.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        hexed = F.lpad(F.hex(byte), 2, "0")
        parts.append(hexed if i == 0 else F.when(rest != 0, hexed).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def _length(value: Column) -> Column:
    return zigzag_varint(value, max_bytes=5)


def _encoder(schema: Any, names: dict[str, Any]):
    s = resolve(schema, names)
    if isinstance(s, list):
        encoders = [(i, b, _encoder(b, names)) for i, b in enumerate(s)]
        null_idx = [i for i, b, _ in encoders if b == "null"]
        rest = [(i, e) for i, b, e in encoders if b != "null"]
        if len(rest) != 1:
            raise ValueError("only unions of null and one type can be encoded")
        idx, enc = rest[0]

        def union(c: Column) -> Column:
            body = F.concat(const_bytes(bytes([idx * 2])), enc(c))
            if not null_idx:
                return body
            return F.when(c.isNull(), const_bytes(bytes([null_idx[0] * 2]))).otherwise(body)
        return union
    if isinstance(s, str):
        if s == "null":
            return lambda c: const_bytes(b"")
        if s == "boolean":
            return lambda c: F.when(c, const_bytes(b"\x01")).otherwise(const_bytes(b"\x00"))
        if s in ("int", "long"):
            return zigzag_varint
        if s == "string":
            return lambda c: F.concat(_length(F.octet_length(c)), c.cast("binary"))
        if s == "bytes":
            return lambda c: F.concat(_length(F.octet_length(c)), c)
        raise ValueError(f"encoding of Avro {s!r} is not supported")
    t = s["type"]
    if t == "record":
        fields = [(f["name"], _encoder(f["type"], names)) for f in s["fields"]]
        return lambda c: F.concat(*[enc(c.getField(n)) for n, enc in fields])
    if t == "array":
        item = _encoder(s["items"], names)

        def array(c: Column) -> Column:
            folded = F.aggregate(c, const_bytes(b""), lambda acc, x: F.concat(acc, item(x)))
            return F.when(F.size(c) == 0, const_bytes(b"\x00")).otherwise(
                F.concat(_length(F.size(c)), folded, const_bytes(b"\x00"))
            )
        return array
    if t == "enum":
        symbols = s["symbols"]
        idx = F.create_map(*[x for i, sym in enumerate(symbols) for x in (F.lit(sym), F.lit(i))])
        return lambda c: zigzag_varint(F.element_at(idx, c))
    raise ValueError(f"encoding of Avro {t!r} is not supported")


def record_body(schema: str | dict, columns: dict[str, Column] | None = None) -> Column:
    """Avro binary body of a record whose fields are read from same-named columns."""
    s = parse(schema)
    names: dict[str, Any] = {}
    collect_names(s, names)
    if s.get("type") != "record":
        raise ValueError("top-level schema must be a record")
    cols = columns or {}
    parts = [_encoder(f["type"], names)(cols.get(f["name"], F.col(f["name"]))) for f in s["fields"]]
    return F.concat(*parts)


def frame_header(schema_id: int) -> Column:
    """Byte 0 and the 4-byte big-endian schema id."""
    return const_bytes(b"\x00" + int(schema_id).to_bytes(4, "big"))


def framed(schema_id: int, body: Column) -> Column:
    return F.concat(frame_header(schema_id), body)


def frame_schema_id(value: Column) -> Column:
    """Schema id of a framed value; null unless it has 5+ bytes and starts with byte 0."""
    ok = value.isNotNull() & (F.octet_length(value) >= 5) & (F.substring(value, 1, 1) == const_bytes(b"\x00"))
    sid = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    return F.when(ok, sid)


def frame_body(value: Column) -> Column:
    """Bytes after the 5-byte header."""
    return F.substring(value, 6, 2_147_483_647)


__all__ = ["PRIMITIVES", "const_bytes", "zigzag_varint", "record_body", "frame_header", "framed",
           "frame_schema_id", "frame_body"]
