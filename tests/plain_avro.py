"""Reads Avro records one value at a time: slow and simple, to hold the library's column reader against."""

from __future__ import annotations

import struct
from typing import Any, Callable

from hopboard.functions.avro import collect_names, parse, resolve

Reader = Callable[[bytes, int], tuple[Any, int]]


class AvroDecodeError(ValueError):
    """The bytes are not one complete record of the schema."""


def read_long(b: bytes, p: int) -> tuple[int, int]:
    """Zig-zag varint of at most ten bytes."""
    acc = shift = 0
    n = len(b)
    while True:
        if p >= n:
            raise AvroDecodeError("truncated varint")
        x = b[p]
        p += 1
        acc |= (x & 0x7F) << shift
        if not x & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint longer than ten bytes")
    if acc >> 64:
        raise AvroDecodeError("varint beyond 64 bits")
    return (acc >> 1) ^ -(acc & 1), p


def _read_int(b: bytes, p: int) -> tuple[int, int]:
    v, p = read_long(b, p)
    if not -(1 << 31) <= v < (1 << 31):
        raise AvroDecodeError("int out of range")
    return v, p


def _read_len(b: bytes, p: int) -> tuple[int, int]:
    n, p = read_long(b, p)
    if n < 0 or p + n > len(b):
        raise AvroDecodeError("length runs past the end")
    return n, p


def _read_string(b: bytes, p: int) -> tuple[str, int]:
    n, p = _read_len(b, p)
    return b[p:p + n].decode("utf-8"), p + n


def _read_bytes(b: bytes, p: int) -> tuple[bytes, int]:
    n, p = _read_len(b, p)
    return bytes(b[p:p + n]), p + n


def _read_bool(b: bytes, p: int) -> tuple[bool, int]:
    if p >= len(b) or b[p] > 1:
        raise AvroDecodeError("bad boolean")
    return b[p] == 1, p + 1


def _fixed_reader(size: int, fmt: str | None = None) -> Reader:
    def read(b: bytes, p: int) -> tuple[Any, int]:
        if p + size > len(b):
            raise AvroDecodeError("truncated fixed-size value")
        raw = b[p:p + size]
        return (struct.unpack(fmt, raw)[0] if fmt else bytes(raw)), p + size
    return read


_PRIMITIVE_READERS: dict[str, Reader] = {
    "null": lambda b, p: (None, p),
    "boolean": _read_bool,
    "int": _read_int,
    "long": read_long,
    "float": _fixed_reader(4, "<f"),
    "double": _fixed_reader(8, "<d"),
    "bytes": _read_bytes,
    "string": _read_string,
}


def _blocks(item: Reader, b: bytes, p: int, pairs: bool) -> tuple[Any, int]:
    out: list = []
    while True:
        count, p = read_long(b, p)
        if count == 0:
            return (dict(out) if pairs else out), p
        if count < 0:
            count = -count
            _, p = read_long(b, p)
        first = p
        for i in range(count):
            # Items that take no bytes may be any number; others cannot outnumber the bytes left.
            if i == 1 and p > first and count > len(b) - first:
                raise AvroDecodeError("block count runs past the end")
            if pairs:
                k, p = _read_string(b, p)
                v, p = item(b, p)
                out.append((k, v))
            else:
                v, p = item(b, p)
                out.append(v)


def reader_for(schema: Any, names: dict[str, Any] | None = None) -> Reader:
    """A function (bytes, pos) -> (value, pos) reading one value of ``schema``."""
    if names is None:
        names = {}
        collect_names(schema, names)
    schema = resolve(schema, names)
    if isinstance(schema, str):
        return _PRIMITIVE_READERS[schema]
    if isinstance(schema, list):
        branches = [reader_for(s, names) for s in schema]

        def read_union(b: bytes, p: int) -> tuple[Any, int]:
            i, p = read_long(b, p)
            if not 0 <= i < len(branches):
                raise AvroDecodeError("union branch out of range")
            return branches[i](b, p)
        return read_union
    t = schema["type"]
    if t == "record":
        fields = [(f["name"], reader_for(f["type"], names)) for f in schema["fields"]]

        def read_record(b: bytes, p: int) -> tuple[Any, int]:
            rec = {}
            for name, fr in fields:
                rec[name], p = fr(b, p)
            return rec, p
        return read_record
    if t == "array":
        item = reader_for(schema["items"], names)
        return lambda b, p: _blocks(item, b, p, False)
    if t == "map":
        value = reader_for(schema["values"], names)
        return lambda b, p: _blocks(value, b, p, True)
    if t == "enum":
        symbols = schema["symbols"]

        def read_enum(b: bytes, p: int) -> tuple[Any, int]:
            i, p = read_long(b, p)
            if not 0 <= i < len(symbols):
                raise AvroDecodeError("enum index out of range")
            return symbols[i], p
        return read_enum
    if t == "fixed":
        return _fixed_reader(int(schema["size"]))
    raise ValueError(f"unsupported Avro type {t!r}")


def projector_for(reader_schema: Any, names: dict[str, Any] | None = None) -> Callable[[Any], Any]:
    """Map a value read with a writer schema onto the reader schema's shape.

    Record fields match by name; a field the writer lacks takes the reader's
    default (null for the nullable unions used here).
    """
    if names is None:
        names = {}
        collect_names(reader_schema, names)
    s = resolve(reader_schema, names)
    if isinstance(s, list):
        inner = [x for x in s if x != "null"]
        conv = projector_for(inner[0], names) if len(inner) == 1 else (lambda v: v)
        return lambda v: None if v is None else conv(v)
    if isinstance(s, dict) and s["type"] == "record":
        fields = [(f["name"], projector_for(f["type"], names), f.get("default")) for f in s["fields"]]

        def project(rec: Any) -> Any:
            if rec is None:
                return None
            return {n: (conv(rec[n]) if n in rec else d) for n, conv, d in fields}
        return project
    if isinstance(s, dict) and s["type"] == "array":
        conv = projector_for(s["items"], names)
        return lambda v: None if v is None else [conv(x) for x in v]
    if isinstance(s, dict) and s["type"] == "map":
        conv = projector_for(s["values"], names)
        return lambda v: None if v is None else [(k, conv(x)) for k, x in v.items()]
    return lambda v: v


def record_decoder(writer: Any, reader: Any) -> Callable[[bytes], Any]:
    """Decode one whole body written with ``writer`` into the ``reader`` shape; a ValueError if it does not fit."""
    read, project = reader_for(parse(writer)), projector_for(parse(reader))

    def decode(body: bytes) -> Any:
        value, end = read(body, 0)
        if end != len(body):
            raise AvroDecodeError("bytes left after the record")
        return project(value)
    return decode
