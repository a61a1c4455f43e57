"""Avro schemas: parsing, named types, and the Spark and Arrow types of their values.

Topic values carry one record in the Avro binary encoding. Spark's own
``from_avro`` needs the spark-avro package; ``avro_reader`` reads such records
inside ``mapInArrow`` tasks and ``avro_columns`` writes them with column
expressions alone.
"""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import types as T

PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


def parse(schema: str | dict | list) -> Any:
    """Parse schema JSON text; dicts and lists pass through."""
    return json.loads(schema) if isinstance(schema, str) else schema


def collect_names(schema: Any, names: dict[str, Any]) -> None:
    if isinstance(schema, list):
        for s in schema:
            collect_names(s, names)
    elif isinstance(schema, dict):
        t = schema.get("type")
        if t in ("record", "enum", "fixed") and "name" in schema:
            names[schema["name"]] = schema
            if schema.get("namespace"):
                names[f"{schema['namespace']}.{schema['name']}"] = schema
        if t == "record":
            for f in schema["fields"]:
                collect_names(f["type"], names)
        elif t == "array":
            collect_names(schema["items"], names)
        elif t == "map":
            collect_names(schema["values"], names)
        elif isinstance(t, (dict, list)):
            collect_names(t, names)


def resolve(schema: Any, names: dict[str, Any]) -> Any:
    if isinstance(schema, str) and schema not in PRIMITIVES:
        if schema not in names:
            raise ValueError(f"unknown Avro type name {schema!r}")
        return names[schema]
    if isinstance(schema, dict) and isinstance(schema.get("type"), (dict, list)):
        return schema["type"]
    if isinstance(schema, dict) and schema.get("type") in PRIMITIVES:  # attributes do not change the encoding
        return schema["type"]
    return schema


def expanded(schema: Any, names: dict[str, Any] | None = None) -> Any:
    """``schema`` with every named type written out where it is used, and no attributes on primitive types."""
    if names is None:
        names = {}
        collect_names(schema, names)
    plain = resolve(schema, names)
    if plain is not schema:
        return expanded(plain, names)
    if isinstance(plain, list):
        return [expanded(s, names) for s in plain]
    if isinstance(plain, dict) and plain["type"] == "record":
        return {**plain, "fields": [{**f, "type": expanded(f["type"], names)} for f in plain["fields"]]}
    if isinstance(plain, dict) and plain["type"] in ("array", "map"):
        inner = "items" if plain["type"] == "array" else "values"
        return {**plain, inner: expanded(plain[inner], names)}
    return plain


def union_members(union: list[Any]) -> list[Any]:
    """The types of a union besides null; int and long become one long, float and double one double."""
    members = [s for s in union if s != "null"]
    for narrow, wide in (("int", "long"), ("float", "double")):
        if len(members) == 2 and narrow in members and wide in members:
            members = [wide]
    return members or ["null"]


def spark_type(schema: Any) -> T.DataType:
    """Spark type of values of an Avro schema.

    Unions with null become nullable. A union of several types becomes a struct
    with one field per type, of which the one that a value has is set.
    """
    return value_type(expanded(parse(schema)))


def value_type(s: Any) -> T.DataType:
    """Spark type of values of an expanded schema."""
    if isinstance(s, list):
        members = union_members(s)
        if len(members) == 1:
            return value_type(members[0])
        return T.StructType([T.StructField(f"member{i}", value_type(m), True) for i, m in enumerate(members)])
    if isinstance(s, str):
        return {
            "null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(),
            "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
            "bytes": T.BinaryType(), "string": T.StringType(),
        }[s]
    t = s["type"]
    if t == "record":
        return T.StructType([T.StructField(f["name"], value_type(f["type"]), True)
                             for f in s["fields"]])
    if t == "array":
        return T.ArrayType(value_type(s["items"]), True)
    if t == "map":
        return T.MapType(T.StringType(), value_type(s["values"]), True)
    if t == "enum":
        return T.StringType()
    if t == "fixed":
        return T.BinaryType()
    raise ValueError(f"unsupported Avro type {t!r}")


def arrow_type(dt: T.DataType) -> pa.DataType:
    """Arrow type matching a Spark type built by ``spark_type``."""
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, arrow_type(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return pa.list_(arrow_type(dt.elementType))
    if isinstance(dt, T.MapType):
        return pa.map_(arrow_type(dt.keyType), arrow_type(dt.valueType))
    return {
        T.NullType: pa.null(), T.BooleanType: pa.bool_(), T.IntegerType: pa.int32(),
        T.LongType: pa.int64(), T.FloatType: pa.float32(), T.DoubleType: pa.float64(),
        T.BinaryType: pa.binary(), T.StringType: pa.string(),
    }[type(dt)]
