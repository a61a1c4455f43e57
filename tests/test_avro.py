"""Avro records: fixed bytes, round trips between the column encoder and the decoder, bad input."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from hopboard.functions import avro
from hopboard.functions.avro_columns import record_body
from hopboard.plans.topic_jobs import registry_of
from tests.compare import sf_dir


@pytest.fixture(scope="module")
def registry(spark):
    return registry_of(spark, sf_dir("sf0.001"))


def test_output_record_bytes(spark, registry):
    schema = registry.latest("top_pages-value").schema
    rows = [("MALE", "Page_1", 300, 2), (None, "Page_1", 7, 1), (None, None, None, 0), ("", "é", -1, 64)]
    df = spark.createDataFrame(rows, "gender string, pageid string, viewtime_sum bigint, users_count bigint")
    got = [bytes(r[0]).hex(" ") for r in df.select(record_body(schema)).collect()]
    assert got == [
        "02 08 4d 41 4c 45 02 0c 50 61 67 65 5f 31 02 d8 04 04",
        "00 02 0c 50 61 67 65 5f 31 02 0e 02",
        "00 00 00 00",
        "02 00 02 04 c3 a9 02 01 80 01",
    ]


def _random_users(n, seed=7):
    # Made-up user records (random strings, extreme longs) for round trips only.
    rnd = random.Random(seed)
    alphabet = "abcXYZ é漢字😀 -_"

    def s():
        return None if rnd.random() < 0.2 else "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12)))
    rows = []
    for i in range(n):
        interests = None if rnd.random() < 0.2 else [s() or "" for _ in range(rnd.randint(0, 4))]
        contact = None if rnd.random() < 0.2 else (s(), s(), s())
        reg = rnd.choice([0, -1, 2**63 - 1, -2**63, rnd.randint(-2**63, 2**63 - 1)])
        rows.append((reg, s(), s(), s(), interests, contact))
    return rows


def test_spark_and_arrow_types(registry):
    t = avro.spark_type(registry.latest("users-value").schema)
    assert t.simpleString() == ("struct<registertime:bigint,userid:string,regionid:string,gender:string,"
                                "interests:array<string>,contactinfo:struct<phone:string,city:string,"
                                "zipcode:string>>")
    assert str(avro.arrow_type(T.ArrayType(T.StringType()))) == "list<item: string>"


def _list_record(items):
    return {"type": "record", "name": "r", "fields": [{"name": "v", "type": {"type": "array", "items": items}}]}


EVERY_TYPE = {"type": "record", "name": "r", "fields": [
    {"name": "flag", "type": "boolean"}, {"name": "small", "type": "int"}, {"name": "half", "type": "float"},
    {"name": "whole", "type": ["double", "null"]}, {"name": "raw", "type": "bytes"},
    {"name": "side", "type": {"type": "enum", "name": "side", "symbols": ["left", "right"]}},
    {"name": "code", "type": {"type": "fixed", "name": "code", "size": 2}},
    {"name": "counts", "type": {"type": "map", "values": "long"}},
    {"name": "lists", "type": {"type": "array", "items": {"type": "array", "items": ["null", "string"]}}},
    {"name": "more", "type": {"type": "array", "items": "code"}}]}


def _record(*fields):
    return {"type": "record", "name": "r", "fields": [dict(zip(("name", "type", "aliases", "default"), f)) for f in fields]}
