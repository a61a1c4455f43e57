"""Topic jobs: decoding against an independent reader, coverage laws, round trips, sinks."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hopboard.plans import leaderboard as lb
from hopboard.plans import topic_jobs as tj
from tests.compare import duck_rows, sf_dir, spark_rows
from tests.plain_avro import record_decoder

DATA = "sf0.01"


def _table(name, folder=DATA):
    return pq.read_table(os.path.join(sf_dir(folder), f"{name}.parquet")).to_pylist()


def _varint(b, p):
    acc = shift = 0
    while True:
        x = b[p]
        p += 1
        acc |= (x & 0x7F) << shift
        shift += 7
        if not x & 0x80:
            return (acc >> 1) ^ -(acc & 1), p


def _pageview(body, sid):
    """Plain reader of the two pageview layouts: v1 (11) plain strings, v2 (27) nullable strings."""
    p = 0
    viewtime, p = _varint(body, p)
    out = [viewtime]
    names = ["userid", "pageid"] + (["agent"] if sid == 27 else [])
    for _ in names:
        if sid == 27:
            branch, p = _varint(body, p)
            if branch == 0:
                out.append(None)
                continue
            if branch != 1:
                raise ValueError
        n, p = _varint(body, p)
        if n < 0 or p + n > len(body):
            raise ValueError
        out.append(body[p:p + n].decode("utf-8"))
        p += n
    if p != len(body):
        raise ValueError
    if sid == 11:
        out.append(None)
    return out


def _expected_pageviews(folder=DATA):
    registry = {r["schema_id"]: r["subject"] for r in _table("schema_registry", folder)}
    good, reasons = [], {}
    for r in _table("pageview_topic", folder):
        v, key = r["value"], (r["topic"], r["partition"], r["offset"])
        if v is None:
            reasons[key] = "null_value"
            continue
        if len(v) < 5 or v[0] != 0:
            reasons[key] = "no_frame"
            continue
        sid = int.from_bytes(v[1:5], "big")
        if sid not in registry:
            reasons[key] = "unknown_schema"
        elif registry[sid] != r["topic"] + "-value":
            reasons[key] = "wrong_subject"
        else:
            try:
                good.append((r["partition"], r["offset"], *_pageview(v[5:], sid)))
            except (ValueError, IndexError, UnicodeDecodeError):
                reasons[key] = "bad_body"
    return sorted(good), reasons


@pytest.mark.parametrize("folder", [DATA, "odd"])
def test_decode_pageviews_matches_plain_reader(spark, folder):
    good, _ = _expected_pageviews(folder)
    got = tj.decode_pageviews(spark, sf_dir(folder)).select(
        "partition", "offset", "viewtime", "userid", "pageid", "agent").collect()
    assert sorted(map(tuple, got)) == good


def test_rejects_match_plain_reader(spark):
    _, reasons = _expected_pageviews()
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"]
           for r in tj.decode_rejects(spark, sf_dir(DATA)).where("topic = 'pageviews'").collect()}
    assert got == reasons


def test_decoded_and_rejected_cover_every_envelope_once(spark):
    d = sf_dir(DATA)
    keys = ["partition", "offset"]
    pv = tj.decode_pageviews(spark, d).select(F.lit("pageviews").alias("topic"), *keys)
    us = tj.decode_users(spark, d).select(F.lit("users").alias("topic"), *keys)
    rej = tj.decode_rejects(spark, d).select("topic", *keys)
    union = pv.unionByName(us).unionByName(rej)
    total = len(_table("pageview_topic")) + len(_table("user_topic"))
    assert union.count() == total
    assert union.distinct().count() == total


def test_users_round_trip_to_original_bytes(spark):
    d = sf_dir(DATA)
    registry = tj.registry_of(spark, d)
    users = tj.decode_users(spark, d)
    env = spark.read.parquet(os.path.join(d, "user_topic.parquet")).select(
        "partition", "offset", F.col("value").alias("original"))
    v2 = env.where(F.conv(F.hex(F.substring("original", 2, 4)), 16, 10) == "28")
    encoded = tj.encode_records(users, registry, "users-value", keep=["partition", "offset"])
    joined = v2.join(encoded, ["partition", "offset"])
    assert joined.count() == v2.join(users, ["partition", "offset"]).count() > 0
    assert joined.where(F.col("value") != F.col("original")).count() == 0


def test_encode_pageviews_law(spark):
    d = sf_dir(DATA)
    registry = tj.registry_of(spark, d)
    encoded, seen = tj.encode_views(lb.page_views(spark, d), registry)
    rows = encoded.collect()
    decode = record_decoder(registry.by_id[27].schema, registry.by_id[27].schema)
    got = sorted((r["partition"], r["offset"], *decode(bytes(r["value"])[5:]).values()) for r in rows)
    views = [v for v in _table("view_archive") if v["viewtime"] is not None]
    want = sorted((v["partition"], v["offset"], v["viewtime"], v["userid"], v["pageid"], v["agent"]) for v in views)
    assert got == want
    assert all(bytes(r["value"])[:5] == b"\x00\x00\x00\x00\x1b" for r in rows)
    metrics = seen.get
    assert metrics["rows"] - metrics["null_viewtime"] == len(rows)


def test_encode_topic_law(spark):
    d = sf_dir(DATA)
    registry = tj.registry_of(spark, d)
    schema = registry.latest("top_pages-value").schema
    decode = record_decoder(schema, schema)
    got = sorted((tuple(decode(bytes(r["value"])[5:]).values()) for r in tj.encode_topic(spark, d).collect()),
                 key=repr)
    want = sorted((tuple(r) for r in lb.top_pages_exact(spark, d).collect()), key=repr)
    assert got == want


def test_sink_replays_replace_batches(spark, work):
    d = sf_dir("sf0.001")
    registry = tj.registry_of(spark, d)
    board = lb.top_pages_per_trigger(spark, d).cache()
    path = os.path.join(work, "sink")
    tj.publish_per_trigger(board, registry, path)
    first = spark_rows(spark.read.parquet(path))
    tj.publish_per_trigger(board, registry, path)
    assert spark_rows(spark.read.parquet(path)) == first
    one_minute = board.agg(F.min("trigger_minute")).first()[0]
    tj.publish_per_trigger(board.where(F.col("trigger_minute") == one_minute), registry, path)
    assert spark_rows(spark.read.parquet(path)) == first
    assert len(first) == board.count()


def test_late_records_match_plain_scan(spark):
    want = []
    for name in ["pageview_topic", "user_topic"]:
        rows = sorted(_table(name), key=lambda r: (r["partition"], r["offset"]))
        best = {}
        for r in rows:
            k = (r["topic"], r["partition"])
            prior = best.get(k)
            ts = r["timestamp"]
            if prior is not None and (prior - ts).total_seconds() > 10:
                want.append((r["topic"], r["partition"], r["offset"], round((prior - ts).total_seconds() * 1000)))
            best[k] = ts if prior is None else max(prior, ts)
    got = sorted((r["topic"], r["partition"], r["offset"], r["lag_ms"])
                 for r in tj.late_records(spark, sf_dir(DATA)).collect())
    assert got == sorted(want)


def test_late_records_with_tiny_blocks(spark):
    from hopboard.operators.quality import late_arrivals
    env = tj._envelopes(spark, sf_dir(DATA))
    assert spark_rows(late_arrivals(env, block=7)) == spark_rows(late_arrivals(env))


def test_offset_ranges(spark):
    sql = """
    SELECT topic, partition, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
           min(timestamp) AS first_ts, max(timestamp) AS last_ts
    FROM (SELECT * FROM pageview_topic UNION ALL SELECT * FROM user_topic) GROUP BY topic, partition"""
    assert spark_rows(tj.topic_offset_ranges(spark, sf_dir(DATA))) == duck_rows(sql, sf_dir(DATA))


def test_schema_usage(spark):
    rows = {(r["topic"], r["schema_id"]): r for r in tj.schema_usage_job(spark, sf_dir(DATA)).collect()}
    good, reasons = _expected_pageviews()
    pv_records = sum(r["records"] for (t, _), r in rows.items() if t == "pageviews")
    pv_decoded = sum(r["decoded"] for (t, _), r in rows.items() if t == "pageviews")
    assert pv_records == len(_table("pageview_topic"))
    assert pv_decoded == len(good)
    assert rows[("pageviews", 27)]["version"] == 2
    assert rows[("pageviews", 999)]["version"] is None


def test_qualify_columns_renames_and_checks(spark):
    from hopboard.operators.records import qualify_columns
    out = tj.qualify_pageviews(spark, sf_dir("sf0.001"))
    assert out.columns == ["pageviews_timestamp", "viewtime", "pageviews_userid", "pageid", "agent"]
    df = spark.createDataFrame([(1, "a")], "timestamp int, pageid string")
    with pytest.raises(ValueError, match="no such column"):
        qualify_columns(df, "pageviews")
    clash = spark.createDataFrame([(1, "a", "b")], "timestamp int, userid string, pageviews_userid string")
    with pytest.raises(ValueError, match="already have"):
        qualify_columns(clash, "pageviews")


def test_views_read_through_a_schema_of_the_consumer(spark):
    for folder in ("sf0.01", "odd"):
        data = sf_dir(folder)
        decoded = tj.decode_pageviews(spark, data)
        envelopes = spark.read.parquet(f"{data}/pageview_topic.parquet").selectExpr(
            "partition", "offset", "timestamp", "hex(substring(value, 2, 4)) = '0000000B' AS old")
        want = decoded.select("partition", "offset", "userid", "pageid", "viewtime", "agent").join(
            envelopes, ["partition", "offset"]).selectExpr(
            "timestamp", "partition", "offset", "userid AS visitor", "pageid AS page", "double(viewtime) AS duration",
            "if(old, 'unknown', agent) AS agent")
        assert spark_rows(tj.renamed_views(spark, data)) == spark_rows(want)
