"""Batch jobs over the raw topics: decode, quarantine, validate, encode and publish.

Functions named after a query take ``(spark, data_dir)``, where ``data_dir``
holds the landed envelope tables (pageview_topic, user_topic) and the
schema_registry table, and return a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hopboard import defaults
from hopboard.functions.timefns import epoch_minutes
from hopboard.operators.quality import late_arrivals, offset_ranges, retried_records, schema_usage
from hopboard.operators.records import (
    decode_topic,
    decoded_rows,
    encode_records,
    flatten_payload,
    pack_record,
    qualify_columns,
    rejected_rows,
)
from hopboard.plans import leaderboard as lb
from hopboard.session import run_dir, size_shuffles
from hopboard.sources.registry import Registry, load_registry, subject_for
from hopboard.sources.tables import (
    PAGEVIEW_TOPIC,
    SCHEMA_REGISTRY,
    USER_TOPIC,
    page_views,
    read_table,
)
from hopboard.sources.topics import write_batches

log = logging.getLogger(__name__)

PAGEVIEW_FIELDS = ["viewtime", "userid", "pageid", "agent"]
USER_FIELDS = ["registertime", "userid", "regionid", "gender", "interests", "contactinfo"]
ENVELOPE_ID = ["timestamp", "partition", "offset"]


def registry_of(spark: SparkSession, data_dir: str) -> Registry:
    return load_registry(read_table(spark, data_dir, SCHEMA_REGISTRY))


def _checked(spark: SparkSession, data_dir: str, table: str, topic: str,
             registry: Registry | None = None, fields: list[str] | None = None) -> DataFrame:
    registry = registry or registry_of(spark, data_dir)
    env = read_table(spark, data_dir, table)
    return decode_topic(env, registry, topic, keep=["topic", *ENVELOPE_ID], fields=fields)


def decode_with_quarantine(checked: DataFrame, fields: list[str], out_dir: str) -> DataFrame:
    """Write decoded rows and rejects from one decoding pass; return the decoded rows.

    Both land in one table partitioned by outcome, so every envelope is decoded
    once and the quarantine (topic, partition, offset, reason) sits next to
    the records.
    """
    flat = checked.select(
        "topic", *ENVELOPE_ID, *[F.col(f"event.{f}").alias(f) for f in fields], "reason",
        F.when(F.col("reason").isNull(), F.lit("records")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    flat.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    log.info("decoded records and quarantine written under %s", out_dir)
    landed = checked.sparkSession.read.parquet(out_dir)
    return landed.where(F.col("outcome") == "records").select(*ENVELOPE_ID, *fields)


def decode_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pageview records of the topic, in the latest pageviews schema; rejects quarantined."""
    checked = _checked(spark, data_dir, PAGEVIEW_TOPIC, defaults.PAGEVIEWS_TOPIC)
    return decode_with_quarantine(checked, PAGEVIEW_FIELDS, run_dir(spark, "decode_pageviews"))


def decode_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user records of the topic, lists and contact record included; rejects quarantined."""
    checked = _checked(spark, data_dir, USER_TOPIC, defaults.USERS_TOPIC)
    return decode_with_quarantine(checked, USER_FIELDS, run_dir(spark, "decode_users"))


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes of either topic that do not decode, with the first reason that applies."""
    registry = registry_of(spark, data_dir)
    pv = _checked(spark, data_dir, PAGEVIEW_TOPIC, defaults.PAGEVIEWS_TOPIC, registry, fields=[])
    us = _checked(spark, data_dir, USER_TOPIC, defaults.USERS_TOPIC, registry, fields=[])
    return rejected_rows(pv).unionByName(rejected_rows(us))


def schema_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and framed schema id: records, decoded records and registry version."""
    registry = registry_of(spark, data_dir)
    pv = _checked(spark, data_dir, PAGEVIEW_TOPIC, defaults.PAGEVIEWS_TOPIC, registry, fields=[])
    us = _checked(spark, data_dir, USER_TOPIC, defaults.USERS_TOPIC, registry, fields=[])
    cols = ["topic", "schema_id", "reason"]
    return schema_usage(pv.select(*cols).unionByName(us.select(*cols)), registry)


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["topic", "partition", "offset", "timestamp"]
    return (read_table(spark, data_dir, PAGEVIEW_TOPIC).select(*cols)
            .unionByName(read_table(spark, data_dir, USER_TOPIC).select(*cols)))


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records held, offset range and time range."""
    return offset_ranges(_envelopes(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes more than 10 s behind the newest earlier record of their partition."""
    return late_arrivals(_envelopes(spark, data_dir))


def qualify_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed page-view records as the join expects them, time and user id prefixed by the topic."""
    checked = _checked(spark, data_dir, PAGEVIEW_TOPIC, defaults.PAGEVIEWS_TOPIC)
    ok = checked.where(F.col("reason").isNull())
    return qualify_columns(flatten_payload(ok, "timestamp", "event"), defaults.PAGEVIEWS_TOPIC)


def topic_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decoded page views and user records of the topics, in the shape of the landed tables."""
    registry = registry_of(spark, data_dir)
    size_shuffles(*(read_table(spark, data_dir, table) for table in (PAGEVIEW_TOPIC, USER_TOPIC)))
    pv_fields, us_fields = ["userid", "pageid", "viewtime"], ["userid", "gender"]
    pv = decoded_rows(_checked(spark, data_dir, PAGEVIEW_TOPIC, defaults.PAGEVIEWS_TOPIC, registry, pv_fields),
                      pv_fields)
    us = decoded_rows(_checked(spark, data_dir, USER_TOPIC, defaults.USERS_TOPIC, registry, us_fields),
                      us_fields)
    return (pv.select(F.col("timestamp").alias("view_ts"), "userid", "pageid", "viewtime"),
            us.select(F.col("timestamp").alias("user_ts"), "userid", "gender"))


def top_pages_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch replay of the raw topics: decode both, then the top_pages leaderboard."""
    return lb.top_pages_plan(*topic_inputs(spark, data_dir))


#: How the page reports read views: fields under their own names, with view time as a double.
REPORT_VIEW = {
    "type": "record", "name": "view", "fields": [
        {"name": "visitor", "type": ["null", "string"], "default": None, "aliases": ["userid"]},
        {"name": "page", "type": ["null", "string"], "default": None, "aliases": ["pageid"]},
        {"name": "duration", "type": "double", "aliases": ["viewtime"]},
        {"name": "agent", "type": ["string", "null"], "default": "unknown"},
    ],
}


def renamed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views read through a consumer's own schema, whatever schema they were written with."""
    decoded = decode_topic(read_table(spark, data_dir, PAGEVIEW_TOPIC), registry_of(spark, data_dir),
                           defaults.PAGEVIEWS_TOPIC, keep=["timestamp", "partition", "offset"], read_as=REPORT_VIEW)
    return decoded_rows(decoded)


def encode_leaderboard(board: DataFrame, registry: Registry, keep: list[str] | None = None) -> DataFrame:
    """Framed output records of the registered output schema, one per leaderboard row."""
    return encode_records(board, registry, subject_for(defaults.TOP_PAGES_TOPIC), keep)


def encode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact leaderboard rows as framed output records."""
    return encode_leaderboard(lb.top_pages_exact(spark, data_dir), registry_of(spark, data_dir))


def encode_views(views: DataFrame, registry: Registry) -> tuple[DataFrame, Observation]:
    """Landed views as framed records of the latest pageviews schema.

    Views with null viewtime cannot be written under that schema and are left
    out; the returned Observation counts them once the result has been computed.
    """
    seen = Observation("encode_pageviews")
    counted = views.observe(seen, F.count(F.lit(1)).alias("rows"),
                            F.count(F.when(F.col("viewtime").isNull(), 1)).alias("null_viewtime"))
    kept = counted.where(F.col("viewtime").isNotNull())
    return encode_records(kept, registry, subject_for(defaults.PAGEVIEWS_TOPIC),
                          keep=["partition", "offset"]), seen


def encode_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed page views re-encoded for republishing; null-viewtime rows are left out and their number logged."""
    views = page_views(spark, data_dir)
    logging.getLogger(__name__).warning(
        "%d page views have no view time and are left out", views.where(F.col("viewtime").isNull()).count())
    encoded, _ = encode_views(views, registry_of(spark, data_dir))
    return encoded


def publish_per_trigger(board: DataFrame, registry: Registry, path: str) -> None:
    """Write each trigger minute's leaderboard as framed messages, one folder partition per minute.

    batch_id is the trigger minute in minutes since the epoch; writing a batch
    again replaces its partition, so replays never duplicate messages.
    """
    encoded = encode_leaderboard(
        board.withColumn("batch_id", epoch_minutes("trigger_minute")), registry, keep=["batch_id"])
    write_batches(encoded, path)


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute leaderboards written idempotently as framed messages; returns the sink content."""
    registry = registry_of(spark, data_dir)
    path = run_dir(spark, "topic_sink")
    publish_per_trigger(lb.top_pages_per_trigger(spark, data_dir), registry, path)
    return spark.read.parquet(path).select(F.col("batch_id").cast("long"), "value")


def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded user records with the record time and every payload field as a column."""
    checked = _checked(spark, data_dir, USER_TOPIC, defaults.USERS_TOPIC)
    return flatten_payload(checked.where(F.col("reason").isNull()), "timestamp", "event")


def pack_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact leaderboard rows packed, fields in output order, into one struct column."""
    return pack_record(lb.top_pages_exact(spark, data_dir), "record")


def retried_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries in both topics: records equal to the one at the previous offset."""
    cols = ["topic", "partition", "offset", "key", "value", "timestamp"]
    env = (read_table(spark, data_dir, PAGEVIEW_TOPIC).select(*cols)
           .unionByName(read_table(spark, data_dir, USER_TOPIC).select(*cols)))
    return retried_records(env)
