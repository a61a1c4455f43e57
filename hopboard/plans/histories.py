"""Jobs over users' histories: visits, profiles in force and current profiles, and the growing view archive.

Each takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopboard import defaults
from hopboard.operators import histories
from hopboard.operators.quality import retried_records
from hopboard.operators.records import decode_topic, decoded_rows, rejected_rows
from hopboard.plans.topic_jobs import registry_of
from hopboard.session import cut_lineage, run_dir
from hopboard.sources.registry import Registry, load_registry
from hopboard.sources.tables import (
    PAGEVIEW_TOPIC,
    PROFILE_SCHEMAS,
    PROFILE_TOPIC,
    page_views,
    read_table,
    user_records,
)

RECORD_ID = ["partition", "offset"]
VIEW_COLUMNS = ["view_ts", *RECORD_ID, "userid", "pageid", "viewtime", "agent"]
PROFILE_FIELDS = ["registertime", "regionid", "gender", "interests"]


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's page views grouped into visits, repeated deliveries counted once."""
    views = page_views(spark, data_dir).select(*RECORD_ID, "userid", "view_ts", "pageid", "viewtime")
    return histories.user_sessions(views.where("userid IS NOT NULL").dropDuplicates(RECORD_ID))


def views_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page view, once, with the user record in force at that moment."""
    views = page_views(spark, data_dir).select(*RECORD_ID, "view_ts", "userid", "pageid", "viewtime")
    users = user_records(spark, data_dir).select("user_ts", "offset", "partition", "userid", "regionid", "gender")
    return histories.record_in_force(views, users, "userid", "view_ts", "user_ts", ["offset", "partition"],
                                     ["regionid", "gender"])


def extended_archive(archive: DataFrame, envelopes: DataFrame, registry: Registry) -> DataFrame:
    """The archived views, each once, and the topic's decodable records that the archive lacks.

    Producer retries, records that repeat the previous offset, are left out.
    """
    decoded = decode_topic(envelopes, registry, defaults.PAGEVIEWS_TOPIC, keep=["topic", "timestamp", *RECORD_ID])
    arrived = (
        decoded_rows(decoded, ["userid", "pageid", "viewtime", "agent"])
        .withColumnRenamed("timestamp", "view_ts").dropDuplicates(RECORD_ID)
        .join(archive.select(*RECORD_ID), RECORD_ID, "left_anti")
        .join(retried_records(envelopes).select(*RECORD_ID), RECORD_ID, "left_anti")
    )
    return archive.dropDuplicates(RECORD_ID).select(*VIEW_COLUMNS).unionByName(arrived.select(*VIEW_COLUMNS))


def extend_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view archive brought up to date from the topic, written as a new table; a second run adds nothing."""
    path = f"{run_dir(spark, 'extend_archive')}/view_archive.parquet"
    extended_archive(page_views(spark, data_dir), read_table(spark, data_dir, PAGEVIEW_TOPIC),
                     registry_of(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def newest_profiles(checked: DataFrame) -> DataFrame:
    """(key, last): the newest record of each key of a decoded changelog; last.reason is set where it deletes.

    ``checked`` comes from ``decode_topic`` with the key kept. Undecodable values
    and records without a key do not count; a null value deletes.
    """
    counted = checked.where("key IS NOT NULL AND (reason IS NULL OR reason = 'null_value')")
    return counted.groupBy("key").agg(
        F.max_by(F.struct("timestamp", "event", "reason"), F.struct("offset", "partition")).alias("last"))


def current_profiles(checked: DataFrame) -> DataFrame:
    """The newest record of each key of a decoded changelog, unless it deletes the profile."""
    return newest_profiles(checked).where("last.reason IS NULL").select(
        F.col("key").cast("string").alias("userid"), F.col("last.timestamp").alias("updated_at"),
        F.timestamp_millis("last.event.registertime").alias("registertime"),
        *[F.col(f"last.event.{c}").alias(c) for c in PROFILE_FIELDS[1:]])


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profiles from the profile changelog; values that do not decode are quarantined with the reason.

    The topic is decoded once, into a table that feeds both.
    """
    work = run_dir(spark, "user_profiles")
    decode_topic(read_table(spark, data_dir, PROFILE_TOPIC), load_registry(read_table(spark, data_dir, PROFILE_SCHEMAS)),
                 defaults.PROFILES_TOPIC, keep=["topic", "timestamp", *RECORD_ID, "key"], fields=PROFILE_FIELDS,
                 ).write.parquet(f"{work}/decoded")
    checked = spark.read.parquet(f"{work}/decoded")
    rejected_rows(checked).where("reason != 'null_value'").write.parquet(f"{work}/quarantine")
    return current_profiles(checked)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both archives written anew without any record of users whose profile is deleted; returns the page views.

    All other rows stay as they are, repeated deliveries and views without a user
    included. A second run on the result removes nothing.
    """
    work = run_dir(spark, "erase_users")
    checked = decode_topic(
        read_table(spark, data_dir, PROFILE_TOPIC), load_registry(read_table(spark, data_dir, PROFILE_SCHEMAS)),
        defaults.PROFILES_TOPIC, keep=["timestamp", *RECORD_ID, "key"], fields=["registertime"])
    erased = newest_profiles(checked).where("last.reason IS NOT NULL").select(F.col("key").cast("string").alias("userid"))
    erased = cut_lineage(erased, "erase_users")
    for name, archive in (("view_archive", page_views(spark, data_dir)), ("user_archive", user_records(spark, data_dir))):
        archive.join(erased, "userid", "left_anti").select(*archive.columns).write.parquet(f"{work}/{name}.parquet")
    return page_views(spark, work).select(*VIEW_COLUMNS)
