"""Landed tables of the click stream: decoded page views and user records.

Readers take the folder that holds the tables and return plain DataFrames;
projections happen in the callers so that Parquet scans read only the columns
a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VIEW_ARCHIVE = "view_archive"
USER_ARCHIVE = "user_archive"
PAGEVIEW_TOPIC = "pageview_topic"
USER_TOPIC = "user_topic"
SCHEMA_REGISTRY = "schema_registry"
PROFILE_TOPIC = "profile_topic"
PROFILE_SCHEMAS = "profile_schemas"
VIEW_FEED = "view_feed"
USER_FEED = "user_feed"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def entries_of(folder: str, glob: str) -> str:
    """Path of the entries of ``folder`` that match ``glob``, for streams too: each a file or a folder of files.

    A stream takes a plain path for a folder. The braces make it a pattern even without wildcards,
    so that a table may also be a single file.
    """
    return f"{folder.rstrip('/')}/{{{glob}}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed page views: view_ts, partition, offset, userid, pageid, viewtime, agent."""
    return read_table(spark, data_dir, VIEW_ARCHIVE)


def user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed user records: user_ts, partition, offset, userid, gender and profile fields."""
    return read_table(spark, data_dir, USER_ARCHIVE)
