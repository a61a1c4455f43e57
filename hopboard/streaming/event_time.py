"""Event time on streams: watermarks per input and the policy that combines them."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import timedelta
from typing import Iterator

from pyspark.sql import DataFrame, SparkSession

from hopboard import defaults

POLICY_KEY = "spark.sql.streaming.multipleWatermarkPolicy"


def with_event_time(df: DataFrame, time_col: str, delay: timedelta = defaults.WATERMARK) -> DataFrame:
    """Watermark ``time_col`` ``delay`` behind the newest event seen.

    Stateful operators downstream drop rows older than the watermark and
    evict state behind it.
    """
    return df.withWatermark(time_col, f"{defaults.micros(delay)} microseconds")


@contextmanager
def watermark_policy(spark: SparkSession, policy: str = "max") -> Iterator[None]:
    """Set how the watermarks of several inputs combine while queries start inside the block.

    "max" follows the fastest input (a lagging input loses its late rows);
    "min" waits for the slowest. Spark reads the setting when a query starts
    and keeps it in the checkpoint; the previous session value is restored.
    """
    if policy not in ("min", "max"):
        raise ValueError("watermark policy must be min or max")
    old = spark.conf.get(POLICY_KEY, None)
    spark.conf.set(POLICY_KEY, policy)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(POLICY_KEY)
        else:
            spark.conf.set(POLICY_KEY, old)


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORES = {
    "hdfs": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


@contextmanager
def state_store(spark: SparkSession, kind: str | None) -> Iterator[None]:
    """Choose the state store of queries started inside the block (None keeps the session's).

    "rocksdb" keeps join buffers and window aggregates off the JVM heap, which
    large state needs; "hdfs" keeps them in memory, faster while they fit.
    """
    if kind is None:
        yield
        return
    old = spark.conf.get(STATE_STORE_KEY, None)
    spark.conf.set(STATE_STORE_KEY, STATE_STORES[kind])
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, old)


PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Deal the state of queries started inside the block over ``count`` partitions (None keeps the session's).

    Every trigger reads and writes the state of every partition, five stores
    for a join with an aggregate, however few rows came in. A session set up for
    large tables therefore makes small triggers slow. The number is kept in the
    checkpoint, so a resumed query has that of its first start.
    """
    if count is None:
        yield
        return
    old = spark.conf.get(PARTITIONS_KEY)
    spark.conf.set(PARTITIONS_KEY, str(count))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS_KEY, old)


CHAINED_KEY = "spark.sql.streaming.statefulOperator.allowMultiple"


@contextmanager
def latest_watermark(spark: SparkSession, used: bool) -> Iterator[None]:
    """Let queries started inside the block drop late rows by all triggers before, the last one included.

    Spark otherwise judges them by the watermark of one trigger earlier, as a
    query with several stateful steps needs it. It refuses such a query here. The
    choice is kept in the checkpoint.
    """
    if not used:
        yield
        return
    old = spark.conf.get(CHAINED_KEY, None)
    spark.conf.set(CHAINED_KEY, "false")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(CHAINED_KEY)
        else:
            spark.conf.set(CHAINED_KEY, old)
