"""Checks over topic envelopes: offset coverage, late arrival and schema use."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopboard import defaults
from hopboard.sources.registry import Registry


def offset_ranges(envelopes: DataFrame) -> DataFrame:
    """Per (topic, partition): records, first/last offset and first/last timestamp."""
    return envelopes.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def late_arrivals(envelopes: DataFrame, lateness: timedelta = defaults.WATERMARK,
                  block: int = 1 << 20) -> DataFrame:
    """Records whose timestamp is more than ``lateness`` behind what their partition delivered before.

    "Before" is every smaller offset of the same topic partition. The running
    maximum is computed in two levels so no task holds a whole partition:
    offsets are cut into blocks of ``block``; each block's maximum is carried
    forward over the (small) table of blocks, and within a block a window over
    offsets supplies the rest.
    """
    keys = ["topic", "partition"]
    e = envelopes.select(*keys, "offset", "timestamp").withColumn(
        "_blk", F.floor(F.col("offset") / F.lit(block)).cast("long"))
    blocks = e.groupBy(*keys, "_blk").agg(F.max("timestamp").alias("_blk_max"))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, "_blk", F.max("_blk_max").over(earlier_blocks).alias("_before"))
    earlier_rows = Window.partitionBy(*keys, "_blk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    e = e.withColumn("_within", F.max("timestamp").over(earlier_rows))
    j = e.join(blocks, keys + ["_blk"], "left")
    prior = F.greatest(F.col("_within"), F.col("_before"))
    lag = (F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))) / F.lit(1000)
    return j.where(F.col("timestamp") < prior - F.expr(defaults.interval_sql(lateness))).select(
        *keys, "offset", "timestamp", F.floor(lag).cast("long").alias("lag_ms")
    )


def schema_usage(checked: DataFrame, registry: Registry) -> DataFrame:
    """Per topic and framed schema id: records, how many decode, and the id's registry version.

    ``checked`` is the output of ``decode_topic`` (schema_id and reason per envelope).
    """
    ids = registry.ids()
    pairs = [x for i in ids for x in (F.lit(i), F.lit(registry.by_id[i].version))]
    version = F.element_at(F.create_map(*pairs), F.col("schema_id")) if pairs else F.lit(None)
    return checked.groupBy("topic", "schema_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("decoded"),
    ).select("topic", "schema_id", version.cast("int").alias("version"), "records", "decoded")


def retried_records(envelopes: DataFrame) -> DataFrame:
    """Envelopes that repeat the previous offset's key, value and timestamp: producer retries.

    Each record is matched with the record at the next offset of its topic
    partition by an equality join on (topic, partition, offset + 1), so no
    task needs a partition's records in order. Null keys or values compare
    equal to null (a repeated tombstone is a retry too). Only digests of keys
    and values are shuffled.
    """
    cols = ["topic", "partition", "offset", "key", "value", "timestamp"]
    cur = envelopes.select("topic", "partition", "offset", F.sha2("key", 256).alias("key"),
                           F.sha2("value", 256).alias("value"), "timestamp")
    prev = cur.select(*[F.col(c).alias(f"_p_{c}") for c in cols])
    cond = ((cur["topic"] == prev["_p_topic"]) & (cur["partition"] == prev["_p_partition"])
            & (cur["offset"] == prev["_p_offset"] + 1)
            & cur["key"].eqNullSafe(prev["_p_key"]) & cur["value"].eqNullSafe(prev["_p_value"])
            & (cur["timestamp"] == prev["_p_timestamp"]))
    return cur.join(prev, cond, "left_semi").select("topic", "partition", "offset", "timestamp")
