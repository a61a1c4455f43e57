"""Interval join: match rows of two event tables on a key within a time band.

A view at time t pairs with every user record of the same key whose time lies in
[t - before, t + after], both ends inclusive; with ``how="left"`` a view without
partners appears once with nulls on the right.

On tables the join adds a time bucket to the equality key. Each left row sits in
the bucket of its own time; each right row is copied into every bucket whose
left rows it can reach (one or two when the bucket is at least as wide as the
band, more for narrower buckets, which suit extremely active keys). A pair therefore meets in exactly one task, a very active key is spread
over as many tasks as it has buckets, and each task compares a view only with
the records of one bucket plus the band. Streams use the same key: the
stream-stream join keeps the band condition for state eviction, and the
bucket keeps each probe to one user-minute of buffered records.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopboard import defaults

BUCKET_COL = "_join_bucket"


def _bucket_of(micros: Column, width_us: int) -> Column:
    """floor(micros / width) in exact integer arithmetic."""
    w = F.lit(width_us)
    return ((micros - F.pmod(micros, w)) / w).cast("long")


def band_condition(left_time: Column, right_time: Column,
                   before: timedelta, after: timedelta) -> Column:
    """right_time within [left_time - before, left_time + after], inclusive."""
    return (right_time >= left_time - F.expr(defaults.interval_sql(before))) & (
        right_time <= left_time + F.expr(defaults.interval_sql(after))
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    before: timedelta = defaults.BAND_BEFORE,
    after: timedelta = defaults.BAND_AFTER,
    how: str = "left",
    bucket: timedelta | None = defaults.JOIN_BUCKET,
) -> DataFrame:
    """Join ``right`` rows to ``left`` rows of equal key within the time band.

    ``how`` is "left", "inner" or "anti" (left rows with no partner). Column
    names of the two sides must differ; keys match on exact values and a null
    key never matches. ``bucket=None`` joins on the key alone (for streams).
    """
    if set(left.columns) & set(right.columns):
        clash = sorted(set(left.columns) & set(right.columns))
        raise ValueError(f"interval_join: both sides have columns {clash}; rename one side")
    joins = {"left": "left_outer", "inner": "inner", "anti": "left_anti"}
    if how not in joins:
        raise ValueError(f"interval_join: how must be one of {sorted(joins)}")
    lt, rt = F.col(left_time), F.col(right_time)
    cond = (F.col(left_key) == F.col(right_key)) & band_condition(lt, rt, before, after)
    if bucket is None:
        return left.join(right, cond, joins[how])

    width = defaults.micros(bucket)
    if width <= 0:
        raise ValueError("interval_join: bucket must be a positive duration")
    lb, rb = "_l" + BUCKET_COL, "_r" + BUCKET_COL
    left_b = left.withColumn(lb, _bucket_of(F.unix_micros(lt), width))
    r_us = F.unix_micros(rt)
    right_b = right.where(F.col(right_key).isNotNull()).withColumn(
        rb,
        F.explode(
            F.sequence(
                _bucket_of(r_us - F.lit(defaults.micros(after)), width),
                _bucket_of(r_us + F.lit(defaults.micros(before)), width),
            )
        ),
    )
    cond = cond & (F.col(lb) == F.col(rb))
    joined = left_b.join(right_b, cond, joins[how])
    return joined.drop(lb, rb)


def interval_match_counts(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    label: str,
    before: timedelta = defaults.BAND_BEFORE,
    after: timedelta = defaults.BAND_AFTER,
    bucket: timedelta = defaults.JOIN_BUCKET,
    weight: str = "mult",
    copies: str | None = None,
    matched: str | None = None,
) -> DataFrame:
    """For each left row, how many right rows of each ``label`` value fall in its band.

    This is the interval left join counted instead of enumerated: one output
    row per (left row, label value with at least one partner) whose ``weight``
    is the number of partners with that label, or one row with a null label
    and weight 1 for a left row without partners. Summing ``x * weight`` over
    it equals summing ``x`` over the join's pairs, and distinct counts of left
    columns are unchanged, but the cost is linear in the input: a key with
    thousands of records in one band adds thousands of rows, not millions of
    pairs. With a name in ``copies``, identical left rows are merged: that column
    then holds their number, which the weight includes. ``matched`` names an
    optional flag telling partner rows from the row of a left row without
    partners.

    Plan: left rows and right rows (copied into the buckets they can reach)
    are shuffled once on (key, bucket). In time order, the right rows up to
    t + after less those before t - before are a left row's partners. They are
    counted over all labels first; left rows that have any are then repeated for
    the labels present in their group and counted per label. Nothing else is
    shuffled or held: a task sorts its rows, which may spill, and passes them on.
    """
    width = defaults.micros(bucket)
    if width <= 0:
        raise ValueError("interval_match_counts: bucket must be a positive duration")
    if weight in left.columns or label in left.columns:
        raise ValueError("interval_match_counts: left side already has the label or weight column")
    b_us, a_us = defaults.micros(before), defaults.micros(after)
    types = {f.name: f.dataType for f in left.schema.fields}
    lt_us, rt_us = F.unix_micros(F.col(left_time)), F.unix_micros(F.col(right_time))
    # The key and the time of a left row stand in _k and _t; the other columns are carried along.
    carried = [c for c in left.columns if c not in (left_key, left_time)]
    no_label = F.lit(None).cast(right.schema[label].dataType)
    lefts = left.select(
        F.col(left_key).alias("_k"), _bucket_of(lt_us, width).alias("_b"), lt_us.alias("_t"),
        F.lit(0).alias("_right"), no_label.alias("_label"), *carried,
    )
    rights = right.where(F.col(right_key).isNotNull()).select(
        F.col(right_key).cast(types[left_key]).alias("_k"),
        F.explode(F.sequence(_bucket_of(rt_us - F.lit(a_us), width),
                             _bucket_of(rt_us + F.lit(b_us), width))).alias("_b"),
        rt_us.alias("_t"), F.lit(1).alias("_right"), F.col(label).alias("_label"),
        *[F.lit(None).cast(types[c]).alias(c) for c in carried],
    )
    rows = lefts.unionByName(rights).repartition("_k", "_b")
    number = F.lit(1)
    if copies:
        rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
        number = F.col("_copies")

    def partners(*group: str) -> Column:
        """Right rows of the same group within the band of each row."""
        ordered = Window.partitionBy(*group).orderBy("_t")
        until, too_early = (F.sum(F.col("_right") * number).over(ordered.rangeBetween(Window.unboundedPreceding, end))
                            for end in (a_us, -b_us - 1))
        return F.coalesce(until, F.lit(0)) - F.coalesce(too_early, F.lit(0))

    # Labels among the right rows of each (key, bucket); a struct keeps null as a value.
    present = F.collect_set(F.when(F.col("_right") == 1, F.struct(F.col("_label").alias("g")))).over(
        Window.partitionBy("_k", "_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    own = F.array(F.struct(F.col("_label").alias("g")))
    counted = rows.withColumn("_n", partners("_k", "_b")).withColumn("_present", present)
    labels = F.when((F.col("_right") == 1) | (F.col("_n") == 0), own).otherwise(F.col("_present"))
    per_label = (
        counted.withColumn("_matched", F.col("_n") > 0).withColumn("_g", F.explode(labels)).drop("_n", "_present", "_label")
        .withColumn("_label", F.col("_g.g")).drop("_g").withColumn("_n", partners("_k", "_b", "_label"))
        .where((F.col("_right") == 0) & (~F.col("_matched") | (F.col("_n") > 0)))
    )
    restored = {left_key: F.col("_k"), left_time: F.timestamp_micros("_t")}
    extra = [F.col("_copies").alias(copies)] if copies else []
    extra += [F.col("_matched").alias(matched)] if matched else []
    return per_label.select(
        *[restored.get(c, F.col(c)).alias(c) for c in left.columns], F.col("_label").alias(label),
        (F.when(F.col("_matched"), F.col("_n")).otherwise(1) * number).cast("long").alias(weight), *extra)
