"""Pairs of groups that share a large part of their members, without comparing all groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopboard.session import cut_lineage

#: Members by which a group looks for partners, and the sketch's size as a power of two.
SAMPLE = 512
SKETCH = 14
#: Groups whose sketches travel together, and the sketch entries (8 bytes each) that they hold, at most about.
BLOCK_GROUPS = 512
BLOCK_ENTRIES = 1 << 20


def shared_members(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``pairs`` (a, b, ...) with ``shared``, the estimated number of members in both groups.

    ``groups`` holds (group, size, sketch). Groups are dealt into blocks, and all
    pairs between two blocks are measured together: a sketch is sent once for
    every block in which its group has partners, not once for every partner.
    """
    count, entries = groups.agg(F.count("*"), F.sum(F.least("size", F.lit(1 << SKETCH)))).first()
    blocks = max(1, -(-count // BLOCK_GROUPS), -(-(entries or 0) // BLOCK_ENTRIES))
    one, other = (F.pmod(F.xxhash64(n), F.lit(blocks)) for n in "ab")
    placed = pairs.withColumn("cell", F.least(one, other) * blocks + F.greatest(one, other))
    sketches = (
        placed.select("cell", F.explode(F.array("a", "b")).alias("group")).distinct()
        .join(groups.select("group", "sketch"), "group").groupBy("cell")
        .agg(F.map_from_entries(F.collect_list(F.struct("group", "sketch"))).alias("sketches"))
    )

    def measured(pair):
        in_both = F.theta_intersection(*(F.element_at("sketches", pair[n]) for n in "ab"))
        return F.struct(*[pair[c].alias(c) for c in pairs.columns], F.theta_sketch_estimate(in_both).alias("shared"))

    return (placed.groupBy("cell").agg(F.collect_list(F.struct(*pairs.columns)).alias("pairs")).join(sketches, "cell")
            .select(F.inline(F.transform("pairs", measured))))


def overlapping_groups(members: DataFrame, group: str, member: str, least: float) -> DataFrame:
    """(a, b, shared, overlap), a < b: pairs of groups whose estimated overlap is ``least`` or more.

    The overlap is the number of members in both groups over that in either.
    Repeated rows count once, rows with a null do not count.

    Every group looks for partners by the SAMPLE members of lowest hash. Similar
    groups have many of these in common, so each may leave out as many as a
    pair must share, less one, and leaves out those in most groups: a member
    of nearly all groups doesn't bring all of them together. Pairs that meet are
    then measured by theta sketches, which are exact for groups of up to 2^SKETCH
    members and within about 0.01 of the overlap beyond.
    """
    rows = members.select(F.col(group).alias("group"), F.col(member).alias("member")).dropna().distinct()
    groups = cut_lineage(rows.groupBy("group").agg(
        F.count("*").alias("size"), F.theta_sketch_agg("member", SKETCH).alias("sketch")), "overlapping-groups")
    spread = rows.groupBy("member").agg(F.count("*").alias("groups"))

    lowest = Window.partitionBy("group").orderBy(F.xxhash64("member"), "member")
    sample = rows.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= SAMPLE).drop("place")
    rarest = Window.partitionBy("group").orderBy("groups", "member")
    # In a sample the shared part varies; half of what is expected is certain enough.
    must_share = F.when(F.col("size") <= SAMPLE, F.ceil(F.col("size") * (least * 0.9))).otherwise(int(SAMPLE * least / 2))
    looking = (
        sample.join(spread, "member").join(groups.select("group", "size"), "group")
        .withColumn("place", F.row_number().over(rarest))
        .where(F.col("place") <= F.least("size", F.lit(SAMPLE)) - must_share + 1)
        .select("member", "group", "size")
    )
    one, other = (looking.select("member", F.col("group").alias(n), F.col("size").alias(f"size_{n}")) for n in "ab")
    alike = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * (least * 0.9)
    met = one.join(other, "member").where((F.col("a") < F.col("b")) & alike).select("a", "b", "size_a", "size_b").distinct()
    return (
        shared_members(met, groups)
        .withColumn("overlap", F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
        .where(F.col("overlap") >= least).select("a", "b", "shared", "overlap")
    )
