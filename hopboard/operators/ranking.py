"""Ranking operators: newest window per key, top k per group, published order.

The filters on rank values sit directly on the window so Spark plans a
WindowGroupLimit: each map task keeps only the leading rows of every group
before the shuffle, so a group with many candidates never reaches one task
whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def recency_rank(df: DataFrame, keys: list[str], order: str = "window_end",
                 name: str = "w_rank") -> DataFrame:
    """rank() of each row within ``keys`` by ``order`` descending: 1 is the newest.

    One key's windows meet in one window task; their number is bounded by the
    time span over the slide (about 60,000 a week), not by the data volume,
    and a single sorted window is cheaper than splitting them (see
    ``split_dense_rank``, which could take ``day_bucket``).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn(name, F.rank().over(w))


def latest_per_key(df: DataFrame, keys: list[str], order: str = "window_end") -> DataFrame:
    """The row with the greatest ``order`` of every key.

    Windows of one key are distinct, so there is one such row. Computed as one
    max_by per column (all pick the same row): fixed-width buffers keep it a
    hash aggregate that combines map-side before the shuffle, instead of
    sorting every window of a key in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    picks = [F.max(order).alias(c) if c == order else F.max_by(F.col(c), F.col(order)).alias(c)
             for c in rest]
    return df.groupBy(*keys).agg(*picks)


def newest_window_only(df: DataFrame, order: str = "window_end") -> DataFrame:
    """Rows whose ``order`` equals its maximum over the whole input.

    The maximum is one row, joined back on equality (a broadcast of one row).
    """
    newest = df.agg(F.max(order).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(order) == F.col("_newest"), "inner").drop("_newest")


def score_order(score: str, tiebreak: list[str] | None = None) -> list[Column]:
    order = [F.col(score).desc_nulls_last()]
    order += [F.col(t).asc_nulls_last() for t in (tiebreak or [])]
    return order


def top_k_per_group(df: DataFrame, group: list[str], score: str, k: int = 10,
                    ties: str = "dense", tiebreak: list[str] | None = None,
                    rank_col: str | None = None) -> DataFrame:
    """Rows whose rank within ``group`` by ``score`` descending (nulls last) is at most ``k``.

    ``ties="dense"`` keeps every row of the first k distinct scores, so ties can
    add rows; ``ties="first"`` keeps exactly k rows, breaking ties by ``tiebreak``
    ascending with nulls last.
    """
    if ties == "dense":
        fn, order = F.dense_rank(), score_order(score)
    elif ties == "first":
        fn, order = F.row_number(), score_order(score, tiebreak)
    else:
        raise ValueError(f"ties must be dense or first, not {ties!r}")
    name = rank_col or "_rank"
    ranked = df.withColumn(name, fn.over(Window.partitionBy(*group).orderBy(*order)))
    kept = ranked.where(F.col(name) <= k)
    return kept if rank_col else kept.drop(name)


def magnitude_bucket(col: Column) -> Column:
    """Order-preserving bucket of a number: eight per power of two, signed."""
    x = col.cast("double")
    return (F.signum(x) * F.floor(F.log2(F.abs(x) + F.lit(1.0)) * F.lit(8.0))).cast("int")


def day_bucket(col: Column) -> Column:
    """Order-preserving bucket of a timestamp: its UTC day."""
    return F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int")


def split_dense_rank(df: DataFrame, group: list[str], score: str, bucket=magnitude_bucket,
                     name: str = "g_rank") -> DataFrame:
    """dense_rank() by ``score`` descending, nulls last, computed in pieces.

    Without a cut-off every row of a group would meet in one window task, so
    distinct scores are cut by ``bucket`` (any order-preserving function to
    an int), ranked within (group, bucket), and shifted by the number of
    distinct scores in higher buckets, read from a small table of bucket sizes.
    A null is one more score, in the lowest bucket.
    """
    gs = [f"_g_{g}" for g in group]
    lowest = F.lit(-(1 << 31)).cast("int")
    values = (df.select(*[F.col(g).alias(c) for g, c in zip(group, gs)], F.col(score).alias("_s"))
              .distinct().withColumn("_rb", F.coalesce(bucket(F.col("_s")), lowest)))
    in_bucket = Window.partitionBy(*gs, "_rb")
    local = values.withColumn("_local", F.dense_rank().over(in_bucket.orderBy(F.col("_s").desc_nulls_last())))
    sizes = local.groupBy(*gs, "_rb").agg(F.max("_local").alias("_n"))
    higher = Window.partitionBy(*gs).orderBy(F.col("_rb").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = sizes.select(*[F.col(c).alias(f"_a{c}") for c in gs], F.col("_rb").alias("_arb"),
                         F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"))
    ranks = local.join(above, [F.col(c).eqNullSafe(F.col(f"_a{c}")) for c in gs] + [F.col("_rb") == F.col("_arb")]) \
        .select(*gs, "_s", (F.col("_above") + F.col("_local")).cast("int").alias(name))
    same = [F.col(g).eqNullSafe(F.col(c)) for g, c in zip(group, gs)] + [F.col(score).eqNullSafe(F.col("_s"))]
    return df.join(ranks, same).select(*df.columns, name)


def dense_rank_within(df: DataFrame, group: list[str], score: str,
                      name: str = "g_rank") -> DataFrame:
    """dense_rank() by a numeric ``score`` descending, nulls last, with no cut-off.

    Split by magnitude buckets (at most ~1,000 per group), so a group's rows
    never meet in one window task.
    """
    return split_dense_rank(df, group, score, magnitude_bucket, name)


def leaderboard_order(group: str = "gender", score: str = "viewtime_sum",
                      tiebreak: str = "pageid") -> list[Column]:
    """Published order: group ascending nulls first, score descending nulls last, tiebreak."""
    return [F.col(group).asc_nulls_first(), F.col(score).desc_nulls_last(),
            F.col(tiebreak).asc_nulls_last()]


def sort_leaderboard(df: DataFrame, group: str = "gender", score: str = "viewtime_sum",
                     tiebreak: str = "pageid") -> DataFrame:
    """Sort rows into the published order."""
    return df.orderBy(*leaderboard_order(group, score, tiebreak))


def with_position(df: DataFrame, group: str = "gender", score: str = "viewtime_sum",
                  tiebreak: str = "pageid", name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in the published order.

    Computed without a single-task window over all rows: a row's place is its
    row number within its group plus the rows of all earlier groups. Group
    sizes come from the same partitioning by group, and only one row per
    group (its size) meets in one task to form the running offsets.
    """
    by_group = Window.partitionBy(group)
    within = by_group.orderBy(F.col(score).desc_nulls_last(), F.col(tiebreak).asc_nulls_last())
    ranked = df.select(*df.columns, F.row_number().over(within).alias("_pos_in_group"),
                       F.count(F.lit(1)).over(by_group).alias("_group_rows"))
    before = Window.orderBy(F.col("_g").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranked.where(F.col("_pos_in_group") == 1).select(
        F.col(group).alias("_g"), "_group_rows"
    ).select("_g", F.coalesce(F.sum("_group_rows").over(before), F.lit(0)).alias("_offset"))
    out = ranked.join(offsets, ranked[group].eqNullSafe(offsets["_g"]), "inner")
    return out.select(
        (F.col("_offset") + F.col("_pos_in_group")).cast("int").alias(name), *df.columns
    )
