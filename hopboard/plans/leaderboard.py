"""The leaderboard job and its stages on landed tables.

The job joins each page view to the user records of its viewer within +-20 s,
aggregates the joined rows per gender, page and hopping window, keeps the
newest window of each (gender, page), ranks pages within each gender by view
time and keeps the ten best. Options choose how "newest window" (per key or
one global window), "ten" (dense ranks or exactly ten rows) and "distinct
viewers" (estimate or exact) are read.

Every function named after a query takes ``(spark, data_dir)`` and returns a
DataFrame; the composable stages take and return DataFrames.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopboard import defaults
from hopboard.functions.timefns import ceil_minute, utc_day, utc_hour
from hopboard.operators.joins import interval_join, interval_match_counts
from hopboard.operators.ranking import (
    dense_rank_within,
    latest_per_key,
    recency_rank,
    sort_leaderboard,
    top_k_per_group,
    with_position,
)
from hopboard.operators.windows import hopping_windows, view_metrics, windowed_metrics
from hopboard.session import cut_lineage, size_shuffles
from hopboard.sources.tables import page_views, user_records

GROUP = ["gender", "pageid"]
OUTPUT = ["gender", "pageid", "viewtime_sum", "users_count"]


# ---------------------------------------------------------------- stages


def view_side(views: DataFrame) -> DataFrame:
    """Page views as the join takes them; the viewer id is qualified by its topic."""
    return views.select("view_ts", F.col("userid").alias("pageviews_userid"), "pageid", "viewtime")


def user_side(users: DataFrame) -> DataFrame:
    """User records as the join takes them."""
    return users.select("user_ts", F.col("userid").alias("users_userid"), "gender")


def join_views_users(views: DataFrame, users: DataFrame,
                     before: timedelta = defaults.BAND_BEFORE,
                     after: timedelta = defaults.BAND_AFTER,
                     bucket: timedelta | None = defaults.JOIN_BUCKET) -> DataFrame:
    """Left interval join of views to user records on user id within the band.

    One row per (view, matching record); a view without one appears once with
    null user columns. Several records multiply a view's rows, and records of
    different genders count the view under each.
    """
    return interval_join(view_side(views), user_side(users), "pageviews_userid", "users_userid",
                         "view_ts", "user_ts", before, after, "left", bucket)


def matched_views(views: DataFrame, users: DataFrame,
                  before: timedelta = defaults.BAND_BEFORE,
                  after: timedelta = defaults.BAND_AFTER,
                  bucket: timedelta = defaults.JOIN_BUCKET) -> DataFrame:
    """The join as the aggregates need it: views with a gender and a weight ``mult``.

    Each view's matching records are counted per gender, not listed
    (``interval_match_counts``), so the cost stays linear when one user has many
    records within a band. Sums and distinct counts equal those over the pairs.
    """
    return interval_match_counts(view_side(views), user_side(users), "pageviews_userid", "users_userid",
                                 "view_ts", "user_ts", "gender", before, after, bucket)


def _weight(joined: DataFrame) -> str | None:
    return "mult" if "mult" in joined.columns else None


def _viewtime_sum(joined: DataFrame):
    w = _weight(joined)
    vt = F.col("viewtime") * F.col(w) if w else F.col("viewtime")
    return F.sum(vt).cast("long").alias("viewtime_sum")


def metrics_by_window(joined: DataFrame, distinct: str = "approx",
                      keys: list[str] | None = None,
                      size: timedelta = defaults.WINDOW,
                      slide: timedelta = defaults.SLIDE) -> DataFrame:
    """viewtime_sum and users_count per key and hopping window of the view time."""
    return windowed_metrics(joined, "view_ts", keys or GROUP,
                            view_metrics(distinct=distinct, weight=_weight(joined)),
                            size, slide)


def newest_window_per_key(joined: DataFrame, distinct: str | None = "approx",
                          keys: list[str] | None = None,
                          size: timedelta = defaults.WINDOW,
                          slide: timedelta = defaults.SLIDE) -> DataFrame:
    """Each key's newest hopping window and its metrics, without expanding rows into windows.

    Over a whole table the newest window of a key is the one starting at the
    slide boundary at or before the key's newest view, so it holds exactly the
    key's rows of that last slide step. Rows are therefore grouped once per
    (key, step), map-side combined, and each key keeps its last step: the same
    result as ranking all size / slide windows per row, with a sixth of the
    aggregation work.
    """
    keys = keys or GROUP
    step = defaults.micros(slide)
    us = F.unix_micros("view_ts")
    slot = ((us - F.pmod(us, F.lit(step))) / F.lit(step)).cast("long")
    metrics = (view_metrics(distinct=distinct, weight=_weight(joined)) if distinct
               else [_viewtime_sum(joined)])
    names = ["viewtime_sum", "users_count"][:len(metrics)]
    per_step = joined.groupBy(*keys, slot.alias("_slot")).agg(*metrics)
    latest = per_step.groupBy(*keys).agg(
        F.max("_slot").alias("_slot"), *[F.max_by(n, "_slot").alias(n) for n in names])
    start = F.col("_slot") * F.lit(step)
    return latest.select(
        *keys, F.timestamp_micros(start).alias("window_start"),
        F.timestamp_micros(start + F.lit(defaults.micros(size))).alias("window_end"), *names,
    )


def newest_slot_start(views: DataFrame, slide: timedelta = defaults.SLIDE) -> int:
    """Start, in epoch microseconds, of the newest window over all views.

    The window with the greatest end is the one that starts at the last slide
    boundary at or before the newest view. One scalar reaches the driver.
    """
    step = defaults.micros(slide)
    newest = views.agg(F.max(F.unix_micros("view_ts")).alias("m")).first()["m"]
    if newest is None:
        return 0
    return newest // step * step


def leaderboard(metrics: DataFrame, k: int = defaults.TOP_K, ties: str = "dense",
                group: list[str] | None = None) -> DataFrame:
    """Newest window per (group..., gender, pageid), then top k pages per (group..., gender)."""
    group = group or []
    latest = latest_per_key(metrics, group + GROUP)
    return top_k_per_group(latest, group + ["gender"], "viewtime_sum", k, ties,
                           tiebreak=["pageid"])


def top_pages_plan(views: DataFrame, users: DataFrame, latest: str = "per_key",
                   ties: str = "dense", distinct: str = "approx", k: int = defaults.TOP_K,
                   size: timedelta = defaults.WINDOW,
                   slide: timedelta = defaults.SLIDE) -> DataFrame:
    """The whole job on bounded tables, as one micro-batch.

    ``latest="per_key"`` keeps each (gender, page)'s newest window;
    ``latest="global"`` keeps only groups of the single newest window. The
    global form first reads the newest view time, then filters both inputs to
    the rows that window can use, so the scan skips older row groups.
    """
    if latest == "global":
        start = newest_slot_start(views, slide)
        lo = F.timestamp_micros(F.lit(start))
        views = views.where(F.col("view_ts") >= lo)
        users = users.where(F.col("user_ts") >= lo - F.expr(defaults.interval_sql(defaults.BAND_BEFORE)))
        metrics = metrics_by_window(matched_views(views, users), distinct, size=size, slide=slide)
        end = F.timestamp_micros(F.lit(start + defaults.micros(size)))
        metrics = metrics.where(F.col("window_end") == end)
        board = leaderboard(metrics, k, ties)
    elif latest == "per_key":
        newest = newest_window_per_key(matched_views(views, users), distinct, size=size, slide=slide)
        board = top_k_per_group(newest, ["gender"], "viewtime_sum", k, ties, tiebreak=["pageid"])
    else:
        raise ValueError(f"latest must be per_key or global, not {latest!r}")
    return sort_leaderboard(board).select(*OUTPUT)


def _load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = page_views(spark, data_dir), user_records(spark, data_dir)
    size_shuffles(*tables)
    return tables


# ---------------------------------------------------------------- queries


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender, the ten pages with most view time in their newest window; estimated viewers."""
    return top_pages_plan(*_load(spark, data_dir))


def top_pages_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """top_pages with exact distinct viewer counts."""
    return top_pages_plan(*_load(spark, data_dir), distinct="exact")


def top_pages_first_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """top_pages cut at exactly ten rows per gender, ties broken by page id."""
    return top_pages_plan(*_load(spark, data_dir), ties="first")


def top_pages_global_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """top_pages restricted to the single newest window over all groups."""
    return top_pages_plan(*_load(spark, data_dir), latest="global")


def top_pages_readme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal reading of the requirement: newest window only, exactly ten rows, exact counts."""
    return top_pages_plan(*_load(spark, data_dir), latest="global", ties="first", distinct="exact")


def per_trigger_plan(views: DataFrame, users: DataFrame, distinct: str = "approx",
                     k: int = defaults.TOP_K) -> DataFrame:
    """Leaderboard of each output minute from the windows that close in it.

    A window belongs to the minute its end rounds up to; within a minute each
    (gender, page) keeps its newest window and each gender its top k.
    """
    metrics = metrics_by_window(matched_views(views, users), distinct)
    metrics = metrics.withColumn("trigger_minute", ceil_minute("window_end"))
    board = leaderboard(metrics, k, "dense", group=["trigger_minute"])
    return board.select("trigger_minute", *OUTPUT)


def top_pages_per_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard as published once a minute, one block of rows per trigger minute."""
    return per_trigger_plan(*_load(spark, data_dir))


def interval_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left interval join of page views to user records on user id within +-20 s."""
    joined = join_views_users(*_load(spark, data_dir))
    return joined.select("view_ts", "pageviews_userid", "pageid", "viewtime", "user_ts",
                         "users_userid", "gender")


def hopping_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page view with each of the six hopping windows that contain it."""
    views = page_views(spark, data_dir).select("partition", "offset", "view_ts")
    return hopping_windows(views, "view_ts")


def _metrics_job(spark: SparkSession, data_dir: str, distinct: str,
                 size: timedelta = defaults.WINDOW,
                 slide: timedelta = defaults.SLIDE) -> DataFrame:
    joined = matched_views(*_load(spark, data_dir))
    return metrics_by_window(joined, distinct, size=size, slide=slide)


def hopping_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender, page and hopping window: view time and estimated distinct viewers."""
    return _metrics_job(spark, data_dir, "approx")


def hopping_metrics_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """hopping_metrics with exact distinct viewers."""
    return _metrics_job(spark, data_dir, "exact")


def tumbling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same metrics over whole, non-overlapping minutes."""
    return _metrics_job(spark, data_dir, "exact", size=defaults.WINDOW, slide=defaults.WINDOW)


def _window_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (gender, pageid, window) groups of the joined rows, with view time only."""
    joined = matched_views(*_load(spark, data_dir))
    return windowed_metrics(joined, "view_ts", GROUP,
                            [_viewtime_sum(joined)])


def window_recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (gender, page)'s windows ranked from newest (1) to oldest."""
    groups = _window_groups(spark, data_dir).select("gender", "pageid", "window_end")
    return recency_rank(groups, GROUP).select("gender", "pageid", "window_end", "w_rank")


def latest_window_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (gender, page)'s newest window with its metrics (exact viewers)."""
    joined = matched_views(*_load(spark, data_dir))
    return newest_window_per_key(joined, "exact")


def page_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of pages within each gender by view time in their newest window."""
    latest = newest_window_per_key(matched_views(*_load(spark, data_dir)), distinct=None)
    return dense_rank_within(latest, ["gender"], "viewtime_sum").select(
        "gender", "pageid", "viewtime_sum", "g_rank"
    )


def sorted_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact leaderboard in published order, with each row's 1-based position."""
    views, users = _load(spark, data_dir)
    newest = newest_window_per_key(matched_views(views, users), "exact")
    board = top_k_per_group(newest, ["gender"], "viewtime_sum", defaults.TOP_K, "dense")
    board = cut_lineage(board.select(*OUTPUT), "sorted_leaderboard")
    return with_position(board).orderBy("position")


def window_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every window and gender, the top ten pages by view time (dense ranks)."""
    metrics = _metrics_job(spark, data_dir, "exact")
    ranked = top_k_per_group(metrics, ["window_end", "gender"], "viewtime_sum",
                             defaults.TOP_K, "dense", rank_col="g_rank")
    return ranked.select("window_end", "gender", "pageid", "viewtime_sum", "users_count", "g_rank")


def approx_users_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per gender and page over the whole joined history."""
    joined = matched_views(*_load(spark, data_dir))
    return joined.groupBy(*GROUP).agg(
        F.approx_count_distinct("pageviews_userid", defaults.APPROX_RSD).cast("long").alias("users_count")
    )


def page_hopping_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, view time and exact distinct viewers per page and hopping window, without the join."""
    views = page_views(spark, data_dir).select("view_ts", "userid", "pageid", "viewtime")
    out = windowed_metrics(views, "view_ts", ["pageid"], [
        F.count(F.lit(1)).alias("views"),
        F.sum("viewtime").cast("long").alias("viewtime_sum"),
        F.count_distinct(F.col("userid")).cast("long").alias("users_count"),
    ])
    return out.select("pageid", "window_start", "window_end", "views", "viewtime_sum", "users_count")


def gender_hopping_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender and hopping window: total view time and exact distinct viewers, all pages."""
    joined = matched_views(*_load(spark, data_dir))
    return metrics_by_window(joined, "exact", keys=["gender"])


def daily_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and gender, the ten pages with most view time, exact viewers (dense ranks)."""
    joined = matched_views(*_load(spark, data_dir)).withColumn("day", utc_day("view_ts"))
    daily = joined.groupBy("day", *GROUP).agg(*view_metrics(distinct="exact", weight="mult"))
    ranked = top_k_per_group(daily, ["day", "gender"], "viewtime_sum", defaults.TOP_K, "dense",
                             rank_col="g_rank")
    return ranked.select("day", "gender", "pageid", "viewtime_sum", "users_count", "g_rank")


def unmatched_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views with no user record within the band: those counted under a null gender."""
    views, users = _load(spark, data_dir)
    left = views.select("partition", "offset", "view_ts", "userid", "pageid", "viewtime")
    right = users.select(F.col("user_ts"), F.col("userid").alias("users_userid"))
    return interval_join(left, right, "userid", "users_userid", "view_ts", "user_ts", how="anti")


def coverage_per_view(views: DataFrame, users: DataFrame) -> DataFrame:
    """Per view (copies merged and counted): matching records and distinct genders among them."""
    left = views.select("partition", "offset", "view_ts", F.col("userid").alias("pageviews_userid"))
    counted = interval_match_counts(left, user_side(users), "pageviews_userid", "users_userid",
                                    "view_ts", "user_ts", "gender", copies="copies", matched="matched")
    return counted.groupBy("partition", "offset", "view_ts", "copies").agg(
        F.sum(F.when(F.col("matched"), F.col("mult") / F.col("copies")).otherwise(0)).cast("long").alias("records"),
        F.count(F.when(F.col("matched"), 1)).alias("genders"),
    )


def join_coverage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly quality report of the join: unmatched views, fan-out and conflicting genders.

    Copies of a view (equal rows) are merged and weighted back by their number.
    """
    per_view = coverage_per_view(*_load(spark, data_dir))
    c = F.col("copies")
    return per_view.groupBy(utc_hour("view_ts").alias("hour")).agg(
        F.sum(c).cast("long").alias("views"),
        F.sum(F.when(F.col("records") >= 1, c).otherwise(0)).cast("long").alias("matched"),
        F.sum(F.when(F.col("records") >= 2, c).otherwise(0)).cast("long").alias("multi"),
        F.sum(F.when(F.col("genders") >= 2, c).otherwise(0)).cast("long").alias("conflicting"),
        F.sum(c * F.greatest(F.col("records"), F.lit(1))).cast("long").alias("joined_rows"),
    )


def viewtime_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed view time per gender, page and hopping window (null when every view time is null)."""
    joined = matched_views(*_load(spark, data_dir))
    return windowed_metrics(joined, "view_ts", GROUP,
                            [_viewtime_sum(joined)])


def top_k_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ranks 1 to 10 of pages per gender in their newest window, with the rank, unsorted."""
    newest = newest_window_per_key(matched_views(*_load(spark, data_dir)), "exact")
    ranked = top_k_per_group(newest, ["gender"], "viewtime_sum", defaults.TOP_K, "dense",
                             rank_col="g_rank")
    return ranked.select(*OUTPUT, "g_rank")
