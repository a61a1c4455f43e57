"""Event-time windows and the metrics computed over them.

Windows are [start, start + size), with starts on multiples of ``slide`` since
the epoch; a row falls in size / slide of them (six for 60 s / 10 s). With
``slide == size`` the windows tumble. Spark expands each row into its windows
inside the scan's code-generated stage, and the aggregate combines map-side
before the shuffle, so each task ships one partial row per group.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopboard import defaults


def _duration(d: timedelta) -> str:
    return f"{defaults.micros(d)} microseconds"


def window_of(time_col: str, size: timedelta = defaults.WINDOW,
              slide: timedelta = defaults.SLIDE) -> Column:
    """The window struct (start, end) of each row; several rows per input when hopping."""
    if defaults.micros(size) % defaults.micros(slide):
        raise ValueError("window size must be a whole multiple of the slide")
    return F.window(F.col(time_col), _duration(size), _duration(slide))


def hopping_windows(df: DataFrame, time_col: str, size: timedelta = defaults.WINDOW,
                    slide: timedelta = defaults.SLIDE) -> DataFrame:
    """One row per input row and window containing its time, with window_start and window_end."""
    cols = [c for c in df.columns]
    return df.select(*cols, window_of(time_col, size, slide).alias("_w")).select(
        *cols, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    )


def distinct_count(col: str, mode: str = "approx", rsd: float = defaults.APPROX_RSD) -> Column:
    """Distinct non-null values of ``col``.

    "approx" is HyperLogLog++ (fixed-size sketch per group, mergeable map-side);
    "exact" is count(DISTINCT); "set" is size(collect_set), the exact form that
    streaming aggregates accept.
    """
    if mode == "approx":
        return F.approx_count_distinct(col, rsd)
    if mode == "exact":
        return F.count_distinct(F.col(col))
    if mode == "set":
        return F.size(F.collect_set(col)).cast("long")
    raise ValueError(f"distinct mode must be approx, exact or set, not {mode!r}")


def view_metrics(viewtime: str = "viewtime", viewer: str = "pageviews_userid",
                 distinct: str = "approx", rsd: float = defaults.APPROX_RSD,
                 weight: str | None = None) -> list[Column]:
    """viewtime_sum (null when every input is null) and users_count.

    With ``weight``, each row stands for that many joined rows (see
    ``interval_match_counts``): view time is multiplied by it, distinct
    viewers are unaffected.
    """
    vt = F.col(viewtime) * F.col(weight) if weight else F.col(viewtime)
    return [
        F.sum(vt).cast("long").alias("viewtime_sum"),
        distinct_count(viewer, distinct, rsd).cast("long").alias("users_count"),
    ]


def windowed_metrics(df: DataFrame, time_col: str, keys: list[str], metrics: list[Column],
                     size: timedelta = defaults.WINDOW,
                     slide: timedelta = defaults.SLIDE) -> DataFrame:
    """Group by ``keys`` and window of ``time_col``; one row per non-empty group.

    Null keys form groups of their own. Output: keys, window_start, window_end, metrics.
    """
    agg = df.groupBy(*[F.col(k) for k in keys], window_of(time_col, size, slide).alias("_w")).agg(
        *metrics
    )
    names = [m for m in agg.columns if m not in keys and m != "_w"]
    return agg.select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *names
    )
