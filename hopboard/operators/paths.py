"""Page sequences that many visits have in common."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopboard.operators.histories import user_sessions
from hopboard.session import cut_lineage

_HOUR = 3_600_000_000


def _hour(time: str):
    return F.floor(F.unix_micros(time) / _HOUR)


def visit_paths(views: DataFrame, share: float = 0.01, longest: int = 16) -> DataFrame:
    """(path, visits): sequences of two or more pages that at least ``share`` of all visits contain.

    Visits are those of ``user_sessions``; their pages follow each other by
    view_ts, partition and offset, and others may stand between those of a path.
    A visit counts once per path. Views without a page only count towards visits.

    Only pages that enough visits have can be on such a path, so all others are
    left out before visits are put together. A visit that has every one of these
    pages in each of ``longest`` different hours contains every path up to that
    length: it is counted without being put together, so that an endless visit
    by a crawler doesn't have to fit into one row. Where a path reaches the length
    ``longest``, the search starts again with twice that. If endless visits alone
    make up ``share`` of all, only paths that other visits contain are listed.
    """
    visits = cut_lineage(user_sessions(views).select("userid", "session_start", "session_end"), "paths")
    least = max(1, math.ceil(visits.count() * share - 1e-9))
    hours = visits.withColumn("hour", F.explode(F.sequence(_hour("session_start"), _hour("session_end"))))
    placed = (
        views.where("pageid IS NOT NULL").withColumn("hour", _hour("view_ts")).join(hours, ["userid", "hour"])
        .where("view_ts BETWEEN session_start AND session_end")
        .select("userid", "session_start", "hour", "pageid", "view_ts", "partition", "offset")
    )
    visit = ["userid", "session_start"]
    frequent = placed.select(*visit, "pageid").distinct().groupBy("pageid").count().where(F.col("count") >= least)
    placed = cut_lineage(placed.join(frequent.select("pageid"), "pageid"), "paths")
    pages = placed.select("pageid").distinct().count()
    full_hours = (
        placed.select(*visit, "hour", "pageid").distinct().groupBy(*visit, "hour").count()
        .where(F.col("count") == pages).groupBy(*visit).agg(F.count("*").alias("full"))
    )
    full_hours = cut_lineage(full_hours, "paths")
    while True:
        endless = full_hours.where(F.col("full") >= longest)
        holding_all = endless.count()
        sequences = (
            placed.join(endless, visit, "left_anti").groupBy(*visit)
            .agg(F.sort_array(F.collect_list(F.struct("view_ts", "partition", "offset", "pageid"))).alias("views"))
            .select(F.transform("views", lambda v: F.array(v["pageid"])).alias("sequence"))
        )
        sequences = cut_lineage(sequences.where(F.size("sequence") > 1), "paths")
        support = (max(1, least - holding_all) - 0.5) / max(1, sequences.count())
        found = PrefixSpan(minSupport=support, maxPatternLength=longest).findFrequentSequentialPatterns(sequences)
        found = cut_lineage(found.where(F.size("sequence") > 1).select(
            F.flatten("sequence").alias("path"), (F.col("freq") + holding_all).alias("visits")), "paths")
        if found.where(F.size("path") == longest).isEmpty():
            return found
        longest *= 2
