"""One key's rows in time order: visits separated by pauses, and the record in force at a moment.

A single user may hold a large part of all rows, so no task orders a user's
whole history. Rows are ordered within an hour of a user; what an hour needs to
know of earlier ones is carried over from a table with a few rows per hour.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopboard import defaults

_HOUR = defaults.micros(timedelta(hours=1))


def _hour_of(time: Column) -> Column:
    micros = F.unix_micros(time)
    return ((micros - F.pmod(micros, F.lit(_HOUR))) / _HOUR).cast("long")


def user_sessions(views: DataFrame, pause: timedelta = defaults.SESSION_PAUSE) -> DataFrame:
    """(userid, session_start, session_end, views, pages, viewtime_sum): each user's visits.

    A view later than ``pause`` after the one before it starts a new visit, at
    exactly ``pause`` it does not. ``pages`` counts distinct non-null pages, and
    ``viewtime_sum`` is null if no view has a time. Views without a user are
    left out. Every row counts as a view: drop repeated deliveries before.
    """
    def starts(order: Window, time: str, before: Column) -> Column:
        """The time at which the latest visit up to the current row began."""
        begins = before.isNull() | (F.col(time) > before + F.expr(defaults.interval_sql(pause)))
        return F.when(begins, F.col(time))

    hour = Window.partitionBy("userid", "_hour").orderBy("view_ts")
    parts = (
        views.where("userid IS NOT NULL").select("userid", "view_ts", "pageid", "viewtime")
        .withColumn("_hour", _hour_of(F.col("view_ts")))
        .withColumn("_begins", starts(hour, "view_ts", F.lag("view_ts").over(hour)))
        .withColumn("_part", F.last("_begins", ignorenulls=True).over(hour))
        .groupBy("userid", "_hour", "_part", "pageid")
        .agg(F.max("view_ts").alias("_end"), F.count(F.lit(1)).alias("views"), F.sum("viewtime").alias("viewtime"))
    )
    user = Window.partitionBy("userid").orderBy("_part")
    visits = (
        parts.groupBy("userid", "_hour", "_part").agg(F.max("_end").alias("_end"))
        .withColumn("_begins", starts(user, "_part", F.lag("_end").over(user)))
        .select("userid", "_hour", "_part", F.last("_begins", ignorenulls=True).over(user).alias("session_start"))
    )
    return (
        parts.join(visits, ["userid", "_hour", "_part"])
        .groupBy("userid", "session_start", "pageid")
        .agg(F.max("_end").alias("_end"), F.sum("views").alias("views"), F.sum("viewtime").alias("viewtime"))
        .groupBy("userid", "session_start")
        .agg(F.max("_end").alias("session_end"), F.sum("views").alias("views"), F.count("pageid").alias("pages"),
             F.sum("viewtime").alias("viewtime_sum"))
    )


def steps_between_pages(views: DataFrame, pause: timedelta = defaults.SESSION_PAUSE) -> DataFrame:
    """(from_page, to_page, steps): how often visits lead from one page straight to another.

    Views of a user follow each other by time, then partition and offset, and
    end a visit as in ``user_sessions``. A view without a page is a stop, but
    leads nowhere. ``pause`` must not exceed an hour: the view before an hour's
    first one can then only be the last one of the hour before.
    """
    at = F.struct("view_ts", "partition", "offset", "pageid")
    rows = views.where("userid IS NOT NULL").select("userid", _hour_of(F.col("view_ts")).alias("_hour"), at.alias("_at"))
    before = F.lag("_at").over(Window.partitionBy("userid", "_hour").orderBy("_at"))
    carried = rows.groupBy("userid", "_hour").agg(F.max("_at").alias("_carried")).withColumn("_hour", F.col("_hour") + 1)
    follows = (
        rows.withColumn("_before", before).join(carried, ["userid", "_hour"], "left")
        .select("_at", F.coalesce("_before", "_carried").alias("_before"))
        .where(F.col("_at.view_ts") <= F.col("_before.view_ts") + F.expr(defaults.interval_sql(pause)))
        .select(F.col("_before.pageid").alias("from_page"), F.col("_at.pageid").alias("to_page"))
    )
    return follows.where("from_page != to_page").groupBy("from_page", "to_page").agg(F.count("*").alias("steps"))


def record_in_force(events: DataFrame, records: DataFrame, key: str, event_time: str, record_time: str,
                    order: list[str], values: list[str]) -> DataFrame:
    """Every event with ``record_time`` and ``values`` of its key's newest record at or before it.

    Among records of equal time the greatest ``order`` columns win. A null value
    in that record stays null. An event without key or without such a record
    gets nulls; no event is lost or repeated.
    """
    record_fields = [record_time, *order, *values]
    facts = records.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(record_time).alias("_time"),
        F.struct(*[F.col(c) for c in record_fields]).alias("_record"))
    asked = events.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(event_time).alias("_time"),
        F.struct(*[F.col(c) for c in events.columns]).alias("_event"))
    rows = asked.unionByName(facts, allowMissingColumns=True).withColumn("_hour", _hour_of(F.col("_time")))
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("_key", "_hour").agg(F.max("_record").alias("_newest")).select(
        "_key", "_hour", F.max("_newest").over(earlier).alias("_carried"))
    so_far = Window.partitionBy("_key", "_hour").orderBy("_time").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = (
        rows.withColumn("_within", F.max("_record").over(so_far)).where("_event IS NOT NULL")
        .join(carried, ["_key", "_hour"]).withColumn("_found", F.coalesce("_within", "_carried"))
        .select("_event.*", *[F.col(f"_found.{c}").alias(c) for c in [record_time, *values]])
    )
    return found.unionByName(events.where(F.col(key).isNull()), allowMissingColumns=True)
