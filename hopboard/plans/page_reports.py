"""Reports on single pages: view times, changes of level, influence, and boards corrected for late records.

Each takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopboard import defaults
from hopboard.functions.timefns import utc_day
from hopboard.operators import paths
from hopboard.operators.histories import steps_between_pages
from hopboard.operators.joins import interval_match_counts
from hopboard.operators.overlaps import overlapping_groups
from hopboard.operators.ranking import top_k_per_group
from hopboard.operators.windows import hopping_windows
from hopboard.session import cut_lineage, run_dir, size_shuffles
from hopboard.sources.tables import USER_FEED, VIEW_FEED, page_views, read_table

RECORD_ID = ["partition", "offset"]
_HOUR = 3_600_000_000


def _views_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived views without repeated deliveries."""
    return page_views(spark, data_dir).select(*RECORD_ID, "view_ts", "userid", "pageid", "viewtime").dropDuplicates(RECORD_ID)


def viewtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of the view time per page and day, each a view time that occurs.

    Tasks summarise their rows before the shuffle; a rank is off by a thousandth of the group at most.
    """
    views = _views_once(spark, data_dir).where("viewtime IS NOT NULL")
    quantiles = F.percentile_approx("viewtime", [0.5, 0.95], 1000)
    return views.groupBy(utc_day("view_ts").alias("day"), "pageid").agg(
        F.count("*").alias("views"), quantiles.alias("q")).select(
        "day", "pageid", "views", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def level_changes(values: DataFrame, key: str, hours: int) -> DataFrame:
    """(key, hour, level_before, level_after, clarity): where each series of ``hours`` values changes its level.

    ``values`` holds (key, hour from 0, value above 0); hours without a row are 0.
    A series is cut so that the squared deviations of both parts from their means
    are least; ``hour`` is the first after the cut and ``clarity`` the share of all
    squared deviations that the cut takes away. Constant series give no row. The
    best cut is never inside a stretch of zeros, so only the hours that have a row,
    and those after them, are tried.
    """
    order = Window.partitionBy(key).orderBy("hour")
    cut = F.explode(F.array(F.struct(F.col("hour").alias("cut"), (F.col("sum") - F.col("value")).alias("before")),
                            F.struct((F.col("hour") + 1).alias("cut"), F.col("sum").alias("before"))))
    whole = values.groupBy(key).agg(
        F.sum("value").alias("total"), F.sum(F.col("value") * F.col("value")).alias("squares"),
        (~((F.count("*") == hours) & (F.min("value") == F.max("value")))).alias("changes"))
    left, right = F.col("before"), F.col("total") - F.col("before")
    cuts = (
        values.withColumn("sum", F.sum("value").over(order)).select(key, cut.alias("c")).select(key, "c.*")
        .where((F.col("cut") > 0) & (F.col("cut") < hours)).join(whole.where("changes"), key)
        .withColumn("apart", F.greatest(
            F.lit(0.0), F.col("squares") - left * left / F.col("cut") - right * right / (hours - F.col("cut"))))
        .withColumn("least", F.min("apart").over(Window.partitionBy(key)))
        .where(F.col("apart") <= F.col("least") * (1 + 1e-9) + F.col("squares") * 1e-14)
    )
    first = cuts.groupBy(key).agg(F.min(F.struct("cut", "before", "total", "squares", "apart")).alias("c"))
    first = first.select(key, "c.*")
    all_apart = F.col("squares") - F.col("total") * F.col("total") / hours
    return first.select(key, F.col("cut").alias("hour"), (left / F.col("cut")).alias("level_before"),
                        (right / (hours - F.col("cut"))).alias("level_after"),
                        F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - F.col("apart") / all_apart)).alias("clarity"))


def page_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each page's hourly view time left its usual level, and how clear the change is."""
    views = _views_once(spark, data_dir)
    hour = F.floor(F.unix_micros("view_ts") / _HOUR)
    first, last = page_views(spark, data_dir).agg(F.min(hour), F.max(hour)).first()
    if first is None:
        first = last = 0
    hourly = views.where("pageid IS NOT NULL").groupBy("pageid", (hour - first).alias("hour")).agg(
        F.sum("viewtime").alias("sum")).where(F.col("sum") > 0)
    values = hourly.select("pageid", "hour", F.log1p("sum").alias("value"))
    found = level_changes(values, "pageid", last - first + 1)
    return found.select("pageid", F.timestamp_micros((F.col("hour") + first) * _HOUR).alias("changed_at"),
                        "level_before", "level_after", "clarity")


def influence(steps: DataFrame, pages: DataFrame, follow: float = 0.85, within: float = 1e-4) -> DataFrame:
    """(pageid, influence): the share of time a visitor spends on each page who follows the site's steps for ever.

    ``steps`` holds (from_page, to_page, steps). With the chance ``follow`` the
    visitor takes one of the steps that lead away from the page, else, and where
    none does, goes to any page. Rounds end when no page changes by more than
    ``within`` of its value. Each round is stored in the shared folder.
    """
    leaving = steps.groupBy("from_page").agg(F.sum("steps").alias("leaving"))
    shares = cut_lineage(steps.join(leaving, "from_page").select(
        "from_page", "to_page", (F.col("steps") / F.col("leaving")).alias("share")), "influence")
    count = pages.count()
    pages = pages.join(leaving, F.col("pageid") == F.col("from_page"), "left").select(
        "pageid", F.col("leaving").isNull().alias("ends"))
    ranks = cut_lineage(pages.withColumn("influence", F.lit(1 / max(count, 1))), "influence")
    change = 1.0 if count else 0.0
    while change > within:
        stuck = ranks.where("ends").agg(F.sum("influence")).first()[0] or 0.0
        given = ranks.join(shares, F.col("pageid") == F.col("from_page")).groupBy(F.col("to_page").alias("pageid")).agg(
            F.sum(F.col("influence") * F.col("share")).alias("given"))
        anywhere = (1 - follow + follow * stuck) / count
        ranks = cut_lineage(ranks.withColumnRenamed("influence", "before").join(given, "pageid", "left").select(
            "pageid", "ends", (anywhere + follow * F.coalesce("given", F.lit(0.0))).alias("influence"), "before"), "influence")
        change = ranks.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0]
        ranks = ranks.drop("before")
    return ranks.select("pageid", "influence")


def page_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the site's traffic flows to each page from others, directly and indirectly."""
    views = _views_once(spark, data_dir).where("userid IS NOT NULL")
    return influence(steps_between_pages(views), views.select("pageid").where("pageid IS NOT NULL").distinct())


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of pages of whose viewers, taken together, a fifth or more saw both."""
    return overlapping_groups(page_views(spark, data_dir), "pageid", "userid", 0.2).select(
        F.col("a").alias("page_a"), F.col("b").alias("page_b"), F.round("shared").cast("long").alias("shared_viewers"),
        "overlap")


def visit_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page sequences that at least one visit in a hundred contains."""
    return paths.visit_paths(_views_once(spark, data_dir))


def _boards(views: DataFrame, users: DataFrame) -> DataFrame:
    """(window_end, gender, pageid, viewtime_sum, users_count, rank) of views and records that name their window."""
    by_window = F.struct("userid", "window_end")
    counted = interval_match_counts(
        views.select("view_ts", "window_end", "userid", "pageid", "viewtime", by_window.alias("viewer")),
        users.select("user_ts", "gender", by_window.alias("user")), "viewer", "user", "view_ts", "user_ts", "gender")
    metrics = counted.groupBy("window_end", "gender", "pageid").agg(
        F.sum(F.col("viewtime") * F.col("mult")).alias("viewtime_sum"), F.count_distinct("userid").alias("users_count"))
    return top_k_per_group(metrics, ["window_end", "gender"], "viewtime_sum", defaults.TOP_K, "dense", rank_col="rank")


def corrected_boards(views: DataFrame, users: DataFrame, grace: str = "30 seconds") -> tuple[DataFrame, DataFrame]:
    """(corrections, boards): what late records change in each window's board, and the boards after that.

    A window's first board knows the records that arrived before ``grace`` after
    its end. Only windows that a later record can reach are computed again.
    """
    band, slide, size = (defaults.micros(d) for d in (defaults.BAND_BEFORE, defaults.SLIDE, defaults.WINDOW))
    views = hopping_windows(views, "view_ts").drop("window_start")
    # A record reaches the windows of all views within the band around it.
    at = F.unix_micros("user_ts")
    ends = F.sequence(at - band - F.pmod(at - band, F.lit(slide)) + slide, at + band - F.pmod(at + band, F.lit(slide)) + size,
                      F.lit(slide))
    users = users.where("userid IS NOT NULL").select("*", F.explode(ends).alias("end")).withColumn(
        "window_end", F.timestamp_micros("end")).drop("end")
    in_time = F.col("arrived_at") < F.col("window_end") + F.expr(f"INTERVAL {grace}")
    late = views.where(~in_time).select("window_end").union(users.where(~in_time).select("window_end")).distinct()
    late = cut_lineage(late, "board-corrections")
    old = cut_lineage(_boards(views.where(in_time), users.where(in_time)), "board-corrections")
    new = cut_lineage(_boards(views.join(late, "window_end"), users.join(late, "window_end")), "board-corrections")

    values, key = ["rank", "viewtime_sum", "users_count"], ["window_end", "gender", "pageid"]
    both = (
        old.join(late, "window_end").select(*key, F.struct(*values).alias("old"), F.lit(None).alias("new"))
        .unionByName(new.select(*key, F.lit(None).alias("old"), F.struct(*values).alias("new")))
        .groupBy(*key).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
        .where(~F.col("old").eqNullSafe(F.col("new")))
    )
    corrections = both.select(*key, *[F.col(f"{of}.{v}").alias(f"{of}_{v}") for of in ("old", "new") for v in values])
    return corrections, old.join(late, "window_end", "left_anti").unionByName(new)


def board_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the windows' boards that late records change; the corrected boards are written as a table."""
    views, users = (read_table(spark, data_dir, name) for name in (VIEW_FEED, USER_FEED))
    size_shuffles(views, users, times=defaults.WINDOW // defaults.SLIDE)
    corrections, boards = corrected_boards(
        views.select("arrived_at", "view_ts", "userid", "pageid", "viewtime"),
        users.select("arrived_at", "user_ts", "userid", "gender"))
    boards.write.parquet(f"{run_dir(spark, 'board_corrections')}/boards")
    return corrections
