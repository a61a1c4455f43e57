"""Small hand-made cases: join edges, fan-out and nulls; newest window and ties."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopboard.operators.ranking import newest_window_only, sort_leaderboard
from hopboard.plans import leaderboard as lb
from tests.compare import spark_rows

BASE = dt.datetime(2026, 3, 1, 0, 0, 0)
VIEWS = T.StructType([T.StructField("view_ts", T.TimestampType()), T.StructField("userid", T.StringType()),
                      T.StructField("pageid", T.StringType()), T.StructField("viewtime", T.LongType())])
USERS = T.StructType([T.StructField("user_ts", T.TimestampType()), T.StructField("userid", T.StringType()),
                      T.StructField("gender", T.StringType())])


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def join_case(spark):
    """Made-up views and user records at the edges of the +-20 s band."""
    views = spark.createDataFrame([
        (at(100), "u1", "A", 5), (at(100), "u2", "A", 7), (at(100), "u3", "A", 11),
        (at(100), None, "A", 13), (at(100), "u4", "B", None), (at(100), "u5", "B", 17),
    ], VIEWS)
    users = spark.createDataFrame([
        (at(80), "u1", "FEMALE"), (at(120), "u1", "FEMALE"),
        (at(79.999), "u2", "MALE"), (at(120.001), "u2", "MALE"),
        (at(100), None, "MALE"), (at(100), "u4", "OTHER"),
        (at(95), "u5", "MALE"), (at(105), "u5", "FEMALE"),
    ], USERS)
    return views, users


def test_join_edges_fan_out_and_nulls(spark):
    joined = lb.join_views_users(*join_case(spark))
    rows = sorted((r["pageviews_userid"] or "", r["gender"] or "") for r in joined.collect())
    assert rows == sorted([("u1", "FEMALE"), ("u1", "FEMALE"), ("u2", ""), ("u3", ""), ("", ""),
                           ("u4", "OTHER"), ("u5", "MALE"), ("u5", "FEMALE")])


def test_join_with_small_buckets_gives_the_same_pairs(spark):
    views, users = join_case(spark)
    narrow = lb.join_views_users(views, users, bucket=dt.timedelta(seconds=40))
    unbucketed = lb.join_views_users(views, users, bucket=None)
    assert spark_rows(narrow) == spark_rows(lb.join_views_users(views, users)) == spark_rows(unbucketed)


def test_windows_and_metrics(spark):
    metrics = lb.metrics_by_window(lb.join_views_users(*join_case(spark)), "exact")
    assert metrics.count() == 30
    starts = sorted({r[0] for r in metrics.select("window_start").collect()})
    assert starts == [at(s) for s in range(50, 101, 10)]
    per_group = {(r["gender"], r["pageid"], r["viewtime_sum"], r["users_count"])
                 for r in metrics.collect()}
    assert per_group == {("FEMALE", "A", 10, 1), (None, "A", 31, 2), ("OTHER", "B", None, 1),
                         ("MALE", "B", 17, 1), ("FEMALE", "B", 17, 1)}


def window_case(spark):
    schema = "gender string, pageid string, window_end timestamp, viewtime_sum bigint, users_count bigint"
    return spark.createDataFrame([
        (None, "A", at(160), 1, 1), ("FEMALE", "A", at(110), 900, 1), ("FEMALE", "A", at(160), 5, 1),
        ("FEMALE", "B", at(120), 50, 1), ("FEMALE", "C", at(160), 50, 1), ("FEMALE", "D", at(160), None, 1),
    ], schema)


def test_newest_window_per_key_dense_ties(spark):
    out = sort_leaderboard(lb.leaderboard(window_case(spark), k=2, ties="dense")).select(*lb.OUTPUT).collect()
    assert [(r["gender"], r["pageid"], r["viewtime_sum"]) for r in out] == [
        (None, "A", 1), ("FEMALE", "B", 50), ("FEMALE", "C", 50), ("FEMALE", "A", 5)]


def test_newest_window_only(spark):
    assert newest_window_only(window_case(spark)).count() == 4


def test_case_and_space_variants_stay_distinct(spark):
    views = spark.createDataFrame([(at(5), "u1", "pg-1", 1), (at(5), "u1", "PG-1", 2),
                                   (at(5), "u1", " pg-1", 4)], VIEWS)
    users = spark.createDataFrame([(at(5), "u1", "male"), (at(6), "u1", " MALE")], USERS)
    board = lb.top_pages_plan(views, users, distinct="exact").collect()
    assert len(board) == 6
    assert {r["gender"] for r in board} == {"male", " MALE"}


def test_global_latest_reads_only_the_newest_slot(spark):
    views = spark.createDataFrame([(at(5), "u1", "A", 1), (at(200), "u2", "B", 2),
                                   (at(204), "u3", "C", 3), (at(185), "u4", "D", 4)], VIEWS)
    users = spark.createDataFrame([(at(199), "u2", "F")], USERS)
    out = lb.top_pages_plan(views, users, latest="global", distinct="exact").collect()
    assert {(r["gender"], r["pageid"]) for r in out} == {("F", "B"), (None, "C")}


def test_daily_boundaries_are_utc(spark):
    views = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 59, 59), "u1", "A", 1),
                                   (dt.datetime(2026, 3, 2, 0, 0, 0), "u1", "A", 2)], VIEWS)
    users = spark.createDataFrame([], USERS)
    joined = lb.join_views_users(views, users).withColumn("day", F.col("view_ts"))
    from hopboard.functions.timefns import utc_day
    days = sorted(r[0] for r in joined.select(utc_day("view_ts")).collect())
    assert [str(d) for d in days] == ["2026-03-01", "2026-03-02"]


def test_command_line_runs_a_job(spark, work):
    from hopboard.__main__ import main
    from tests.compare import sf_dir
    main(["top_pages_exact", sf_dir("sf0.001"), f"{work}/out"])
    assert spark.read.parquet(f"{work}/out").count() == lb.top_pages_exact(spark, sf_dir("sf0.001")).count()


def test_split_dense_rank_equals_plain_window(spark):
    import random

    from pyspark.sql import Window

    from hopboard.operators.ranking import dense_rank_within
    rnd = random.Random(5)
    # Made-up scores: negatives, zero, nulls, ties, huge values, and a null group.
    values = [None, 0, -1, 1, 2, 3, 7, 8, 9, 100, 101, 6045100000, -6045100000, 2**62, -(2**62)]
    rows = [(rnd.choice(["F", "M", None]), f"p{i}", rnd.choice(values + [rnd.randint(-10**6, 10**6)]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "gender string, pageid string, viewtime_sum bigint")
    plain = df.withColumn("g_rank", F.dense_rank().over(
        Window.partitionBy("gender").orderBy(F.col("viewtime_sum").desc_nulls_last())))
    assert spark_rows(dense_rank_within(df, ["gender"], "viewtime_sum")) == spark_rows(plain)


def test_split_rank_by_day_equals_recency_rank(spark):
    from hopboard.operators.ranking import day_bucket, recency_rank, split_dense_rank
    rows = [("F", "A", at(t)) for t in (10, 70, 86_400 * 2 + 5, 86_400 * 9)] + [(None, "A", at(10)), ("F", "B", at(86_400))]
    df = spark.createDataFrame(rows, "gender string, pageid string, window_end timestamp")
    assert spark_rows(split_dense_rank(df, ["gender", "pageid"], "window_end", day_bucket, "w_rank")) == \
        spark_rows(recency_rank(df, ["gender", "pageid"]))
