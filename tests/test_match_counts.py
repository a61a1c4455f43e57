"""The counted interval join against a brute-force listing of pairs on made-up rows."""

import datetime as dt
import random
from collections import Counter

import pytest

from hopboard.operators.joins import interval_match_counts
from tests.test_cases import USERS, VIEWS, at


def _brute(views, users, before=20.0, after=20.0):
    out = Counter()
    for v in views:
        t, uid = v[0], v[1]
        genders = Counter(g for (ut, uu, g) in users
                          if uid is not None and uu == uid and t - dt.timedelta(seconds=before) <= ut <= t + dt.timedelta(seconds=after))
        if not genders:
            out[(*v, None)] += 1
        for g, n in genders.items():
            out[(*v, g)] += n
    return out


def _rows(seed, n_views=300, n_users=120):
    # Made-up views and user records with nulls, repeats and times on bucket and band edges.
    rnd = random.Random(seed)
    ids = ["u1", "u2", "u3", None]
    genders = ["FEMALE", "MALE", None, "female"]
    # Times on whole and fractional seconds, near bucket edges (multiples of 60 s) and band edges.
    def t():
        return at(rnd.choice([0, 20, 40, 59.999999, 60, 80, 100, 119.5, 120, 140]) + rnd.choice([0, 0, 0.000001, -0.000001, rnd.random() * 5]))
    views = [(t(), rnd.choice(ids), rnd.choice(["A", "B"]), rnd.choice([1, 7, None])) for _ in range(n_views)]
    views += views[:20]  # repeated rows count twice
    users = [(t(), rnd.choice(ids), rnd.choice(genders)) for _ in range(n_users)]
    users += users[:10]
    return views, users


@pytest.mark.parametrize("seed,bucket", [(1, 60), (2, 60), (3, 15), (4, 100)])
def test_counts_equal_brute_force(spark, seed, bucket):
    views, users = _rows(seed)
    v = spark.createDataFrame(views, VIEWS)
    u = spark.createDataFrame(users, USERS)
    got = Counter()
    out = interval_match_counts(v, u.withColumnRenamed("userid", "users_userid"), "userid", "users_userid",
                                "view_ts", "user_ts", "gender", bucket=dt.timedelta(seconds=bucket))
    for r in out.collect():
        got[(r["view_ts"], r["userid"], r["pageid"], r["viewtime"], r["gender"])] += r["mult"]
    assert got == _brute(views, users)


def test_copies_and_matched_flag(spark):
    views = [(at(100), "u1", "A", 1)] * 3 + [(at(100), "u9", "A", 1)]
    users = [(at(90), "u1", None), (at(110), "u1", None), (at(95), "u1", "F")]
    out = interval_match_counts(spark.createDataFrame(views, VIEWS),
                                spark.createDataFrame(users, USERS).withColumnRenamed("userid", "uid"),
                                "userid", "uid", "view_ts", "user_ts", "gender", copies="copies", matched="matched")
    got = sorted(((r["userid"], r["gender"], r["mult"], r["copies"], r["matched"]) for r in out.collect()), key=repr)
    assert got == sorted([("u1", None, 6, 3, True), ("u1", "F", 3, 3, True), ("u9", None, 1, 1, False)], key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_equal_pairs_on_tables(spark, folder):
    from pyspark.sql import functions as F

    from hopboard.plans import leaderboard as lb
    from tests.compare import sf_dir, spark_rows
    views, users = lb._load(spark, sf_dir(folder))
    keys = ["view_ts", "pageviews_userid", "pageid", "viewtime", "gender"]

    pairs = lb.join_views_users(views, users).withColumn("mult", F.lit(1).cast("long"))

    def summed(matched):
        return matched.groupBy(*keys).agg(F.sum("mult").alias("mult"))
    counted = lb.matched_views(views, users)
    assert spark_rows(summed(counted)) == spark_rows(summed(pairs))
    assert spark_rows(lb.newest_window_per_key(counted, "exact")) == spark_rows(lb.newest_window_per_key(pairs, "exact"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_counts_equal_pairs(spark, folder):
    from pyspark.sql import functions as F

    from hopboard.operators.joins import interval_join
    from hopboard.plans import leaderboard as lb
    from tests.compare import sf_dir, spark_rows
    views, users = lb._load(spark, sf_dir(folder))
    left = views.select("partition", "offset", "view_ts", F.col("userid").alias("pageviews_userid"))
    unique = left.groupBy(*left.columns).agg(F.count(F.lit(1)).alias("copies"))
    pairs = interval_join(unique, lb.user_side(users), "pageviews_userid", "users_userid", "view_ts", "user_ts")
    # A set of one-field structs counts a null gender as a value of its own.
    gender = F.when(F.col("user_ts").isNotNull(), F.struct(F.col("gender")))
    listed = pairs.groupBy("partition", "offset", "view_ts", "copies").agg(
        F.count("user_ts").alias("records"), F.size(F.collect_set(gender)).alias("genders"))
    assert spark_rows(lb.coverage_per_view(views, users)) == spark_rows(listed)


def test_counting_sorts_rows_and_holds_no_groups(spark, capsys):
    users = spark.createDataFrame([(at(90), "u1", "F")], USERS).withColumnRenamed("userid", "uid")
    interval_match_counts(spark.createDataFrame([(at(100), "u1", "A", 1)], VIEWS), users,
                          "userid", "uid", "view_ts", "user_ts", "gender").explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Aggregate" not in plan
