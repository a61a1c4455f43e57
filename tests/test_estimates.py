"""Queries with estimated distinct viewers: same rows as the exact form, counts within bounds."""

import pytest

from hopboard.plans import leaderboard as lb
from hopboard.plans import topic_jobs
from tests.compare import sf_dir, spark_rows


def check_bounds(approx_rows, exact_rows, keys):
    exact = {r[:keys]: r for r in exact_rows}
    assert len(approx_rows) == len(exact_rows)
    rel = []
    for r in approx_rows:
        e = exact[r[:keys]]
        assert r[:-1] == e[:-1]
        est, true = r[-1], e[-1]
        assert abs(est - true) <= max(0.25 * true, 5), (r, e)
        if true:
            rel.append(abs(est - true) / true)
    assert not rel or sum(rel) / len(rel) <= 0.05


def test_top_pages(spark):
    views, users = lb._load(spark, sf_dir("sf0.1"))
    check_bounds(spark_rows(lb.top_pages_plan(views, users)),
                 spark_rows(lb.top_pages_plan(views, users, distinct="exact")), 2)


@pytest.mark.parametrize("latest,ties", [("per_key", "first"), ("global", "dense")])
def test_variants(spark, latest, ties):
    views, users = lb._load(spark, sf_dir("sf0.01"))
    check_bounds(spark_rows(lb.top_pages_plan(views, users, latest, ties)),
                 spark_rows(lb.top_pages_plan(views, users, latest, ties, distinct="exact")), 2)


def test_hopping_metrics(spark):
    check_bounds(spark_rows(lb.hopping_metrics(spark, sf_dir("sf0.01"))),
                 spark_rows(lb.hopping_metrics_exact(spark, sf_dir("sf0.01"))), 4)


def test_per_trigger(spark):
    views, users = lb._load(spark, sf_dir("sf0.01"))
    check_bounds(spark_rows(lb.per_trigger_plan(views, users)),
                 spark_rows(lb.per_trigger_plan(views, users, distinct="exact")), 3)


def test_whole_history_counts(spark):
    from pyspark.sql import functions as F
    joined = lb.join_views_users(*lb._load(spark, sf_dir("sf0.01")))
    exact = joined.groupBy("gender", "pageid").agg(
        F.count_distinct(F.col("pageviews_userid")).cast("long").alias("users_count"))
    check_bounds(spark_rows(lb.approx_users_count(spark, sf_dir("sf0.01"))), spark_rows(exact), 2)


def test_from_topics_matches_decoded_tables(spark):
    views, users = topic_jobs.topic_inputs(spark, sf_dir("sf0.01"))
    check_bounds(spark_rows(topic_jobs.top_pages_from_topics(spark, sf_dir("sf0.01"))),
                 spark_rows(lb.top_pages_plan(views, users, distinct="exact")), 2)
