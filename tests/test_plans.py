"""Physical plans: no pair enumeration, no Python in the table job, top-k pushed into windows."""

import re

import pytest

from hopboard import session
from hopboard.plans import leaderboard as lb
from hopboard.plans import page_reports
from tests.compare import sf_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_pages_plan(spark):
    p = plan(lb.top_pages(spark, sf_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p
    assert "WindowGroupLimit" in p or "AdaptiveSparkPlan" in p


def test_top_k_filter_becomes_group_limit(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(lb.top_pages(spark, sf_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in p


def test_counted_matching_is_one_shuffle_without_pairs(spark):
    views, users = lb._load(spark, sf_dir("sf0.01"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(lb.newest_window_per_key(lb.matched_views(views, users), "exact"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("Exchange hashpartitioning(_k") == 1
    assert "Join" not in p


def test_pair_join_is_keyed_by_user_and_bucket(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(lb.interval_left_join(spark, sf_dir("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in p and "_join_bucket" in p
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_newest_window_filter_reaches_the_scan(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(lb.top_pages_global_latest(spark, sf_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    pushed = re.findall(r"PushedFilters: \[[^\]]*\]", p)
    assert any("GreaterThanOrEqual(view_ts" in f for f in pushed)
    assert any("GreaterThanOrEqual(user_ts" in f for f in pushed)


def test_latest_window_is_a_hash_aggregate(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(lb.latest_window_per_key(spark, sf_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortAggregate" not in p


def test_scans_read_only_needed_columns(spark):
    p = plan(lb.interval_left_join(spark, sf_dir("sf0.01")))
    assert "agent" not in p


@pytest.fixture()
def shuffle_settings(spark):
    """Puts the session's settings for shuffles back after the test."""
    old = {key: spark.conf.get(key, None) for key in (session.PARTITIONS_KEY, session.ADVISORY_KEY)}
    yield
    for key, value in old.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_larger_tables_are_shuffled_in_more_parts(spark, work, monkeypatch, shuffle_settings):
    click = "timestamp_seconds(1767225600 + id * 60) AS {}, CAST(id % 7 AS string) AS userid"
    spark.range(900).selectExpr(*click.format("view_ts").split(", "), "'p' AS pageid", "id AS viewtime").write.parquet(
        f"{work}/view_archive.parquet")
    spark.range(300).selectExpr(*click.format("user_ts").split(", "), "'F' AS gender").write.parquet(
        f"{work}/user_archive.parquet")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 40)
    sums = lb.viewtime_sum(spark, work).groupBy("gender").sum("viewtime_sum").collect()
    assert spark.conf.get(session.PARTITIONS_KEY) == "30"
    session.size_shuffles(spark.range(40))  # a small table next to it takes none away
    assert spark.conf.get(session.PARTITIONS_KEY) == "30"
    assert {r[0]: r[1] for r in sums} == {"F": 6 * sum(range(300)), None: 6 * sum(range(300, 900))}


def test_small_parts_are_merged_less_in_a_session_with_partitions_enough(spark, shuffle_settings):
    spark.conf.set(session.PARTITIONS_KEY, "200")
    spark.conf.unset(session.ADVISORY_KEY)
    session.size_shuffles(spark.range(40))
    assert (spark.conf.get(session.PARTITIONS_KEY), spark.conf.get(session.ADVISORY_KEY)) == ("200", "8m")
    spark.conf.set(session.ADVISORY_KEY, "32m")
    session.size_shuffles(spark.range(40))
    assert spark.conf.get(session.ADVISORY_KEY) == "32m"


def test_corrected_boards_are_shuffled_for_every_window_of_a_record(spark, work, monkeypatch, shuffle_settings):
    time = "timestamp_seconds(1767225600 + id) AS {0}, timestamp_seconds(1767225601 + id * 60) AS arrived_at"
    for name, at, other in (("view_feed", "view_ts", "'p' AS pageid, id AS viewtime"), ("user_feed", "user_ts", "'F' AS gender")):
        spark.range(5).selectExpr(*f"{time.format(at)}, 'u' AS userid, {other}".split(", ")).write.parquet(
            f"{work}/{name}.parquet")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 3)
    assert page_reports.board_corrections(spark, work).count() > 0
    assert spark.conf.get(session.PARTITIONS_KEY) == "20"
