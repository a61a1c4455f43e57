"""Visits, records in force, current profiles and the extended archive on small and on landed tables."""

import datetime as dt

from hopboard.operators.histories import record_in_force, user_sessions
from hopboard.plans import histories, topic_jobs
from hopboard.sources.tables import PROFILE_SCHEMAS, PROFILE_TOPIC, page_views, read_table
from tests.compare import sf_dir, spark_rows
from tests.plain_avro import record_decoder

BASE = dt.datetime(2026, 3, 1, 23, 0, 0)


def at(minutes: float) -> dt.datetime:
    return BASE + dt.timedelta(minutes=minutes)


def test_visits_end_after_more_than_the_pause_and_cross_hours_and_midnight(spark):
    views = spark.createDataFrame(
        [("u", at(m), p, t) for m, p, t in [(0, "A", None), (30, "a", 2), (60, "A", 3), (89, None, 4)]]
        + [("u", at(119) + dt.timedelta(microseconds=1), "A", None), (None, at(0), "A", 9)],
        "userid string, view_ts timestamp, pageid string, viewtime long")
    got = sorted(map(tuple, user_sessions(views).collect()))
    assert got == [("u", at(0), at(89), 4, 2, 9),
                   ("u", at(119) + dt.timedelta(microseconds=1), at(119) + dt.timedelta(microseconds=1), 1, 1, None)]


def test_record_in_force_is_carried_over_hours_and_ties_go_to_the_greatest_offset(spark):
    events = spark.createDataFrame([(1, "u", at(500)), (1, "u", at(500)), (2, "u", at(10)), (3, "u", at(9)),
                                    (4, None, at(10)), (5, "v", at(10))], "id int, userid string, at timestamp")
    records = spark.createDataFrame([("u", at(10), 1, "x"), ("u", at(10), 2, None), (None, at(1), 3, "y")],
                                    "userid string, since timestamp, offset int, region string")
    got = record_in_force(events, records, "userid", "at", "since", ["offset"], ["region"])
    assert sorted((r["id"], r["since"], r["region"]) for r in got.where("since IS NOT NULL").collect()) == [
        (1, at(10), None), (1, at(10), None), (2, at(10), None)]
    assert sorted(r["id"] for r in got.where("since IS NULL").collect()) == [3, 4, 5]


def test_extended_archive_holds_both_inputs_once_and_a_second_run_adds_nothing(spark):
    for folder in ("sf0.01", "odd"):
        data = sf_dir(folder)
        first = histories.extend_archive(spark, data)
        again = histories.extended_archive(first, read_table(spark, data, "pageview_topic"),
                                           topic_jobs.registry_of(spark, data))
        assert spark_rows(again) == spark_rows(first)
        retries = {(r["partition"], r["offset"]) for r in topic_jobs.retried_records_job(spark, data)
                   .where("topic = 'pageviews'").collect()}
        landed = {(r["partition"], r["offset"]) for r in page_views(spark, data).collect()}
        decoded = {(r["partition"], r["offset"]) for r in topic_jobs.decode_pageviews(spark, data).collect()}
        ids = [(r["partition"], r["offset"]) for r in first.collect()]
        assert len(ids) == len(set(ids)) and set(ids) == landed | (decoded - retries)


def test_current_profiles_equal_a_plain_replay_of_the_changelog(spark):
    for folder in ("sf0.01", "odd"):
        data = sf_dir(folder)
        schemas = {r["schema_id"]: r["schema"] for r in read_table(spark, data, PROFILE_SCHEMAS).collect()
                   if r["subject"] == "profiles-value"}
        table = {}
        for r in sorted(read_table(spark, data, PROFILE_TOPIC).collect(), key=lambda r: (r["offset"], r["partition"])):
            if r["key"] is None:
                continue
            value = r["value"]
            if value is None:
                table.pop(bytes(r["key"]), None)
                continue
            schema = schemas.get(int.from_bytes(value[1:5], "big")) if len(value) >= 5 and value[0] == 0 else None
            if schema is None:
                continue
            try:
                event = record_decoder(schema, schema)(bytes(value[5:]))
            except (ValueError, IndexError):
                continue
            table[bytes(r["key"])] = (r["timestamp"], event["registertime"], event["regionid"], event["gender"],
                                      event.get("interests"))
        got = {r["userid"].encode(): (r["updated_at"], r["ms"], r["regionid"], r["gender"], r["interests"])
               for r in histories.user_profiles(spark, data).selectExpr("*", "unix_millis(registertime) AS ms").collect()}
        assert got == table


def test_erased_users_leave_both_archives_and_nobody_else_does(spark):
    for folder in ("sf0.01", "odd"):
        data = sf_dir(folder)
        newest = {}
        schemas = {r["schema_id"]: r["schema"] for r in read_table(spark, data, PROFILE_SCHEMAS).collect()}
        for r in sorted(read_table(spark, data, PROFILE_TOPIC).collect(), key=lambda r: (r["offset"], r["partition"])):
            if r["key"] is None:
                continue
            if r["value"] is not None:
                value = bytes(r["value"])
                schema = schemas.get(int.from_bytes(value[1:5], "big")) if value[:1] == b"\0" and len(value) >= 5 else None
                if schema is None:
                    continue
                try:
                    record_decoder(schema, schema)(value[5:])
                except (ValueError, IndexError):
                    continue
            newest[bytes(r["key"]).decode()] = r["value"]
        erased = {user for user, value in newest.items() if value is None}
        views = page_views(spark, data)
        kept = histories.erase_users(spark, data)
        assert erased and spark_rows(kept) == spark_rows(views.where(
            "userid IS NULL").unionByName(views.where(~views["userid"].isin(sorted(erased)))).select(*kept.columns))
