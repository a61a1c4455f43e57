"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit --py-files hopboard.zip hopboard/__main__.py top_pages s3://lake/clickstream s3://lake/out/top_pages

    spark-submit --py-files hopboard.zip hopboard/__main__.py stream --topics s3://lake/topics \\
        --registry s3://lake/schema_registry.parquet --checkpoint s3://lake/checkpoints/top_pages --output s3://lake/out

``stream`` starts the topic-to-topic leaderboard and keeps it running; started
again with the same checkpoint, it goes on where it stopped. The job names are those of ``jobs()``; the session's settings (time zone,
``spark.checkpoint.dir``, shuffle sizing) come from spark-submit.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hopboard import defaults
from hopboard.plans import leaderboard as lb
from hopboard.plans import histories, page_reports, stream_runs, topic_jobs
from hopboard.sources.registry import load_registry
from hopboard.sources.topics import stream_kafka, stream_topic_files
from hopboard.streaming.jobs import top_pages_stream


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        "top_pages": lb.top_pages, "top_pages_exact": lb.top_pages_exact,
        "top_pages_first_ties": lb.top_pages_first_ties, "top_pages_global_latest": lb.top_pages_global_latest,
        "top_pages_readme": lb.top_pages_readme, "top_pages_per_trigger": lb.top_pages_per_trigger,
        "interval_left_join": lb.interval_left_join, "unmatched_views": lb.unmatched_views,
        "join_coverage_hourly": lb.join_coverage_hourly, "hopping_windows": lb.hopping_windows_job,
        "hopping_metrics": lb.hopping_metrics, "hopping_metrics_exact": lb.hopping_metrics_exact,
        "tumbling_metrics": lb.tumbling_metrics, "viewtime_sum": lb.viewtime_sum,
        "window_recency_rank": lb.window_recency_rank, "latest_window_per_key": lb.latest_window_per_key,
        "page_dense_rank": lb.page_dense_rank, "top_k_pages": lb.top_k_pages,
        "sorted_leaderboard": lb.sorted_leaderboard, "window_leaderboards": lb.window_leaderboards,
        "approx_users_count": lb.approx_users_count, "page_hopping_totals": lb.page_hopping_totals,
        "gender_hopping_totals": lb.gender_hopping_totals, "daily_top_pages": lb.daily_top_pages,
        "decode_pageviews": topic_jobs.decode_pageviews, "decode_users": topic_jobs.decode_users,
        "decode_rejects": topic_jobs.decode_rejects, "schema_usage": topic_jobs.schema_usage_job,
        "flatten_users": topic_jobs.flatten_users, "qualify_pageviews": topic_jobs.qualify_pageviews,
        "pack_leaderboard": topic_jobs.pack_leaderboard,
        "topic_offset_ranges": topic_jobs.topic_offset_ranges, "late_records": topic_jobs.late_records,
        "retried_records": topic_jobs.retried_records_job,
        "encode_topic": topic_jobs.encode_topic, "encode_pageviews": topic_jobs.encode_pageviews,
        "topic_sink": topic_jobs.topic_sink, "top_pages_from_topics": topic_jobs.top_pages_from_topics,
        "topic_source": stream_runs.topic_source, "stream_decode_topics": stream_runs.stream_decode_topics,
        "user_sessions": histories.user_sessions, "views_with_profile": histories.views_with_profile,
        "extend_archive": histories.extend_archive, "user_profiles": histories.user_profiles,
        "erase_users": histories.erase_users, "renamed_views": topic_jobs.renamed_views,
        "viewtime_quantiles": page_reports.viewtime_quantiles, "page_surges": page_reports.page_surges,
        "page_influence": page_reports.page_influence, "board_corrections": page_reports.board_corrections,
    }


def stream(argv: list[str]) -> None:
    """Start the leaderboard stream from Kafka or from folders of landed envelopes, and wait for its end."""
    parser = argparse.ArgumentParser(prog="hopboard stream", description=stream.__doc__)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka servers to read both topics from and publish to")
    source.add_argument("--topics", help="folder holding pageviews/ and users/, landed envelopes as Parquet")
    parser.add_argument("--registry", required=True, help="schema registry table")
    parser.add_argument("--checkpoint", required=True, help="where the stream keeps its progress")
    parser.add_argument("--output", help="folder for the published messages")
    parser.add_argument("--trigger", default=defaults.TRIGGER, help="publishing interval, or availableNow to stop at the end")
    args = parser.parse_args(argv)
    if args.topics and not args.output:
        parser.error("--topics needs --output")
    spark = SparkSession.builder.appName("hopboard-stream").getOrCreate()
    if args.brokers:
        inputs = [stream_kafka(spark, args.brokers, t) for t in (defaults.PAGEVIEWS_TOPIC, defaults.USERS_TOPIC)]
    else:
        inputs = [stream_topic_files(spark, f"{args.topics}/{t}") for t in (defaults.PAGEVIEWS_TOPIC, defaults.USERS_TOPIC)]
    top_pages_stream(spark, *inputs, load_registry(spark.read.parquet(args.registry)), args.checkpoint,
                     sink_path=args.output, kafka_servers=args.brokers, trigger=args.trigger).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["stream"]:
        return stream(argv[1:])
    parser = argparse.ArgumentParser(prog="hopboard", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each input table")
    parser.add_argument("output", help="where the result is written as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"hopboard-{args.job}").getOrCreate()
    jobs()[args.job](spark, args.data_dir).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
