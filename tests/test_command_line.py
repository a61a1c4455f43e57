"""The stream started from the command line goes on where it stopped."""

import os
import shutil

from hopboard import __main__ as command
from tests.compare import sf_dir


def test_stream_resumes_from_its_checkpoint(spark, work, monkeypatch):
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    data = sf_dir("sf0.001")
    for topic, table in (("pageviews", "pageview_topic"), ("users", "user_topic")):
        os.makedirs(f"{work}/{topic}")
        shutil.copy(f"{data}/{table}.parquet", f"{work}/{topic}/1.parquet")
    argv = ["stream", "--topics", work, "--registry", f"{data}/schema_registry.parquet", "--trigger", "availableNow",
            "--checkpoint", f"{work}/checkpoint", "--output", f"{work}/out"]
    command.main(argv)
    first = spark.read.parquet(f"{work}/out").groupBy("batch_id").count().collect()
    assert first
    # A day later, both topics go on; the windows left open before are published then.
    for topic in ("pageviews", "users"):
        spark.read.parquet(f"{work}/{topic}/1.parquet").selectExpr(
            "key", "value", "topic", "partition", "offset + 1000000 AS offset",
            "timestamp + interval 1 day AS timestamp", "timestampType").coalesce(1).write.parquet(f"{work}/next/{topic}")
        part = next(f for f in os.listdir(f"{work}/next/{topic}") if f.endswith(".parquet"))
        shutil.copy(f"{work}/next/{topic}/{part}", f"{work}/{topic}/2.parquet")
    command.main(argv)
    after = spark.read.parquet(f"{work}/out").groupBy("batch_id").count().collect()
    assert set(first) < set(after)
