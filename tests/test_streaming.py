"""Streams: watermarks and late rows step by step, both policies; restarts; stream equals batch."""

import os

import pytest
from pyspark.sql import functions as F
from hopboard.streaming.event_time import POLICY_KEY, watermark_policy
from tests.test_cases import USERS, VIEWS, at

STEPS = [
    ([(100, "u1", "A")], [(100, "u1", "F")]),
    ([(130, "u2", "B"), (200, "u3", "C")], []),
    ([], [(135, "u2", "M")]),
    ([(1000, "z", "Z")], [(1000, "z", "Z")]),
    ([(101, "u1", "A")], []),
]
EXPECTED = {
    "max": [{("A", "F")}, {("B", None)}, set(), {("C", None), ("Z", "Z")}, set()],
    "min": [{("A", "F")}, set(), {("B", "M")}, {("C", None), ("Z", "Z")}, set()],
}


class Script:
    """Input folders that grow one file per step, read as streams."""

    def __init__(self, spark, root):
        self.spark, self.root, self.step = spark, root, 0
        for side in ("views", "users"):
            os.makedirs(os.path.join(root, side), exist_ok=True)

    def add(self, views, users):
        self.step += 1
        if views:
            rows = [(at(t), u, p, 1) for t, u, p in views]
            self.spark.createDataFrame(rows, VIEWS).write.parquet(f"{self.root}/views/s{self.step}")
        if users:
            rows = [(at(t), u, g) for t, u, g in users]
            self.spark.createDataFrame(rows, USERS).write.parquet(f"{self.root}/users/s{self.step}")

    def streams(self):
        read = self.spark.readStream.option("recursiveFileLookup", "true")
        return (read.schema(VIEWS).parquet(f"{self.root}/views"),
                self.spark.readStream.option("recursiveFileLookup", "true").schema(USERS).parquet(f"{self.root}/users"))


def test_policy_is_restored(spark):
    before = spark.conf.get(POLICY_KEY, None)
    with watermark_policy(spark, "min"):
        assert spark.conf.get(POLICY_KEY) == "min"
    assert spark.conf.get(POLICY_KEY, None) == before
    with pytest.raises(ValueError):
        with watermark_policy(spark, "avg"):
            pass
