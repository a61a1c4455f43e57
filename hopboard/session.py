"""Session helpers: where a job keeps its checkpoints and written tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows of the input tables for each task that sorts or groups them.
ROWS_PER_TASK = 250_000
PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ADVISORY_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers (once per application)."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        target = os.path.join(tempfile.mkdtemp(prefix="hopboard-"), "hopboard")
        context.addPyFile(shutil.make_archive(target, "zip", root, "hopboard"))
        _SHIPPED.add(context.applicationId)


def size_shuffles(*tables: DataFrame, times: int = 1) -> None:
    """Let the session shuffle in as many partitions as ``tables`` need, so that a task's memory doesn't grow with them.

    ``times`` says how many rows a job makes of each. The number is only ever
    raised. Spark merges small partitions up to a size in compressed bytes, of
    which a click takes very few; unless the session names a size, it is 8 MB,
    also where the session already has partitions enough.
    """
    spark = tables[0].sparkSession
    needed = -(-times * sum(table.count() for table in tables) // ROWS_PER_TASK)
    if needed > int(spark.conf.get(PARTITIONS_KEY)):
        spark.conf.set(PARTITIONS_KEY, str(needed))
    if spark.conf.get(ADVISORY_KEY, None) is None:
        spark.conf.set(ADVISORY_KEY, "8m")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming checkpoints, sink folders and tables that cut lineage live under
    it, so they survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/hopboard/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, job: str) -> DataFrame:
    """Materialise ``df`` in the shared folder and continue from the stored copy.

    Used where a small intermediate result feeds two branches of a plan: it is
    computed once, and a lost executor re-reads it instead of recomputing it.
    Uses Spark's reliable checkpoint when the context has a checkpoint folder,
    else a table written under ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{run_dir(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)
