"""Search a stated set of queries against all rows, a block of queries and a block of rows at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopboard.session import ship_package


def _blocks(df: DataFrame, size: int) -> int:
    return max(1, -(-df.count() // size))


def _numbers(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def search_blocks(rows: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
                  k: int, largest: bool, row_block: int, query_block: int) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` best rows, ties to the smaller id, itself left out.

    Both inputs have an ``id`` and the columns ``search`` reads. It gets one
    block of each and returns (query_id, id, score), at least the ``k`` best of
    its block for every query. Blocks have a fixed size, so memory stays bounded
    and more rows mean more tasks; the blocks' answers are merged per query.
    """
    ship_package(rows.sparkSession)
    row_blocks, query_blocks = _blocks(rows, row_block), _blocks(queries, query_block)
    spread = rows.withColumn("row_block", F.pmod(F.xxhash64("id"), F.lit(row_blocks))).withColumn(
        "query_block", _numbers(query_blocks))
    asked = queries.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks))).withColumn(
        "row_block", _numbers(row_blocks))
    found = (
        spread.groupBy("row_block", "query_block").cogroup(asked.groupBy("row_block", "query_block"))
        .applyInArrow(search, "query_id long, id long, score double")
    )
    score = F.col("score").desc() if largest else F.col("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(score, "id"))
    return found.where("id != query_id").withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def first_copies(rows: DataFrame, value: str, k: int) -> DataFrame:
    """``rows`` without those that ``k`` rows of equal ``value`` and smaller id always come before."""
    copy = F.row_number().over(Window.partitionBy(value).orderBy("id"))
    return rows.withColumn("copy", copy).where(F.col("copy") <= k).drop("copy")
