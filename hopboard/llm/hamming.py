"""Exact top-k search over 64-bit codes by Hamming distance, with multi-index hashing.

Codes are cut into four 16-bit segments, each with its own index. If two codes
differ in at most 4 r + a bits, then one of the first a + 1 segments differs in
at most r bits, or another in fewer. So the search looks up ever more distant
segment values, one segment at a time, and stops when the k-th distance found
is covered in this way: nothing nearer can be missing.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopboard.llm.blocks import first_copies, search_blocks

SEGMENTS = 4
BITS = 16
ROW_BLOCK = 65_536
QUERY_BLOCK = 256


@lru_cache
def _masks(radius: int) -> np.ndarray:
    """All 16-bit numbers with ``radius`` bits set."""
    numbers = np.arange(1 << BITS, dtype=np.uint32)
    return numbers[np.bitwise_count(numbers) == radius]


class _SegmentIndex:
    """The rows of each value of one 16-bit segment."""

    def __init__(self, values: np.ndarray):
        self.rows = np.argsort(values, kind="stable")
        self.starts = np.searchsorted(values[self.rows], np.arange((1 << BITS) + 1))

    def at(self, values: np.ndarray) -> np.ndarray:
        starts, sizes = self.starts[values], self.starts[values + 1] - self.starts[values]
        starts, sizes = starts[sizes > 0], sizes[sizes > 0]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.rows[np.repeat(starts, sizes) + within]


def _segment(codes: np.ndarray, number: int) -> np.ndarray:
    return (codes >> np.uint64(BITS * number) & np.uint64((1 << BITS) - 1)).astype(np.uint32)


def _nearest(code: np.uint64, codes: np.ndarray, ids: np.ndarray, indexes: list[_SegmentIndex],
             k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and distances of the ``k`` nearest codes, ties to the smaller id."""
    found = np.empty(0, np.int64)
    distances = np.empty(0, np.uint8)
    for radius in range(BITS + 1):
        for number, index in enumerate(indexes):
            rows = np.setdiff1d(index.at(_segment(code, number) ^ _masks(radius)), found)
            found = np.concatenate([found, rows])
            distances = np.concatenate([distances, np.bitwise_count(codes[rows] ^ code)])
            best = np.lexsort((ids[found], distances))[:k]
            if len(best) == k and distances[best[-1]] <= SEGMENTS * radius + number:
                return found[best], distances[best]
    return found[best], distances[best]


def _searcher(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, codes = np.asarray(rows.column("id")), np.asarray(rows.column("code")).astype(np.int64).view(np.uint64)
        indexes = [_SegmentIndex(_segment(codes, number)) for number in range(SEGMENTS)]
        asked, out = np.asarray(queries.column("id")), []
        for query, code in zip(asked, np.asarray(queries.column("code")).astype(np.int64).view(np.uint64)):
            # One place more than asked for: the query itself may be among the rows.
            best, distances = _nearest(code, codes, ids, indexes, k + 1)
            out.append((np.full(len(best), query), ids[best], distances.astype(float)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0)] * 3
        return pa.table({name: pa.array(c.astype(kind)) for name, c, kind in
                         zip(("query_id", "id", "score"), columns, ("int64", "int64", "float64"))})
    return run


def sign_code(vector_col: str):
    """A vector of at most 64 components as a BIGINT: bit i is set where component i is above 0."""
    return F.aggregate(
        F.transform(vector_col, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i))
                    .otherwise(F.lit(0).cast("long"))),
        F.lit(0).cast("long"), lambda code, bit: code.bitwiseOR(bit))


def nearest_codes(codes: DataFrame, every: int, k: int, id_col: str = "id", code_col: str = "code") -> DataFrame:
    """(query_id, rank, id, distance): for rows whose id ``every`` divides, the ``k`` nearest other codes, exactly.

    Codes are BIGINTs; ties go to the smaller id. Rows with a null id or code
    take no part. Of rows with the same code only the k + 1 of smallest id are
    searched, since no others can be among the ``k`` nearest.
    """
    usable = codes.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")).dropna()
    found = search_blocks(
        first_copies(usable, "code", k + 1), usable.where(F.col("id") % every == 0), _searcher(k), k,
        largest=False, row_block=ROW_BLOCK, query_block=QUERY_BLOCK)
    return found.select("query_id", "rank", "id", F.col("score").cast("int").alias("distance"))
