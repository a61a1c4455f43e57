"""Approximate nearest neighbours by inner product: stable projections, a kd-tree and a chi-square stopping test.

A vector's squared distance to the query, seen through m Gaussian projections,
is its true squared distance times a chi-square variable with m degrees of
freedom. A kd-tree over the projected rows hands out its leaves from the nearest
on, and their rows are compared exactly. Once rows as near as the k-th best
would have shown up by then with probability ``certainty``, the search stops.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopboard.llm.blocks import first_copies, search_blocks

PROJECTIONS = 8
LEAF = 128
ROW_BLOCK = 16_384
QUERY_BLOCK = 512


def _chi_square(x: np.ndarray) -> np.ndarray:
    """The distribution function of chi-square with PROJECTIONS (an even number) degrees of freedom."""
    half, term, total = x / 2, np.ones_like(x), np.ones_like(x)
    for j in range(1, PROJECTIONS // 2):
        term = term * half / j
        total = total + term
    return 1 - np.exp(-half) * total


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers by leaf of a kd-tree that halves the widest side until LEAF rows are left."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        side = np.argmax(np.ptp(points[rows], axis=0))
        middle = len(rows) // 2
        order = np.argpartition(points[rows, side], middle)
        todo += [rows[order[:middle]], rows[order[middle:]]]
    return leaves


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table.column("vector").combine_chunks()
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


def _searcher(k: int, certainty: float):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                          "score": pa.array([], pa.float64())})
        if not rows.num_rows or not queries.num_rows:
            return empty
        ids, vectors = np.asarray(rows.column("id")), _matrix(rows)
        asked, wanted = np.asarray(queries.column("id")), _matrix(queries)
        # One more component gives all rows the same length, so the largest product is the least distance.
        squares = (vectors**2).sum(axis=1)
        longest = squares.max()
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(longest - squares, 0))])
        directions = np.random.RandomState(11).standard_normal((lifted.shape[1], PROJECTIONS))
        points, seen_from = lifted @ directions, wanted @ directions[:-1]
        leaves = _leaves(points)
        low = np.array([points[leaf].min(axis=0) for leaf in leaves])
        high = np.array([points[leaf].max(axis=0) for leaf in leaves])
        gaps = np.array([(np.maximum(0, np.maximum(low - q, q - high)) ** 2).sum(axis=1) for q in seen_from])
        order = np.argsort(gaps, axis=1, kind="stable")

        # One place more than asked for: the query itself may be among the rows.
        scores = np.full((len(asked), k + 1), -np.inf)
        found = np.full((len(asked), k + 1), np.iinfo(np.int64).max)
        lengths, active = (wanted**2).sum(axis=1) + longest, np.arange(len(asked))
        for step in range(len(leaves)):
            nearest = order[active, step]
            # Rounding can leave a copy of the query at a distance below 0.
            reach = np.maximum(lengths[active] - 2 * scores[active, -1], 1e-12)
            going = _chi_square(gaps[active, nearest] / reach) < certainty
            active, nearest = active[going], nearest[going]
            if not len(active):
                break
            for leaf in np.unique(nearest):
                some, members = active[nearest == leaf], leaves[leaf]
                products = wanted[some] @ vectors[members].T
                better = products.max(axis=1) >= scores[some, -1]
                some, products = some[better], products[better]
                both = np.hstack([scores[some], products])
                names = np.hstack([found[some], np.broadcast_to(ids[members], products.shape)])
                best = np.lexsort((names, -both), axis=1)[:, :k + 1]
                scores[some] = np.take_along_axis(both, best, 1)
                found[some] = np.take_along_axis(names, best, 1)
        real = scores > -np.inf
        return pa.table({"query_id": np.repeat(asked, real.sum(axis=1)), "id": found[real], "score": scores[real]})
    return run


def nearest_vectors(vectors: DataFrame, every: int, k: int, certainty: float = 0.97,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for rows whose id ``every`` divides, the ``k`` rows of largest inner product.

    Scores are exact, in double precision on the original vectors; ties go to
    the smaller id. Vectors that are null or zero, or hold a null or non-finite
    component, take no part, nor do rows without an id. All vectors must have
    equally many components. Of rows with the same vector only the k + 1 of
    smallest id are searched, since no others can be among the ``k`` nearest.
    """
    usable = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .where(F.exists("vector", lambda x: x != 0))
    )
    return search_blocks(
        first_copies(usable, "vector", k + 1), usable.where(F.col("id") % every == 0), _searcher(k, certainty), k,
        largest=True, row_block=ROW_BLOCK, query_block=QUERY_BLOCK)
