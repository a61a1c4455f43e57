"""Hard negatives for contrastive training, found by a multiway hyperplane tree.

Each node of the tree has a few split points, and a row goes to the nearest. A
split point also stores, for the subtree of each sibling, the range of distances
from itself to the rows there. A search knows in what window of distances from the
anchor its results lie, so it skips every subtree of which some split point's range
cannot meet that window. Leaves are compared exactly.

Vectors get one more component that makes them equally long: the larger the inner
product with the anchor, the smaller the distance then. The tree is fitted on a
bounded sample; ranges and leaves cover all rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopboard.session import cut_lineage, ship_package

SPLIT_POINTS = 12
LEAF_ROWS = 1024
#: Rows that the tree is fitted on, at most.
SAMPLE = 20_000
#: Rows of a leaf that a task holds, and anchors compared with them, at a time.
HELD = 16_384
ASKED = 256


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with the component that makes their squared length ``longest``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))])


class SplitTree:
    """Split points by node; a child that is negative is leaf -1 - child."""

    def __init__(self, sample: np.ndarray, rows: int):
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.low = self.high = np.empty(0)
        self.root = self._grow(sample, rows / max(len(sample), 1), np.random.RandomState(5))

    def _grow(self, sample: np.ndarray, rows_each: float, random: np.random.RandomState) -> int:
        splits = self._split_points(sample, random) if len(sample) * rows_each > LEAF_ROWS else sample[:1]
        if len(splits) < 2 or len(sample) < 2 * len(splits):
            self.leaves += 1
            return -self.leaves
        node = len(self.points)
        self.points.append(splits)
        self.children.append([])
        nearest = _distances(sample, splits).argmin(axis=1)
        for child in range(len(splits)):
            self.children[node].append(self._grow(sample[nearest == child], rows_each, random))
        return node

    @staticmethod
    def _split_points(sample: np.ndarray, random: np.random.RandomState) -> np.ndarray:
        """Points far from each other, each the farthest of some candidates from those chosen before."""
        candidates = sample[random.permutation(len(sample))[:4 * SPLIT_POINTS]]
        chosen, gaps = [0], _distances(candidates, candidates[:1])[:, 0]
        while len(chosen) < SPLIT_POINTS and gaps.max(initial=0) > 0:
            chosen.append(int(gaps.argmax()))
            gaps = np.minimum(gaps, _distances(candidates, candidates[chosen[-1:]])[:, 0])
        return candidates[chosen]

    def walk(self, lifted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(node, rows, their distances to its split points, nearest split point) for every node that rows reach."""
        todo = [(self.root, np.arange(len(lifted)))]
        while todo:
            node, rows = todo.pop()
            if node < 0 or not len(rows):
                continue
            distances = _distances(lifted[rows], self.points[node])
            nearest = distances.argmin(axis=1)
            yield node, rows, distances, nearest
            todo += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]

    def leaf_of(self, lifted: np.ndarray) -> np.ndarray:
        leaves = np.zeros(len(lifted), np.int64)
        for node, rows, _, nearest in self.walk(lifted):
            child = np.array(self.children[node])[nearest]
            leaves[rows] = np.maximum(-1 - child, 0)
        return leaves

    def open_leaves(self, anchors: np.ndarray, near: np.ndarray, far: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, anchors) that may hold rows from ``near`` to ``far`` away from these anchors."""
        todo = [(self.root, np.arange(len(anchors)))]
        while todo:
            node, asked = todo.pop()
            if node < 0:
                yield -1 - node, asked
                continue
            away = _distances(anchors[asked], self.points[node])[:, :, None]
            closest = np.maximum(away - far[asked, None, None], near[asked, None, None] - away)
            meets = (self.low[node] <= away + far[asked, None, None]) & (self.high[node] >= closest)
            for i, child in enumerate(self.children[node]):
                left = asked[meets[:, :, i].all(axis=1)]
                if len(left):
                    todo.append((child, left))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _with_leaves(tree: SplitTree, longest: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = tree.leaf_of(_lifted(_matrix(batch), longest))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], [*batch.schema.names, "leaf"])
    return run


def _ranges(tree: SplitTree, longest: float):
    """(node, split, child, low, high): the distances that rows under ``child`` have from the split point."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            for node, _, distances, nearest in tree.walk(_lifted(_matrix(batch), longest)):
                for child in np.unique(nearest):
                    some = distances[nearest == child]
                    low, high = found.get((node, child), (np.inf, -np.inf))
                    found[node, child] = np.minimum(low, some.min(axis=0)), np.maximum(high, some.max(axis=0))
        rows = [(node, split, int(child), float(low[split]), float(high[split]))
                for (node, child), (low, high) in found.items() for split in range(len(low))]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["node", "split", "child", "low", "high"])
    return run


def _visits(tree: SplitTree, longest: float):
    """Every anchor once for each leaf that its windows leave open, but for the leaf searched before."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors, windows = _matrix(batch), batch.column("windows").to_pylist()
            squares = (anchors**2).sum(axis=1) + longest
            low, high = (np.array([pick(w[end] for w in of) for of in windows]) for pick, end in ((min, "low"), (max, "high")))
            # A little wider than exact, so that rounding never closes a leaf.
            far = np.sqrt(np.maximum(squares - 2 * low, 0)) * (1 + 1e-9) + 1e-6
            near = np.sqrt(np.maximum(squares - 2 * high, 0)) * (1 - 1e-9) - 1e-6
            lifted, skipped = np.column_stack([anchors, np.zeros(len(anchors))]), np.asarray(batch.column("searched"))
            for leaf, asked in tree.open_leaves(lifted, near, far):
                some = batch.take(pa.array(asked[skipped[asked] != leaf])).drop_columns(["searched"])
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array([leaf] * some.num_rows, pa.int64())], [*some.schema.names, "leaf"])
    return run


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """(leaf and slice, whether they are anchors, rows) for every stretch of a batch that belongs together."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.array([np.asarray(batch.column(c), np.int64) for c in ("leaf", "slice", "asking")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            leaf, part, asking = keys[:, start].tolist()
            yield (leaf, part), bool(asking), batch.slice(start, end - start)


def _searcher(k: int):
    def best(scores, ids, labels, anchor, label, window):
        other = window["positive_id"] is not None
        fits = (ids != anchor) & ((labels != label) == other) & (scores >= window["low"]) & (scores <= window["high"])
        rows = np.flatnonzero(fits)
        if len(rows) > k:
            rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
        return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, ready = None, [], None
        for key, asking, rows in _stretches(batches):
            if key != current:
                current, held, ready = key, [], None
            if not asking:
                held.append((np.asarray(rows.column("id")), np.asarray(rows.column("label")), _matrix(rows)))
                continue
            if not held:
                continue
            ready = ready or [np.concatenate(part) for part in zip(*held)]
            ids, labels, vectors = ready
            for start in range(0, rows.num_rows, ASKED):
                some, found = rows.slice(start, ASKED), []
                products = _matrix(some) @ vectors.T
                asked = zip(*(some.column(c).to_pylist() for c in ("id", "label", "windows")))
                for scores, (anchor, label, windows) in zip(products, asked):
                    for window in windows:
                        found += [(anchor, window["positive_id"], window["high"], int(ids[i]), float(scores[i]))
                                  for i in best(scores, ids, labels, anchor, label, window)]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64()] * 2 + [pa.float64(), pa.int64(), pa.float64()])],
                        ["anchor_id", "positive_id", "positive_score", "id", "score"])
    return run


_WINDOWS = "array<struct<positive_id: long, low: double, high: double>>"
_FOUND = "anchor_id long, positive_id long, positive_score double, id long, score double"


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for anchors whose id ``every`` divides.

    A row's score is its inner product with the anchor; ties go to the smaller id.
    Positives are the ``positives`` best other rows of the anchor's label. For each,
    the ``negatives`` best rows of other labels are returned whose score is between
    ``least_percent`` / 100 of the positive's score and that score, so a positive
    with a negative score has none. Results are exact as long as products and
    their sums are whole numbers below 2**53; else they are as exact as doubles.

    Rows take no part without an id, label or vector, or with a component that is
    null or not finite. All vectors must have equally many components. Rows that
    share an id count as one. Of rows equal in label and vector only as many are
    searched as can be among the best. Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector"))
        .where("id is not null and label is not null and vector is not null")
        .where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
        .groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    )
    usable = cut_lineage(usable, "hard-negatives")
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest = usable.agg(F.count("*"), F.max(squared)).first()
    longest = longest or 0.0
    sample = usable.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    known = np.array(sample.column("vector").to_pylist() or np.zeros((0, 1)), np.float64)
    tree = SplitTree(_lifted(known, longest), rows)

    placed = cut_lineage(usable.mapInArrow(
        _with_leaves(tree, longest), "id long, label long, vector array<double>, leaf long"), "hard-negatives")
    copy = F.row_number().over(Window.partitionBy("label", "vector").orderBy("id"))
    searched = placed.withColumn("copy", copy).where(F.col("copy") <= max(positives, negatives) + 1).drop("copy")
    searched = cut_lineage(searched, "hard-negatives")

    # One range per split point and sibling, as many as the tree has, however many rows there are.
    tree.low = [np.full((len(p), len(p)), np.inf) for p in tree.points]
    tree.high = [np.full((len(p), len(p)), -np.inf) for p in tree.points]
    ranges = searched.select("vector").mapInArrow(
        _ranges(tree, longest), "node long, split long, child long, low double, high double")
    for r in ranges.groupBy("node", "split", "child").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        tree.low[r.node][r.split, r.child], tree.high[r.node][r.split, r.child] = r.low, r.high

    slices = searched.groupBy("leaf").agg(F.ceil(F.count("*") / HELD).alias("slices"))
    held = searched.join(slices, "leaf").select(
        "id", "label", "vector", F.lit(None).cast(_WINDOWS).alias("windows"), "leaf",
        F.pmod(F.xxhash64("id"), "slices").alias("slice"), F.lit(0).alias("asking"))

    def search(asking: DataFrame, k: int) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
        asking = asking.join(slices, "leaf").select(
            "id", "label", "vector", "windows", "leaf", everywhere.alias("slice"), F.lit(1).alias("asking"))
        return (
            held.unionByName(asking).repartition("leaf", "slice").sortWithinPartitions("leaf", "slice", "asking")
            .mapInArrow(_searcher(k), _FOUND)
        )

    def visits(asking: DataFrame) -> DataFrame:
        return asking.select("id", "label", "vector", "windows", "searched").mapInArrow(
            _visits(tree, longest), f"id long, label long, vector array<double>, windows {_WINDOWS}, leaf long")

    def window(positive: Column, low: Column, high: Column) -> Column:
        return F.struct(positive.cast("long").alias("positive_id"), low.cast("double").alias("low"),
                        high.cast("double").alias("high"))

    # The positives of an anchor's own leaf tell how far away better ones can be.
    anchors = placed.where(F.col("id") % every == 0)
    infinite = F.lit(float("inf"))
    own = cut_lineage(search(anchors.withColumn("windows", F.array(window(F.lit(None), -infinite, infinite))), positives),
                      "hard-negatives")
    least = own.groupBy(F.col("anchor_id").alias("id")).agg(
        F.when(F.count("*") >= positives, F.min("score")).alias("least"))
    wider = anchors.join(least, "id", "left").withColumn("searched", F.col("leaf")).withColumn(
        "windows", F.array(window(F.lit(None), F.coalesce("least", -infinite), infinite)))
    found = _best(own.unionByName(search(visits(wider), positives)), positives)

    found = found.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(
        window(F.col("id"), F.col("score") * least_percent / 100, F.col("score"))).alias("windows"))
    negative = _best(search(visits(anchors.withColumn("searched", F.lit(-1).cast("long")).join(found, "id")), negatives),
                     negatives)
    return negative.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                           F.col("score").alias("negative_score"))
