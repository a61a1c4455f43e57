"""Confirm which documents that share keys are alike, without listing the pairs of a large group.

Documents that share a key (a MinHash band, a rare shingle) may be near-copies.

1. *Star rounds*: every document is compared with one member of its groups, the
   one it shares most keys with. Most near-copies are connected by that.
2. Keys whose members are all connected are done with. Rounds go on, with other
   members, while much is left and a round still halves it.
3. What is left is searched without listing pairs: a task holds a slice of the
   documents that share keys with each other, and every document with a key in the
   slice passes by once. It is compared with those that it shares enough keys with.
   That is first found by the keys alone, so that only texts to compare are moved.

A comparison reads the full shingle sets. No task holds more than a slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopboard.llm import shingles
from hopboard.llm.components import connected_components
from hopboard.session import cut_lineage

#: The search starts when the pairs left outnumber the rows they come from no more than this many times.
PAIRS_PER_ROW = 16
#: Documents that a task holds at a time, and documents that pass by them in one group.
HELD = 2048
PASSING = 8192


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], ["a", "b"])


def _star_comparer(width: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, centre = None, None
        for batch in batches:
            links = []
            for row in batch.to_pylist():
                found = shingles.shingle_set(row["text"], width)
                if row["id"] == row["b"]:
                    group, centre = (row["b"], row["part"]), found
                elif (row["b"], row["part"]) == group and shingles.similar(found, centre, percent):
                    links.append((row["id"], row["b"]))
            yield _links(links)
    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are alike; each ``a`` has one ``b``, which is sent to every part of its documents."""
    pairs = cut_lineage(pairs, "links")
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / PASSING).alias("parts"))
    passing = pairs.join(parts, "b").select("b", F.pmod(F.xxhash64("a"), "parts").alias("part"), F.col("a").alias("id"))
    centres = parts.select("b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("b").alias("id"))
    rows = centres.union(passing).join(texts, "id")
    return rows.repartition("b", "part").sortWithinPartitions("b", "part", F.col("id") != F.col("b")).mapInArrow(
        _star_comparer(width, percent), "a long, b long")


class _Slice:
    """The documents that a task holds, and where their keys stand."""

    def __init__(self, rows: list[dict]):
        self.ids, self.components, self.matches = (np.array([r[c] for r in rows]) for c in ("id", "component", "matches"))
        keys, levels = (np.concatenate([np.array(r[c], np.int64) for r in rows]) for c in ("keys", "levels"))
        order = np.argsort(keys, kind="stable")
        self.keys, self.levels = keys[order], levels[order]
        self.holders = np.repeat(np.arange(len(rows)), [len(r["keys"]) for r in rows])[order]

    def near(self, row: dict) -> np.ndarray:
        """Places of the documents in components of smaller id that share enough keys with the passing one, most first."""
        keys, levels = (np.array(row[c], np.int64) for c in ("keys", "levels"))
        starts, ends = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        sizes = ends - starts
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        holders, asked = self.holders[at], np.minimum(self.matches, row["matches"])
        # A key counts for a pair only if both read it for as many matches as the pair must have.
        read = np.maximum(self.levels[at], np.repeat(levels, sizes)) <= asked[holders]
        shared = np.bincount(holders[read], minlength=len(self.ids))
        near = np.flatnonzero((shared >= asked) & (self.components < row["component"]))
        return near[np.argsort(-shared[near], kind="stable")]

    def linked(self, row: dict, found: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[int]:
        """One document of every other component of smaller id that the passing one is alike."""
        done = set()
        for other in self.near(row):
            component = self.components[other]
            if component not in done and shingles.similar(found, sets[other], percent):
                done.add(component)
                yield int(self.ids[other])


def _to_compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of passing documents that share enough keys with one of the slice, and of those they share them with."""
    names = ["id", "home", "slice", "part", "passing"]
    types = [*[pa.int64()] * 4, pa.bool_()]

    def chosen(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)

    group, rows, held, wanted = None, [], None, set()
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            key = row["home"], row["slice"], row["part"]
            if key != group:
                found += [rows[i] for i in wanted]
                group, rows, held, wanted = key, [], None, set()
            if not row["passing"]:
                rows.append(row)
                continue
            held = held or _Slice(rows)
            near = held.near(row)
            if len(near):
                found.append(row)
                wanted.update(near.tolist())
        yield chosen(found)
    yield chosen([rows[i] for i in wanted])


def _searcher(width: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows, sets, held = None, [], [], None
        for batch in batches:
            links = []
            for row in batch.to_pylist():
                key = row["home"], row["slice"], row["part"]
                if key != group:
                    group, rows, sets, held = key, [], [], None
                found = shingles.shingle_set(row["text"], width)
                if not row["passing"]:
                    rows.append(row)
                    sets.append(found)
                    continue
                held = held or _Slice(rows)
                links += [(row["id"], other) for other in held.linked(row, found, sets, percent)]
            yield _links(links)
    return run


def _searched(rows: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b): links between the components that ``rows`` still join by common keys."""
    least = rows.groupBy("key").agg(F.min("id").alias("least"))
    homes = rows.join(least, "key").groupBy("id").agg(F.min("least").alias("home"))
    sizes = homes.groupBy("home").agg(F.ceil(F.count("*") / HELD).alias("slices"))
    place = ["home", "slice"]
    homes = cut_lineage(homes.join(sizes, "home").select("id", "home", F.pmod(F.xxhash64("id"), "slices").alias("slice")), "links")
    places = rows.join(homes, "id").groupBy("key", *place).agg(F.min("component").alias("least"))
    visits = cut_lineage(rows.join(places, "key").where("component > least").select("id", *place).distinct(), "links")
    parts = visits.groupBy(*place).agg(F.ceil(F.count("*") / PASSING).alias("parts"))
    held = homes.join(parts, place).select(
        "id", *place, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(False).alias("passing"))
    passing = visits.join(parts, place).select(
        "id", *place, F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(True).alias("passing"))
    whole = rows.groupBy("id").agg(
        F.min("component").alias("component"), F.min("matches").alias("matches"),
        F.collect_list(F.struct("key", "from_match")).alias("entries")).select(
        "id", "component", "matches", F.col("entries.key").alias("keys"), F.col("entries.from_match").alias("levels"))
    key = [*place, "part"]

    def by_slice(documents: DataFrame) -> DataFrame:
        return documents.repartition(*key).sortWithinPartitions(*key, "passing")

    compared = cut_lineage(by_slice(held.union(passing).join(whole, "id")).mapInArrow(
        _to_compare, "id long, home long, slice long, part long, passing boolean"), "links")
    return by_slice(compared.join(whole, "id").join(texts, "id")).mapInArrow(_searcher(width, percent), "a long, b long")


def _open_rows(met: DataFrame, components: DataFrame | None) -> DataFrame:
    """Rows of ``met`` whose key still joins several components, with their component."""
    component = F.col("id")
    if components is not None:
        met = met.drop("component").join(components.withColumnRenamed("node", "id"), "id", "left")
        component = F.coalesce("component", "id")
    shared = (
        met.groupBy("key").agg(F.min(component).alias("least"), F.max(component).alias("most"))
        .where("least < most").select("key")
    )
    return cut_lineage(met.join(shared, "key").withColumn("component", component), "links")


def _pairs_left(rows: DataFrame) -> tuple[float, int]:
    """How many pairs of different components share a key, counted per key, and the number of rows."""
    counted = rows.groupBy("key", "component").agg(F.count("*").cast("double").alias("n"))
    keys = counted.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
    left = keys.agg(F.sum((F.col("n") * F.col("n") - F.col("within")) / 2), F.sum("n")).first()
    return left[0] or 0.0, int(left[1] or 0)


def _star(rows: DataFrame, turn: int) -> DataFrame:
    """(a, b): each document with the member picked by most of its keys, if not connected with it."""
    order = F.xxhash64("id", F.lit(turn)) if turn else F.col("id")
    picked = rows.groupBy("key").agg(F.min(F.struct(order.alias("order"), "id", "component")).alias("picked"))
    asked = rows.join(picked, "key").where(F.col("component") != F.col("picked.component"))
    votes = asked.groupBy("id", F.col("picked.id").alias("b")).agg(F.count("*").alias("votes"))
    return votes.groupBy(F.col("id").alias("a")).agg(
        F.max_by("b", F.struct("votes", -F.col("b"))).alias("b"))


def linked_components(met: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of all documents that are linked; component is the smallest id.

    ``met`` holds (key, id, from_match, matches) and ``texts`` (id, text). A pair
    of documents must share as many keys as the smaller ``matches`` of both says,
    counting keys whose ``from_match`` is no larger for either. It is linked if the
    Jaccard similarity of the ``width``-word shingles is ``percent`` / 100 or more.
    Every such pair ends up in one component, be it over other links.
    """
    rows, links = _open_rows(met, None), None
    (left, members), before, turn = _pairs_left(rows), float("inf"), 0
    while left and (not turn or left > PAIRS_PER_ROW * members and 2 * left < before):
        found = cut_lineage(_confirmed(_star(rows, turn), texts, width, percent), "links")
        links = found if links is None else links.union(found)
        rows = _open_rows(rows, connected_components(links, "a", "b"))
        before, turn = left, turn + 1
        left, members = _pairs_left(rows)
    found = _searched(rows, texts, width, percent)
    return connected_components(found if links is None else links.union(found), "a", "b")


def document_components(features: DataFrame, classes: DataFrame, components: DataFrame) -> DataFrame:
    """(id, n_shingles, component_id) of all documents, from those of the classes that equal ones form."""
    component = F.coalesce("component", "class", "id")
    return (
        features.select("id", "n_shingles", "digest").join(classes, "digest", "left")
        .join(components.withColumnRenamed("node", "class"), "class", "left")
        .select("id", "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"))
    )
