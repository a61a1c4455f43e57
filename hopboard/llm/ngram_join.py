"""Similarity join of documents on their word n-grams, by adaptive multi-match prefixes.

All shingles stand in one global order, rare ones first. If two sets are similar
enough, their first shingles must overlap: with a prefix of the shortest safe
length in at least one shingle, with a prefix ``m - 1`` longer in at least ``m``.
A longer prefix is read in full but leaves fewer pairs to compare, so each
document picks its own ``m`` by the estimated cost of both.

1. Blocks of documents count their shingles. Those that make up at least one in
   ``FREQUENT`` of all, at most ``FREQUENT`` ones, are known to every task.
2. Every document's set gives its prefix; equal sets become one class.
3. Classes that share enough of their prefixes are compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopboard.llm import shingles
from hopboard.llm.links import document_components, linked_components
from hopboard.session import cut_lineage, ship_package

FREQUENT = 1 << 20
BLOCK = 1 << 22
MOST_MATCHES = 4
#: Comparing two documents costs as much as reading one prefix entry per this many of their shingles.
COMPARED_PER_ENTRY = 16


def _block_counts(width: int):
    """(shingle, count) of a block's frequent shingles, and all its shingles' number under null."""
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        total = int(counts.sum())
        # Half the share that makes a shingle frequent: it may be a little rarer in this block.
        common = (counts > 1) & (2 * FREQUENT * counts >= total)
        return pa.RecordBatch.from_arrays(
            [pa.array([*values[common].view(np.int64), None], pa.int64()),
             pa.array([*counts[common], total], pa.int64())], ["shingle", "count"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch.column("text"):
                held.append(shingles.shingle_set(text.as_py(), width))
                size += len(held[-1])
                if size >= BLOCK:
                    yield counted(held)
                    held, size = [], 0
        if size:
            yield counted(held)
    return run


def _frequencies(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The frequent shingles, sorted, and how many documents hold each: no more than 2 * FREQUENT rows."""
    counts = texts.select("text").mapInArrow(_block_counts(width), "shingle long, count long")
    counts = cut_lineage(counts.groupBy("shingle").agg(F.sum("count").alias("count")), "ngram-join")
    total = counts.where("shingle is null").first()
    if not total:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    common = counts.where(F.col("shingle").isNotNull() & (F.col("count") * FREQUENT >= total["count"])).toArrow()
    keys = np.asarray(common.column("shingle")).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.asarray(common.column("count"))[order]


def prefix(found: np.ndarray, keys: np.ndarray, counts: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """(matches, shingles): the prefix of a sorted shingle set and how many matches a similar set must have in it.

    The safe length for one match leaves out fewer shingles than two similar
    sets must share; every further match that is asked for takes one more.
    """
    held = np.ones(len(found), np.int64)
    if len(keys):
        places = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        held = np.where(keys[places] == found, counts[places], 1)
    order = np.argsort(held, kind="stable")
    shared = -(-percent * len(found) // 100)
    first, matches = len(found) - shared + 1, np.arange(1, min(MOST_MATCHES, shared) + 1)
    entries = np.cumsum(held[order])[first - 1:first - 1 + len(matches)]
    cost = entries + entries / matches * len(found) / COMPARED_PER_ENTRY
    best = int(np.argmin(cost))
    return best + 1, found[order[:first + best]]


def _features(width: int, percent: int, frequent: Broadcast):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingles.shingle_set(text.as_py(), width)
                if len(found):
                    matches, first = prefix(found, *frequent.value, percent)
                    digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                    rows.append((len(found), digest, matches, first.view(np.int64)))
                else:
                    rows.append((0, None, None, None))
            types = [pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]],
                ["id", "n_shingles", "digest", "matches", "prefix"])
    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when their sets of distinct ``width``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100; no link is missed.
    component_id is the smallest id reachable over links, the document's own
    included. A-Z count as lower case; a text with fewer words is one shingle.
    Null, empty and blank texts have no shingles and link to nothing. Rows that
    share an id count as one document. A null id stays null and joins no group.
    Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    frequent = spark.sparkContext.broadcast(_frequencies(texts, width))
    features = cut_lineage(texts.mapInArrow(
        _features(width, percent, frequent),
        "id long, n_shingles long, digest binary, matches int, prefix array<long>"), "ngram-join")
    classes = features.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("class"))
    classes = cut_lineage(classes, "ngram-join")
    firsts = features.join(classes.select("digest", F.col("class").alias("id")), ["digest", "id"])

    entries = firsts.select("id", F.size("prefix").alias("length"), "matches", F.posexplode("prefix").alias("at", "key"))
    # A prefix of one match is the shortest; each further match reads one entry more.
    from_match = F.greatest(F.lit(1), F.col("at") - F.col("length") + F.col("matches") + 1)
    entries = entries.select("key", "id", from_match.cast("byte").alias("from_match"), F.col("matches").cast("byte"))
    found = linked_components(entries, texts, width, percent)
    return document_components(features, classes, found)
