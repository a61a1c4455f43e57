"""Passages that repeat across documents, found by content-defined chunks.

A gear rolling hash over the last 16 bytes decides where texts are cut, so two
texts that share a passage are cut alike inside it, whatever was inserted
before. Runs of chunks are compared by digest, and repeated runs that overlap in
both texts join up to passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopboard.session import ship_package

#: Bytes between cuts on average, and how many without one are looked at again.
MEAN_CHUNK = 32
LONG_STRETCH = 128

_GEAR = np.random.RandomState(5).randint(0, 1 << 16, 256).astype(np.uint16)


def chunk_ends(data: bytes) -> np.ndarray:
    """Where the chunks of a UTF-8 text end, in bytes; never inside a character.

    A cut lies where the gear hash is low and was not low within the last eight
    bytes. A long stretch without one is either chance or the same few words over
    and over; it is cut where its hash is least, every few rounds of the words.
    """
    if not data:
        return np.empty(0, int)
    signs = np.frombuffer(data, np.uint8)
    rolled = _GEAR[signs]
    for width in (1, 2, 4, 8):  # the hash over 2, 4, 8 and 16 bytes: each sign shifts once a step
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint16(width))
    ends = np.flatnonzero(rolled < (1 << 16) // MEAN_CHUNK) + 1
    ends = ends[np.diff(ends, prepend=-8) >= 8]
    ends = np.append(ends[ends < len(data)], len(data))
    starts = np.append(0, ends[:-1])
    more = []
    for start, end in zip(starts[ends - starts > LONG_STRETCH], ends[ends - starts > LONG_STRETCH]):
        stretch = rolled[start + 16:end - 1]
        least = np.flatnonzero(stretch == stretch.min()) + start + 17
        more.append(least[::-(-MEAN_CHUNK // np.diff(least).min())] if len(least) > 1 else least)
    if more:
        ends = np.unique(np.concatenate([ends, *more]))
    inside = (np.append(signs, 0)[ends] & 0xC0) == 0x80
    return ends[~inside]


def _least_windows(starts: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(first chunk, last chunk) of every shortest run of ``least`` characters, from each chunk on and up to each.

    Neighbours that are both that long are a run too. A stretch of whole chunks is
    then exactly the union of the runs inside it, and each overlaps the next.
    """
    first = np.arange(len(ends))
    last = np.searchsorted(ends, starts + least)
    onwards = last < len(ends)
    back = np.searchsorted(starts, ends - least, side="right") - 1
    upto = back >= 0
    upto[upto] = last[back[upto]] != first[upto]  # else already among those above
    long = ends - starts >= least
    pairs = np.flatnonzero(long[:-1] & long[1:])
    first, last = (np.concatenate([first[onwards], back[upto], pairs]),
                   np.concatenate([last[onwards], first[upto], pairs + 1]))
    order = np.lexsort([last, first])
    return first[order], last[order]


def _windows(least: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "start", "end", "digest", "place"]
        for batch in batches:
            found, held = [], 0

            def flushed() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], names)

            for key, text in zip(*batch.columns):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                cuts = chunk_ends(data)
                if not len(cuts) or not key.is_valid:
                    continue
                ends = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80).astype(np.int32)[cuts - 1]
                starts = np.append(np.int32(0), ends[:-1])
                first, last = _least_windows(starts, ends, least)
                if not len(first):
                    continue
                begins = np.append(0, cuts[:-1])[first].tolist()
                digests = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(begins, cuts[last].tolist())],
                                   np.uint64).view(np.int64)
                _, earliest, same = np.unique(digests, return_index=True, return_inverse=True)
                found.append((np.full(len(first), key.as_py(), np.int64), starts[first], ends[last], digests,
                              starts[first][earliest][same]))
                held += len(first)
                if held > 100_000:
                    yield flushed()
                    found, held = [], 0
            if held:
                yield flushed()
    return run


def repeated_passages(docs: DataFrame, least: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, end, first_id): passages of at least ``least`` characters that another document holds whole.

    Positions count code points, end exclusive; they lie on chunk boundaries, so
    a passage is reported up to a few words short at either side. ``first_id`` is
    the smallest id of a document that holds the whole passage: keep it there and
    cut it elsewhere. Where parts of a passage have different first documents,
    each part is a passage of its own, and such parts can overlap. What repeats
    only within one document is not reported. Null and empty texts and rows
    without an id have no passages.

    Runs of chunks just long enough are digested and the digests counted before
    any rows meet, so a passage in any number of documents never gathers in one
    place. Every run is then set against one other document, the first that has
    it, or the last if it is the first itself. Runs join up only if they overlap
    and lie equally far apart there; of one word said over and over, that document
    may hold fewer rounds. Digests have 64 bits: among ten billion runs two or
    three pairs are equal by chance.
    """
    ship_package(docs.sparkSession)
    windows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _windows(least), "id long, start int, end int, digest long, place int")
    shared = (
        windows.groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.min_by("place", "id").alias("first_place"),
             F.max("id").alias("last_id"), F.max_by("place", "id").alias("last_place"))
        .where("first_id < last_id")
    )
    is_first = F.col("id") == F.col("first_id")
    # A run said several times in a text counts from its first place in either document.
    same = ["id", "first_id", "other", "shift"]
    in_text = Window.partitionBy(*same).orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        windows.join(shared, "digest")
        .withColumn("other", F.when(is_first, F.col("last_id")).otherwise(F.col("first_id")))
        .withColumn("shift", F.col("place") - F.when(is_first, F.col("last_place")).otherwise(F.col("first_place")))
        .withColumn("begins", F.when(F.col("start") < reached, 0).otherwise(1))
        .withColumn("passage", F.sum("begins").over(in_text))
        .groupBy(*same, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("id", "start", "end", "first_id")
    )
