"""Pack tokenised documents into sequences of a fixed length by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopboard.llm.tokens import tokenizer
from hopboard.session import ship_package

_BATCH_BYTES = 8 << 20
_PIECES = "id long, piece int, start long, length long, tokens binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, tokens): every document's token ids, cut to at most ``capacity``.

    ``tokens`` holds little-endian unsigned 32-bit ids; ``end_id`` closes each
    document. Longer documents are cut into full pieces, and what is left over
    comes first. A null text counts as empty: one piece with the closing id.
    ``tokenizer_path`` must be readable on every executor.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, schema = tokenizer(tokenizer_path).encode, pa.schema([
            ("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
            ("tokens", pa.binary())])
        rows, held = [], 0
        for batch in batches:
            for key, text in zip(*batch.columns):
                tokens = encode(text.as_py() or "").tobytes() + end_id.to_bytes(4, "little")
                count, start = len(tokens) // 4, 0
                for piece in range(-(-count // capacity)):
                    length = capacity if piece or count % capacity == 0 else count % capacity
                    rows.append((key.as_py(), piece, start, length, tokens[4 * start:4 * (start + length)]))
                    start += length
                held += len(tokens) + 64
                if held > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, _PIECES)


class OpenSequences:
    """Open sequences by free room, under a segment tree that finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The least free room of at least ``length`` that an open sequence has."""
        node = length + self.leaves
        if self.count[node]:
            return length
        while node > 1:
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``length`` tokens."""
        room = self._tightest(length)
        if room is None:
            room, sequence = self.capacity, self.made
            self.made += 1
        else:
            sequence = self.open[room].pop()
            self._change(room, -1)
        if room > length:
            self.open[room - length].append(sequence)
            self._change(room - length, 1)
        return sequence, self.capacity - room


def pack_best_fit(pieces: DataFrame, capacity: int, order: list[str], length_col: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset: each piece's place in sequences of at most ``capacity`` tokens.

    Best-fit decreasing: the longest pieces first, each into the open sequence
    with the least room that holds it. Pieces are dealt over tasks by the
    columns in ``order``, which also break ties between equal lengths; each task
    reads its share sorted and keeps only the free room of open sequences, so
    shares of any size fit. A task leaves at most a few sequences part-filled.
    Lengths must lie between 1 and ``capacity``. Other columns pass through;
    ones named sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    ship_package(pieces.sparkSession)
    length_at = pieces.columns.index(length_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [sequences.place(n) for n in batch.column(length_at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in places], pa.int64()),
                 pa.array([o for _, o in places], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return (
        pieces.repartition(*order)
        .sortWithinPartitions(F.col(length_col).desc(), *order)
        .mapInArrow(run, schema)
    )
