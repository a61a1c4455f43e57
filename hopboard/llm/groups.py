"""Walk sorted Arrow batches group by group, holding one group at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, list[dict]]]:
    """(key, rows) for each run of equal ``keys``; the batches must arrive sorted by them."""
    current, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            key = tuple(row[name] for name in keys)
            if rows and key != current:
                yield current, rows
                rows = []
            current = key
            rows.append(row)
    if rows:
        yield current, rows
