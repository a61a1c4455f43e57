"""Registered record schemas: the lookup behind framed topic values.

A registry holds (schema_id, subject, version, schema) rows, where the subject
of a topic's values is ``<topic>-value`` and the highest version is the
latest. The registry is metadata, one row per version of a record type, so it is
read once on the driver and shipped to tasks inside the
decoder, the way a client caches schemas it has fetched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    subject: str
    version: int
    schema: str


class Registry:
    """Schemas by id and by subject."""

    def __init__(self, entries: list[RegisteredSchema]):
        self.by_id = {e.schema_id: e for e in entries}
        self.entries = list(entries)

    def latest(self, subject: str) -> RegisteredSchema:
        versions = [e for e in self.entries if e.subject == subject]
        if not versions:
            raise KeyError(f"no schema registered under subject {subject!r}")
        return max(versions, key=lambda e: e.version)

    def ids(self) -> list[int]:
        return sorted(self.by_id)

    def subject_of(self, schema_id: int) -> str:
        return self.by_id[schema_id].subject


def load_registry(df: DataFrame) -> Registry:
    """Read a registry table (schema_id, subject, version, schema) to the driver."""
    rows = df.select("schema_id", "subject", "version", "schema").collect()
    return Registry([RegisteredSchema(int(r["schema_id"]), r["subject"], int(r["version"]), r["schema"])
                     for r in rows])


def subject_for(topic: str) -> str:
    """Subject of a topic's record values."""
    return f"{topic}-value"
