"""Topic records: decode framed values, quarantine bad ones, flatten, rename, encode.

``decode_topic`` checks each envelope's frame with native expressions (null
value, missing header, unknown schema id, schema of another subject) and
decodes only the bodies that pass, in ``mapInArrow`` tasks, with the writer
schema the frame names. Its output keeps the envelope columns, adds the record
as a struct and a ``reason`` that is null for decoded rows, so one pass feeds
both the decoded rows and the quarantine.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopboard.functions import avro
from hopboard.functions.avro_columns import frame_schema_id, framed, record_body
from hopboard.functions.avro_reader import record_reader
from hopboard.session import ship_package
from hopboard.sources.registry import Registry, subject_for

REASONS = ("null_value", "no_frame", "unknown_schema", "wrong_subject", "bad_body")
EVENT = "event"
#: A marker byte and the schema id come before each record.
FRAME_BYTES = 5


def frame_check(envelopes: DataFrame, registry: Registry, topic_col: str = "topic") -> DataFrame:
    """Add schema_id and the first frame-level reason a value cannot decode (null if none)."""
    sid = frame_schema_id(F.col("value"))
    known = F.lit(False) if not registry.ids() else sid.isin(registry.ids())
    pairs = [x for i in registry.ids() for x in (F.lit(i), F.lit(registry.subject_of(i)))]
    subject = F.element_at(F.create_map(*pairs), sid) if pairs else F.lit(None).cast("string")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(sid.isNull(), F.lit("no_frame"))
        .when(~known, F.lit("unknown_schema"))
        .when(subject != F.concat(F.col(topic_col), F.lit("-value")), F.lit("wrong_subject"))
    )
    return envelopes.withColumn("schema_id", sid).withColumn("reason", reason)


def decode_topic(envelopes: DataFrame, registry: Registry, topic: str,
                 keep: list[str] | None = None, fields: list[str] | None = None,
                 read_as: dict | None = None) -> DataFrame:
    """Decode the values of one topic with the schema each frame names.

    Output: the ``keep`` envelope columns (default all but value), ``schema_id``,
    ``event`` (the record in the shape of the subject's latest schema, null
    when not decoded) and ``reason`` (null when decoded). ``fields`` limits
    ``event`` to those payload fields: the others are checked but not built,
    which spares decoding and shipping long strings a job does not use. With
    ``read_as``, an Avro record schema of the reader's own, ``event`` has its
    fields: each takes the written field of its name or one of its ``aliases``,
    widened if need be, or its default where the writer has no such field.
    """
    reader = registry.latest(subject_for(topic))
    reader_schema = read_as or reader.schema
    event_type = avro.spark_type(reader_schema)
    if fields is not None:
        event_type = T.StructType([f for f in event_type.fields if f.name in fields])
    keep = keep if keep is not None else [c for c in envelopes.columns if c != "value"]
    checked = frame_check(envelopes, registry).select(*keep, "schema_id", "value", "reason")
    writers = {e.schema_id: e.schema for e in registry.entries if e.subject == reader.subject}
    in_fields = {f.name: f for f in checked.schema.fields}
    out_schema = T.StructType(
        [in_fields[c] for c in keep]
        + [in_fields["schema_id"], T.StructField(EVENT, event_type, True),
           T.StructField("reason", T.StringType(), True)]
    )
    arrow_event = avro.arrow_type(event_type)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {}
        for batch in batches:
            ids = batch.column("schema_id").to_numpy(zero_copy_only=False)
            framed_well = batch.column("reason").is_null().to_numpy(zero_copy_only=False)
            found, place, bad, held = [pa.nulls(0, arrow_event)], np.full(len(ids), -1), np.zeros(len(ids), bool), 0
            for schema_id in np.unique(ids[framed_well]).astype(int).tolist():
                if schema_id not in readers:
                    readers[schema_id] = record_reader(writers[schema_id], reader_schema, fields)
                rows = np.flatnonzero(framed_well & (ids == schema_id))
                records, whole = readers[schema_id](batch.column("value"), rows, FRAME_BYTES)
                found.append(records)
                place[rows] = np.where(whole, np.arange(held, held + len(rows)), -1)
                bad[rows] = ~whole
                held += len(rows)
            events = pa.concat_arrays(found).take(pa.array(place, mask=place < 0))
            reasons = pc.if_else(pa.array(bad), "bad_body", batch.column("reason"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), batch.column("schema_id"), events, reasons], names=out_schema.names)

    ship_package(envelopes.sparkSession)
    return checked.mapInArrow(decode_batches, out_schema)


def decoded_rows(decoded: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Rows that decoded: envelope columns (without schema_id and reason) and payload fields."""
    base = [c for c in decoded.columns if c not in ("schema_id", EVENT, "reason")]
    payload = [F.col(f"{EVENT}.{f}").alias(f) for f in fields] if fields else [F.col(f"{EVENT}.*")]
    return decoded.where(F.col("reason").isNull()).select(*base, *payload)


def rejected_rows(decoded: DataFrame) -> DataFrame:
    """Quarantine: envelope identity and the reason each row did not decode."""
    return decoded.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")


def flatten_payload(df: DataFrame, time_col: str = "timestamp", payload: str = EVENT) -> DataFrame:
    """Record time and every payload field as a column; other envelope columns are dropped."""
    fields = df.schema[payload].dataType.fieldNames()
    if time_col in fields:
        raise ValueError(f"payload already has a field named {time_col!r}")
    return df.select(time_col, f"{payload}.*")


def qualify_columns(df: DataFrame, topic: str, columns: tuple[str, ...] = ("timestamp", "userid")) -> DataFrame:
    """Prefix the time and user id columns, and only those, with the topic name.

    Fails before any data is read when a column is missing or the new name is taken.
    """
    for c in columns:
        if c not in df.columns:
            raise ValueError(f"cannot qualify {c!r}: the {topic} records have no such column")
        new = f"{topic}_{c}"
        if new in df.columns:
            raise ValueError(f"cannot qualify {c!r}: the {topic} records already have {new!r}")
    return df.withColumnsRenamed({c: f"{topic}_{c}" for c in columns})


def pack_record(df: DataFrame, name: str = "record") -> DataFrame:
    """All columns, in order, packed into one struct column."""
    return df.select(F.struct(*[F.col(c) for c in df.columns]).alias(name))


def encoded_value(schema_id: int, schema: str, columns: dict[str, Column] | None = None) -> Column:
    """Framed Avro value of a record whose fields come from same-named columns."""
    return framed(schema_id, record_body(schema, columns))


def encode_records(df: DataFrame, registry: Registry, subject: str, keep: list[str] | None = None) -> DataFrame:
    """One framed ``value`` per row, encoded with the subject's latest schema; ``keep`` columns stay."""
    latest = registry.latest(subject)
    return df.select(*(keep or []), encoded_value(latest.schema_id, latest.schema).alias("value"))
