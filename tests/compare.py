"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["view_archive", "user_archive", "pageview_topic", "user_topic", "schema_registry"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(f.name))
    return _normalise([tuple(r) for r in df.select(*cols).collect()])


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    sel = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            sel.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            sel.append(f"strftime({q}, '%Y-%m-%d') AS {q}")
        elif t == "BLOB":
            sel.append(f"hex({q}) AS {q}")
        else:
            sel.append(q)
    out = con.sql(f"SELECT {', '.join(sel)} FROM ({sql})").fetchall()
    return _normalise([tuple(r) for r in out])


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    return v


def _normalise(rows: list[tuple]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


__all__ = ["spark_rows", "duck_rows", "sf_dir", "data_root"]
