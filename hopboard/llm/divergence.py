"""How far the sources of a language differ in their words, from counts that are exact.

1. Tasks read the documents once and build postings, (language, term, source) with
   their counts, in memory. A full block is written out, one run sorted by term for every source.
2. The shuffle deals the runs over hash shards of the terms. Each shard merges its
   runs by Spark's external sort, and adjacent postings add up to frequencies.
3. Two sources differ most simply where neither has a term: there only their base
   rates count. Terms that one or both have are streamed as corrections to that.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopboard.session import cut_lineage, ship_package

#: Postings that a task holds before it writes a run.
BLOCK = 1 << 20
#: Bytes of a text that are cut into terms at a time.
PIECE = 1 << 20
#: Sources of a language that are compared in one table; more are compared table by table.
TILE = 512

#: Letters lower-cased, other ASCII characters as spaces, all else as it is.
_TERMS = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalpha() else c if c > 127 else 32 for c in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in pieces of bounded size."""
    text, start = text.translate(_TERMS), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    # A term's documents are counted per language and go out with the first of its sources.
    def runs() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            order, in_docs = sorted(terms), docs[lang]
            for start in range(0, len(order), 1 << 16):
                some = order[start:start + (1 << 16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(some)), pa.array(some, pa.binary()).cast(pa.string()), pa.repeat(source, len(some)),
                     pa.array([terms[t] for t in some], pa.int64()),
                     pa.array([in_docs.pop(t, 0) for t in some], pa.int64())],
                    ["lang", "term", "source", "count", "docs"])
        counts.clear()
        docs.clear()

    for batch in batches:
        groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for group, text in zip(groups, batch.column("text").cast(pa.binary())):
            seen = set()
            for terms in _terms(text.as_py()):
                counts[group].update(terms)
                seen.update(terms)
            # The empty term stands for the group itself, which may have no other.
            counts[group][b""] = 0
            docs[group[0]].update(seen)
        if sum(map(len, counts.values())) >= BLOCK:
            yield from runs()
    yield from runs()


def _corrections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources share change in their difference; rows come by table, then by term."""
    table, term, held = None, None, []
    index, totals = {}, np.zeros((0, 0), np.int64)

    def close_term() -> None:
        nonlocal totals
        if len(held) > 1:
            rows = np.array([index.setdefault((tile, source), len(index)) for tile, source, _, _ in held])
            if len(index) > len(totals):
                grown = np.zeros((2 * len(index),) * 2, np.int64)
                grown[:len(totals), :len(totals)] = totals
                totals = grown
            rate, base = (np.array([row[i] for row in held], np.int64) for i in (2, 3))
            one_sided = np.abs(rate[:, None] - base)
            totals[np.ix_(rows, rows)] += (
                np.abs(rate[:, None] - rate) - one_sided - one_sided.T + np.abs(base[:, None] - base))
        held.clear()

    def close_table() -> Iterator[pa.RecordBatch]:
        names = list(index)
        pairs = [(a, b) for a, (tile, source) in enumerate(names) for b, (other_tile, other) in enumerate(names)
                 if source < other and (table[1] == table[2] or tile != other_tile)]
        if pairs:
            one, other = np.array(pairs).T
            yield pa.RecordBatch.from_arrays(
                [pa.array([table[0]] * len(pairs)), pa.array([names[a][1] for a in one]),
                 pa.array([names[b][1] for b in other]), pa.array(totals[one, other])],
                ["lang", "low", "high", "value"])
        index.clear()
        totals[:] = 0

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("lang", "low_tile", "high_tile", "term", "tile", "source", "rate", "base")]
        for lang, low_tile, high_tile, of_term, *posting in zip(*columns):
            of = lang, low_tile, high_tile
            if of_term != term or of != table:
                close_term()
                if table is not None and of != table:
                    yield from close_table()
                table, term = of, of_term
            held.append(posting)
    close_term()
    if table is not None:
        yield from close_table()


def _smoothed(count: str, total: str) -> Column:
    """Occurrences in a billion, five added to each term's count, rounded down, plus one; exact for any count."""
    return F.expr(
        f"case when terms > 0 then 1 + cast(1000000000 as decimal(10, 0)) * cast({count} + 5 as decimal(19, 0)) "
        f"div cast({total} + 5 * terms as decimal(19, 0)) end")


def audit_sources(docs: DataFrame, least_docs: int = 30, top: int = 50, text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language uses its words.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased, that at
    least ``least_docs`` documents of the language hold. A term's rate is its
    smoothed share of all terms in a source, in billionths. Part ``pair`` ranks
    the other sources of the language by the summed differences of all rates (0
    without terms), part ``term`` the ``top`` terms that the source uses more than
    the whole language does, by that difference. Larger values come first, ties by
    item. Null texts, languages and sources count as empty ones. Repeated rows
    count as documents of their own; other columns are not read.
    """
    ship_package(docs.sparkSession)
    read = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in
                         ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    of_term, group = Window.partitionBy("term", "lang"), ["lang", "source"]
    postings = (
        read.mapInArrow(_runs, "lang string, term string, source string, count long, docs long")
        .repartition("term", "lang").sortWithinPartitions("term", "lang", "source")
        .withColumn("docs", F.sum("docs").over(of_term)).where((F.col("docs") >= least_docs) | (F.col("term") == ""))
        .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"))
        .withColumn("in_lang", F.sum("count").over(of_term))
    )
    postings = cut_lineage(postings, "divergence")
    kept = postings.where("term != ''")

    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    groups = (
        postings.groupBy(*group).agg(F.sum("count").alias("total"), F.count_if(F.col("term") != "").alias("held"))
        .join(langs, "lang", "left").fillna(0, ["terms", "lang_total"])
        .withColumn("base", F.coalesce(_smoothed("0", "total"), F.lit(0)))
    )
    tiles = groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    groups = cut_lineage(groups.join(tiles, "lang"), "divergence")
    rated = kept.join(groups, group).withColumn("rate", _smoothed("count", "total"))
    rated = cut_lineage(rated, "divergence")

    over = F.col("rate") - _smoothed("in_lang", "lang_total")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    overused = (
        rated.select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), over.alias("value"))
        .where("value > 0").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    )

    tile = F.pmod(F.xxhash64("source"), "tiles").cast("int")
    dealt = rated.select("lang", "term", "source", "rate", "base", tile.alias("tile"),
                         F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    table = ["lang", "low_tile", "high_tile"]
    corrections = (
        dealt.select("lang", F.least("tile", "other").alias("low_tile"), F.greatest("tile", "other").alias("high_tile"),
                     "term", "tile", "source", "rate", "base")
        .repartition(*table, "term").sortWithinPartitions(*table, "term")
        .mapInArrow(_corrections, "lang string, low string, high string, value long")
    )
    # Few different rates occur in a source, so its terms are compared with a base rate by their rates' counts.
    rates = rated.groupBy(*group, "rate").agg(F.count("*").alias("n")).groupBy(*group).agg(
        F.collect_list(F.struct("rate", "n")).alias("rates"))
    one = groups.join(rates, group, "left").select(
        "lang", F.col("source").alias("one"), "terms", "held", F.col("base").alias("own"), "rates")
    other = groups.select("lang", F.col("source").alias("other"), "base")
    gap = F.abs(F.col("own") - F.col("base"))
    one_sided = F.coalesce(F.aggregate(
        "rates", F.lit(0).cast("long"), lambda total, r: total + r["n"] * F.abs(r["rate"] - F.col("base"))), F.lit(0))
    without = F.when(F.col("one") < F.col("other"), F.col("terms")).otherwise(0) - F.col("held")
    pairs = one.join(other, "lang").where("one != other").select(
        "lang", F.least("one", "other").alias("low"), F.greatest("one", "other").alias("high"),
        (one_sided + without * gap).alias("value"))
    summed = pairs.unionByName(corrections).groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("low").alias("source"), F.col("high").alias("item")),
                             F.struct(F.col("high").alias("source"), F.col("low").alias("item")))).alias("pair")
    differing = (
        summed.select("lang", both, "value")
        .select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
        .withColumn("rank", F.row_number().over(by_value))
    )
    return differing.unionByName(overused)
