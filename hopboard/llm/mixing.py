"""Mix sources to target weights by Pareto order sampling, measured in words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopboard.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Ranks are first summed in so many steps a source; only one step's documents are then put in order.
STEPS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code point order, null last, take the ``weights`` in turn,
    repeating. They share ``share`` times all words by weight; a target stops at
    ``most`` times its source's size and the excess goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on, so an order over all of them is small.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sources.withColumn("weight", weight).withColumns({
        "limit": F.col("source_size") * F.lit(float(most)),
        "budget": F.sum("source_size").over(everything) * F.lit(float(share)),
    })
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # A source's level is the words per weight if all sources with less room are full.
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    sources = sources.withColumn("level", level)
    open_level = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))
    whole = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sources.withColumn("level", F.first(open_level, ignorenulls=True).over(whole))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return sources.select("source", "source_size", target.alias("target"))


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _rank(id_col: str, source_col: str, seed: int) -> Column:
    """Random odds over inclusion odds, from 0 to 1; ``ratio`` and ``copies`` are the source's."""
    random = (F.shiftrightunsigned(F.xxhash64(id_col, source_col, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    rank = _odds(random) / _odds(F.col("ratio") - F.col("copies"))
    return rank / (1 + rank)


def _times(id_col: str, source_col: str, seed: int) -> Column:
    """How often a row is taken, from its id and its source's row of the plan."""
    extra = F.when(F.col("ratio") > F.col("copies"), _rank(id_col, source_col, seed) <= F.col("end"))
    return F.col("copies") + F.coalesce(extra, F.lit(False)).cast("int")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """(id, source, size, source_size, target, copies) for every row of ``docs``.

    ``size`` is the text's number of words (null: 0). Each source's documents
    are all taken the whole number of times that fits its target; one more copy
    goes to a Pareto sample: documents are ranked by random odds over inclusion
    odds, and the lowest ranks are taken until the source's words come nearest
    its target, off by half a document at most. No document is taken more than
    ``most`` times, rounded up. The random numbers come from the id and the seed,
    so reruns agree; rows that share an id and source rank equal and are taken
    together. An empty source has target 0.

    A source of any size is summed in steps of the rank before anything is
    sorted; only the documents of the step where the sample ends are put in
    order. Sizes are stored in the shared folder, so texts are read once.
    """
    sized = _sizes(docs, id_col, source_col, text_col)
    plan = _plan(sized, weights, share, most, seed)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "id", "source", "size", "source_size", "target", _times("id", "source", seed).alias("copies"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                    seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
                    text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as often as ``mix_sources`` takes it; columns unchanged.

    Each row is judged by itself, so repeated rows and rows without an id are
    taken as often as they were counted, and no text is shuffled.
    """
    plan = _plan(_sizes(docs, id_col, source_col, text_col), weights, share, most, seed)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    times = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "row", _times("id", "source", seed).alias("times"))
    return times.select("row", F.explode(F.array_repeat(F.lit(True), F.col("times")))).select("row.*")


def _sizes(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """(id, source, size) of every row, stored in the shared folder."""
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return cut_lineage(sized, "mixing")


def _plan(sized: DataFrame, weights: Sequence[float], share: float, most: float, seed: int) -> DataFrame:
    """(of, source_size, target, ratio, copies, wanted, end) per source; ``end`` is the last rank of its sample."""
    targets = source_targets(sized, weights, share, most).withColumn(
        "ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ).withColumn("copies", F.floor("ratio").cast("int")).withColumn(
        "wanted", F.col("target") - F.col("copies") * F.col("source_size"))
    targets = cut_lineage(targets, "mixing")

    same_source = F.col("source").eqNullSafe(F.col("of"))
    partly = targets.where(F.col("ratio") > F.col("copies"))
    ranked = (
        sized.join(partly.withColumnRenamed("source", "of"), same_source)
        .withColumn("rank", _rank("id", "source", seed))
        .select("source", "id", "size", "wanted", "rank", F.floor(F.col("rank") * STEPS).alias("step"))
    )
    in_source = Window.partitionBy("source")
    steps = ranked.groupBy("source", "step").agg(F.sum("size").alias("size"), F.first("wanted").alias("wanted"))
    steps = steps.withColumn("before", F.sum("size").over(in_source.orderBy("step")) - F.col("size"))
    last = steps.where("before <= wanted").groupBy("source").agg(
        F.max("step").alias("last"), F.max_by("before", "step").alias("before"))
    ordered = (
        ranked.join(last.withColumnRenamed("source", "of"), same_source & (F.col("step") == F.col("last")))
        .withColumn("reached", F.col("before") + F.sum("size").over(in_source.orderBy("rank")))
    )
    ends = ordered.groupBy("source").agg(
        F.min_by("rank", F.struct(F.abs(F.col("reached") - F.col("wanted")), "rank")).alias("rank"),
        F.min(F.abs(F.col("reached") - F.col("wanted"))).alias("miss"),
        F.first(F.col("wanted") - F.col("before")).alias("miss_before"), F.first("last").alias("last"))
    # Where the step's first document would overshoot by more than is missing, the sample ends before the step.
    end = F.when(F.col("miss") <= F.col("miss_before"), F.col("rank")).otherwise(
        F.col("last") / STEPS - 1e-15)
    ends = ends.select(F.col("source").alias("of"), end.alias("end"))
    plan = targets.join(ends, same_source, "left").drop("of")
    return cut_lineage(plan, "mixing").withColumnRenamed("source", "of")
