"""Lines that repeat across documents, exactly or within a few edits, by a segment-partition join.

If two lines are at most ``edits`` edits apart and one is cut into edits + 1
segments, at least one segment stands unchanged in the other line, shifted by no
more than the edits allow. So every different line offers its segments under
(length, segment number, text) and looks up, for each length it could match, the
few substrings that could be such a segment. Lines that meet are compared by
banded edit distance. All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopboard.llm.components import connected_components
from hopboard.session import cut_lineage, run_dir

#: Lines that meet under one key are dealt over tasks in parts of this many.
PART = 4096


def _segments(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """(start from 1, length) of the edits + 1 even segments of a line, the longer ones last."""
    parts = edits + 1
    short = F.floor(length / parts).cast("int")
    longer = length % parts
    bounds = []
    for i in range(parts):
        extra = F.greatest(F.lit(0), longer - (parts - i))
        first_long = F.when(longer >= parts - i, 1).otherwise(0)
        bounds.append((short * i + extra + 1, short + first_long))
    return bounds


def _key(length: Column, number: int, text: Column) -> Column:
    return F.xxhash64(length, F.lit(number), text)


def _offered(line: Column, length: Column, edits: int) -> list[Column]:
    """Keys of a line's own edits + 1 segments."""
    return [_key(length, i, F.substr(line, start, size)) for i, (start, size) in enumerate(_segments(length, edits))]


def _looked_up(line: Column, length: Column, edits: int) -> list[Column]:
    """Keys of the other substrings that can be a segment of a line as long or up to ``edits`` shorter."""
    keys = []
    for shorter in range(edits + 1):
        other = length - shorter
        for i, (start, size) in enumerate(_segments(other, edits)):
            # At most i edits lie before segment i, and edits - i after it.
            first = max(-i, shorter - (edits - i))
            last = min(i, shorter + (edits - i))
            keys += [_key(other, i, F.substr(line, start + shift, size)) for shift in range(first, last + 1) if shorter or shift]
    return keys


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, line_no, line, line_hash) for every line that is not blank; line_no counts from 0."""
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n", -1)).alias("line_no", "line"))
    return lines.where(F.trim("line") != "").withColumn("line_hash", F.xxhash64("line"))


def _near_lines(lines: DataFrame, edits: int, least: int) -> DataFrame:
    """Different lines within ``edits`` edits, both of ``least`` characters or more.

    Columns: their hashes a and b, their texts one and other, and first_a and
    first_b, the (id, line_no) where each stands first. A pair may come up more
    than once, in either order.

    A line looks its own segments up, too. All keys are dealt over tasks once,
    where those that only one line has are left out. Few are shared; only the
    lines that share them are fetched, and a pair leaves the join only if its edit
    distance holds: many versions of one line do not list their pairs.
    """
    length = F.length("line")
    keys = F.array(*_offered(F.col("line"), length, edits), *_looked_up(F.col("line"), length, edits))
    keyed = lines.where(length >= least).select("line_hash", F.posexplode(keys).alias("at", "key")).select(
        "line_hash", "key", (F.col("at") <= edits).alias("offers"))
    sharing = Window.partitionBy("key")
    shared = keyed.select(
        "*", F.min("line_hash").over(sharing).alias("least"), F.max("line_hash").over(sharing).alias("most"),
        F.max("offers").over(sharing).alias("offered")).where("least < most and offered")
    folder = run_dir(lines.sparkSession, "lines")
    shared.groupBy("key", "line_hash").agg(F.max("offers").alias("offers")).write.parquet(folder)
    met = lines.sparkSession.read.parquet(folder)
    parts = met.where("offers").groupBy("key").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    texts = lines.join(met.select("line_hash").distinct(), "line_hash").groupBy("line_hash").agg(
        F.first("line").alias("line"), F.min(F.struct("id", "line_no")).alias("first"))
    met = cut_lineage(met.join(parts, "key").join(texts, "line_hash"), "lines")
    offered = met.where("offers").select(
        "key", F.pmod(F.xxhash64("line_hash"), "parts").cast("int").alias("part"), F.col("line").alias("one"),
        F.col("line_hash").alias("a"), F.col("first").alias("first_a"))
    looked_up = met.select(
        "key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("line").alias("other"),
        F.col("line_hash").alias("b"), F.col("first").alias("first_b"))
    near = (F.col("a") != F.col("b")) & (F.levenshtein("one", "other", edits) >= 0)
    together = (offered["key"] == looked_up["key"]) & (offered["part"] == looked_up["part"])
    return offered.join(looked_up, together & near)


def _near_pairs(lines: DataFrame, edits: int, least: int) -> DataFrame:
    """(a, b): hashes of the lines that ``_near_lines`` finds, each pair once."""
    return _near_lines(lines, edits, least).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _repeats(docs: DataFrame, edits: int, least: int, id_col: str, text_col: str) -> DataFrame:
    """``repeated_lines`` with each line's hash."""
    lines = document_lines(docs, id_col, text_col)
    classes = connected_components(_near_pairs(lines, edits, least), "a", "b")
    places = lines.select("id", "line_no", "line_hash").join(
        classes.withColumnRenamed("node", "line_hash"), "line_hash", "left"
    ).select("id", "line_no", "line_hash", F.coalesce("component", "line_hash").alias("class"))
    firsts = (
        places.groupBy("class").agg(F.min(F.struct("id", "line_no")).alias("first"), F.count("*").alias("lines"))
        .where("lines > 1")
    )
    return places.join(firsts, "class").select(
        "id", "line_no", "line_hash", F.col("first.id").alias("first_id"),
        F.col("first.line_no").alias("first_line_no"))


def repeated_lines(docs: DataFrame, edits: int = 2, least: int = 40,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, line_no, first_id, first_line_no): every line whose class occurs more than once.

    Equal lines are in one class, and so are lines of ``least`` characters or
    more that are within ``edits`` edits of each other, directly or over others.
    Its first occurrence, by id and then line number, names the class and is
    listed too. Blank lines, null and empty texts and rows without an id have no
    part in it; rows that share an id count as one document.
    """
    return _repeats(docs, edits, least, id_col, text_col).drop("line_hash")


def lines_near_earlier(docs: DataFrame, edits: int = 3, least: int = 20,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, line_no, edits): every line that is within ``edits`` edits of an earlier one, and the fewest edits to any.

    Lines stand in order of id and line number, which counts from 1. Only lines of
    ``least`` characters or more take part, blank ones too; null texts and rows
    without an id have none. Of equal lines all but the first have 0 edits, so
    only first occurrences are compared with others.
    """
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n", -1)).alias("line_no", "line"))
    lines = lines.where(F.length("line") >= least).withColumn("line_no", F.col("line_no") + 1).withColumn(
        "line_hash", F.xxhash64("line"))
    later = F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b"))
    nearest = _near_lines(lines, edits, least).groupBy(later.alias("line_hash")).agg(
        F.min(F.levenshtein("one", "other", edits)).alias("edits"))
    firsts = lines.groupBy("line_hash").agg(F.min(F.struct("id", "line_no")).alias("first")).join(
        nearest, "line_hash", "left")
    is_first = F.struct("id", "line_no") == F.col("first")
    return (
        lines.select("id", "line_no", "line_hash").join(firsts, "line_hash")
        .select("id", "line_no", F.when(is_first, F.col("edits")).otherwise(0).alias("edits")).where("edits IS NOT NULL")
    )


def drop_repeated_lines(docs: DataFrame, edits: int = 2, least: int = 40,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated line kept only where it occurs first; columns unchanged.

    A document of which only blank lines would remain is dropped: all it says
    stands elsewhere. Texts that were null or blank before stay as they are.
    Where different texts share an id, each loses only its own repeated lines.
    """
    repeats = _repeats(docs, edits, least, id_col, text_col).where(
        "id != first_id or line_no != first_line_no")
    dropped = repeats.groupBy(F.col("id").alias("_of")).agg(
        F.sort_array(F.collect_set(F.struct("line_no", "line_hash"))).alias("_dropped"))
    joined = docs.join(dropped, docs[id_col] == F.col("_of"), "left")

    def without_dropped(lines: Column) -> Column:
        places = F.transform(F.filter(
            "_dropped", lambda d: F.xxhash64(F.get(lines, d["line_no"])) == d["line_hash"]), lambda d: d["line_no"])
        return _once(places, lambda at: F.array_join(F.flatten(F.zip_with(
            F.concat(F.array(F.lit(0)), F.transform(at, lambda place: place + 1)), F.concat(at, F.array(F.size(lines))),
            lambda start, end: F.slice(lines, start + 1, end - start))), "\n"))

    # What stays are the stretches between dropped lines, so a text costs its length however many it loses.
    text = F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(_once(F.split(text_col, "\n", -1), without_dropped))
    return (
        joined.withColumn(text_col, text).where(F.col("_dropped").isNull() | (F.trim(F.translate(text_col, "\n\r\t", "   ")) != ""))
        .select(*docs.columns)
    )
